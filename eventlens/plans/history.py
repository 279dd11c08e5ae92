"""Per-profile history jobs: retention, byte cap, history aggregates and running windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions import json as J
from eventlens.model import DAY_MS, HISTORY_MAX_EVENTS, KEY
from eventlens.operators import history as H
from eventlens.plans.common import events, with_events, sql_num, sql_str


def retained_history(spark: SparkSession, base: str, n: int = HISTORY_MAX_EVENTS) -> DataFrame:
    return H.retained(events(spark, base), n)


def history_last_n(spark: SparkSession, base: str, n: int = HISTORY_MAX_EVENTS) -> DataFrame:
    """Each profile's most recent ``n`` events in arrival order; pos 1 is the newest."""
    return retained_history(spark, base, n).select(*KEY, "event_id", "sts", "pos")


_HISTORY_SQL = """
, h AS (SELECT *, CAST(row_number() OVER (PARTITION BY project_id, profile_id
          ORDER BY sts DESC, event_id DESC) AS INTEGER) AS pos
        FROM ev WHERE profile_id IS NOT NULL QUALIFY pos <= 1000)
"""
HISTORY_LAST_N_SQL = with_events(_HISTORY_SQL + "SELECT project_id, profile_id, event_id, sts, pos FROM h")


def history_byte_cap(spark: SparkSession, base: str, max_bytes: int | None = None) -> DataFrame:
    """The 1,000-event history further trimmed so its JSON array fits in 10 MiB.

    ``history_bytes`` is the serialized size of the kept history up to and
    including each row, newest first.
    """
    h = retained_history(spark, base)
    capped = H.byte_capped(h) if max_bytes is None else H.byte_capped(h, max_bytes)
    return capped.select(*KEY, "event_id", "sts", "pos", "history_bytes")


def history_aggregates(spark: SparkSession, base: str) -> DataFrame:
    """Count, sum, average, minimum and maximum of JSON-number amounts per retained history."""
    h = retained_history(spark, base).withColumn("amount", J.number(J.parse("props"), "amount"))
    return h.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("events"), F.count("amount").alias("amounts"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total"), F.avg("amount").alias("average"),
        F.min("amount").alias("minimum"), F.max("amount").alias("maximum"))


HISTORY_AGGREGATES_SQL = with_events(_HISTORY_SQL + f"""
SELECT project_id, profile_id, count(*) AS events, count(a) AS amounts, coalesce(sum(a), 0.0) AS total,
       avg(a) AS average, min(a) AS minimum, max(a) AS maximum
FROM (SELECT *, {sql_num('props', 'amount')} AS a FROM h) GROUP BY ALL""")


def history_unique_values(spark: SparkSession, base: str, prop: str = "page") -> DataFrame:
    """Distinct JSON-string values of a property in first-seen order per retained history."""
    h = retained_history(spark, base)
    out = H.first_seen_values(h, J.string(J.parse("props"), prop))
    return out.select(*KEY, F.col("values").alias("pages"))


HISTORY_UNIQUE_VALUES_SQL = with_events(_HISTORY_SQL + f"""
, v AS (SELECT project_id, profile_id, {sql_str('props', 'page')} AS page, max(pos) AS fp FROM h
        WHERE {sql_str('props', 'page')} IS NOT NULL GROUP BY ALL),
k AS (SELECT DISTINCT project_id, profile_id FROM h)
SELECT k.project_id, k.profile_id, coalesce(list(v.page ORDER BY v.fp DESC) FILTER (WHERE v.page IS NOT NULL),
       CAST([] AS VARCHAR[])) AS pages
FROM k LEFT JOIN v USING (project_id, profile_id) GROUP BY ALL""")


def history_top_values(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """The ``n`` most frequent event names per retained history, ties by name."""
    top = H.top_n_values(retained_history(spark, base), F.col("event_name"), n)
    return top.select(*KEY, F.col("rank").cast("int"), F.col("value").alias("event_name"), "count")


HISTORY_TOP_VALUES_SQL = with_events(_HISTORY_SQL + """
SELECT project_id, profile_id, CAST(rank AS INTEGER) AS rank, event_name, count FROM (
  SELECT *, row_number() OVER (PARTITION BY project_id, profile_id ORDER BY count DESC, event_name) AS rank
  FROM (SELECT project_id, profile_id, event_name, count(*) AS count FROM h
        GROUP BY project_id, profile_id, event_name)) WHERE rank <= 3""")


def history_is_recurring(spark: SparkSession, base: str, prop: str = "coupon", times: int = 2) -> DataFrame:
    """Profiles whose retained history sets ``prop`` (any non-null value) in at least ``times`` events."""
    h = retained_history(spark, base).withColumn("_set", J.is_set(J.member(J.parse("props"), prop)))
    return h.groupBy(*KEY).agg(F.count_if("_set").alias("with_coupon")).withColumn(
        "recurring", F.col("with_coupon") >= times)


HISTORY_IS_RECURRING_SQL = with_events(_HISTORY_SQL + """
SELECT project_id, profile_id, count(*) FILTER (WHERE coalesce(json_type(props, '$."coupon"'), 'NULL') <> 'NULL')
       AS with_coupon, with_coupon >= 2 AS recurring FROM h GROUP BY ALL""")


def history_by_property(spark: SparkSession, base: str) -> DataFrame:
    """Per retained history, purchase totals grouped by payment method ('null' when not a string)."""
    h = retained_history(spark, base).where(F.col("event_name") == "purchase").withColumn("pv", J.parse("props"))
    g = h.select(*KEY, F.coalesce(J.string(F.col("pv"), "payment_method"), F.lit("null")).alias("method"),
                 J.number(F.col("pv"), "amount").alias("amount"))
    return g.groupBy(*KEY, "method").agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total"))


HISTORY_BY_PROPERTY_SQL = with_events(_HISTORY_SQL + f"""
SELECT project_id, profile_id, coalesce({sql_str('props', 'payment_method')}, 'null') AS method,
       coalesce(sum({sql_num('props', 'amount')}), 0.0) AS total
FROM h WHERE event_name = 'purchase' GROUP BY ALL""")


def history_filtered_aggregate(spark: SparkSession, base: str, currency: str = "USD") -> DataFrame:
    """Per retained history, the sum and number of purchases paid in one currency."""
    h = retained_history(spark, base).withColumn("pv", J.parse("props"))
    f = (F.col("event_name") == "purchase") & F.coalesce(J.string(F.col("pv"), "currency") == currency, F.lit(False))
    return h.groupBy(*KEY).agg(
        F.sum(F.when(f, J.number(F.col("pv"), "amount"))).alias("usd_total"),
        F.count_if(f).alias("usd_purchases"))


HISTORY_FILTERED_AGGREGATE_SQL = with_events(_HISTORY_SQL + f"""
SELECT project_id, profile_id,
       sum({sql_num('props', 'amount')}) FILTER (WHERE event_name = 'purchase' AND {sql_str('props', 'currency')} = 'USD') AS usd_total,
       count(*) FILTER (WHERE event_name = 'purchase' AND {sql_str('props', 'currency')} = 'USD') AS usd_purchases
FROM h GROUP BY ALL""")


def running_history_aggregates(spark: SparkSession, base: str, n: int = HISTORY_MAX_EVENTS) -> DataFrame:
    """For every event, the profile's spend and event count over its last ``n`` events including it."""
    ev = events(spark, base)
    out = H.running_window(ev, n, J.number(J.parse("props"), "amount"))
    return out.select("project_id", "event_id", "profile_id", "events_in_window", "spend")


RUNNING_HISTORY_AGGREGATES_SQL = with_events(f"""
SELECT project_id, event_id, profile_id,
  count(*) OVER w AS events_in_window, coalesce(sum({sql_num('props', 'amount')}) OVER w, 0.0) AS spend
FROM ev WHERE profile_id IS NOT NULL
WINDOW w AS (PARTITION BY project_id, profile_id ORDER BY sts, event_id ROWS BETWEEN 999 PRECEDING AND CURRENT ROW)""")


def trailing_event_count(spark: SparkSession, base: str, event_name: str = "purchase",
                         span_ms: int = DAY_MS) -> DataFrame:
    """For every event, the profile's ``event_name`` events in the preceding 24 hours (inclusive)."""
    ev = events(spark, base, "profile_id").select(*KEY, "event_id", "event_name", "event_ms")
    out = H.trailing_count(ev, F.col("event_name") == event_name, span_ms)
    return out.select("project_id", "event_id", "profile_id", F.col("trailing").cast("bigint").alias("purchases_24h"))


TRAILING_EVENT_COUNT_SQL = with_events(f"""
SELECT project_id, event_id, profile_id,
  count(*) FILTER (WHERE event_name = 'purchase') OVER (PARTITION BY project_id, profile_id ORDER BY event_ms
     RANGE BETWEEN {DAY_MS} PRECEDING AND CURRENT ROW) AS purchases_24h
FROM ev WHERE profile_id IS NOT NULL""")
