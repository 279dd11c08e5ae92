"""Report jobs: counts, sums, distinct profiles, extremes, tops, percentiles,
condition trees, calendar periods, profile summaries and event browsing."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions import json as J
from eventlens.model import DAY_MS, KEY, NOW_MS
from eventlens.operators import reports as R
from eventlens.operators.events import find_events, in_range, relative_bounds, utc_date
from eventlens.operators.requests import EVENT_MEASURES, ReportRequest, report
from eventlens.plans.common import (CANONICAL_EVENTS_SQL, events, known_profiles, profile_strings, sql_num,
                                    sql_str, with_events)
from eventlens.sources import tables


def report_event_counts(spark: SparkSession, base: str, now_ms: int = NOW_MS,
                        timeframe: str = "last_7_days") -> DataFrame:
    """Events per tenant and exact event name over a relative timeframe."""
    lo, hi = relative_bounds(timeframe, now_ms)
    ev = events(spark, base, "profile_id").where(in_range(F.col("event_ms"), lo, hi))
    return ev.groupBy("project_id", "event_name").agg(R.measure("count", None).alias("value"))


REPORT_EVENT_COUNTS_SQL = with_events(f"""
SELECT project_id, event_name, count(*) AS value FROM ev
WHERE event_ms BETWEEN {NOW_MS - 7 * DAY_MS} AND {NOW_MS}
GROUP BY ALL""")


def report_sum_amount(spark: SparkSession, base: str, start_ms: int = 1775001600000,
                      end_ms: int = 1777593599999) -> DataFrame:
    """Purchase amount per tenant and currency over an absolute timeframe (inclusive)."""
    ev = events(spark, base).where((F.col("event_name") == "purchase")
                                   & in_range(F.col("event_ms"), start_ms, end_ms))
    pv = J.parse("props")
    return (ev.select("project_id", J.string(pv, "currency").alias("currency"),
                      J.number(pv, "amount").alias("amount"))
            .groupBy("project_id", "currency").agg(R.measure("sum", F.col("amount")).alias("value")))


REPORT_SUM_AMOUNT_SQL = with_events(f"""
SELECT project_id, {sql_str('props', 'currency')} AS currency, sum({sql_num('props', 'amount')}) AS value
FROM ev WHERE event_name = 'purchase' AND event_ms BETWEEN 1775001600000 AND 1777593599999
GROUP BY ALL""")


def report_unique_profiles(spark: SparkSession, base: str, now_ms: int = NOW_MS,
                           timeframe: str = "last_30_days") -> DataFrame:
    """Exact distinct profiles per tenant and event name; anonymous events do not count."""
    lo, hi = relative_bounds(timeframe, now_ms)
    ev = events(spark, base, "profile_id").where(in_range(F.col("event_ms"), lo, hi))
    return ev.groupBy("project_id", "event_name").agg(
        R.measure("count_unique", F.col("profile_id")).alias("value"))


REPORT_UNIQUE_PROFILES_SQL = with_events(f"""
SELECT project_id, event_name, count(DISTINCT profile_id) AS value FROM ev
WHERE event_ms BETWEEN {NOW_MS - 30 * DAY_MS} AND {NOW_MS}
GROUP BY ALL""")


def report_min_max_avg(spark: SparkSession, base: str) -> DataFrame:
    """Minimum, maximum and mean page-view duration per tenant and browser."""
    ev = events(spark, base).where(F.col("event_name") == "page_view")
    pv = J.parse("props")
    d = ev.select("project_id", J.string(pv, "browser").alias("browser"),
                  J.number(pv, "duration_ms").alias("d"))
    return d.groupBy("project_id", "browser").agg(
        R.measure("min", F.col("d")).alias("minimum"),
        R.measure("max", F.col("d")).alias("maximum"),
        R.measure("mean", F.col("d")).alias("mean"))


REPORT_MIN_MAX_AVG_SQL = with_events(f"""
SELECT project_id, browser, min(d) AS minimum, max(d) AS maximum, avg(d) AS mean FROM (
  SELECT project_id, {sql_str('props', 'browser')} AS browser, {sql_num('props', 'duration_ms')} AS d
  FROM ev WHERE event_name = 'page_view') GROUP BY ALL""")


def report_top_values(spark: SparkSession, base: str, event_name: str = "click",
                      prop: str = "button") -> DataFrame:
    """Frequency of every value of a property (null included), most frequent first, no limit."""
    ev = events(spark, base).where(F.col("event_name") == event_name)
    return R.top_values(ev, J.string(J.parse("props"), prop), ["project_id"]).select(
        "project_id", "value", "count", "rank")


REPORT_TOP_VALUES_SQL = with_events(f"""
SELECT project_id, value, count, CAST(row_number() OVER (PARTITION BY project_id
  ORDER BY count DESC, value ASC NULLS LAST) AS INTEGER) AS rank FROM (
  SELECT project_id, {sql_str('props', 'button')} AS value, count(*) AS count
  FROM ev WHERE event_name = 'click' GROUP BY ALL)""")


def report_first_last_event(spark: SparkSession, base: str) -> DataFrame:
    """The earliest and latest event of every profile, by (event_ms, event_id)."""
    ev = events(spark, base, "profile_id").where(F.col("profile_id").isNotNull())
    return R.first_last_rows(ev, list(KEY), ["event_ms", "event_id"],
                             ["event_id", "event_name", "event_ms"])


REPORT_FIRST_LAST_EVENT_SQL = with_events("""
SELECT project_id, profile_id, 'first' AS which, arg_min(event_id, (event_ms, event_id)) AS event_id,
       arg_min(event_name, (event_ms, event_id)) AS event_name, min(event_ms) AS event_ms
FROM ev WHERE profile_id IS NOT NULL GROUP BY project_id, profile_id
UNION ALL
SELECT project_id, profile_id, 'last', arg_max(event_id, (event_ms, event_id)),
       arg_max(event_name, (event_ms, event_id)), max(event_ms)
FROM ev WHERE profile_id IS NOT NULL GROUP BY project_id, profile_id""")


def report_grouped_measures(spark: SparkSession, base: str) -> DataFrame:
    """Purchases grouped by payment method and item: events, buyers and revenue."""
    ev = events(spark, base).where(F.col("event_name") == "purchase")
    pv = J.parse("props")
    g = ev.select("project_id", "profile_id",
                  J.string(pv, "payment_method").alias("payment_method"),
                  J.string(pv, "item").alias("item"), J.number(pv, "amount").alias("amount"))
    return g.groupBy("project_id", "payment_method", "item").agg(
        R.measure("count", None).alias("events"),
        R.measure("count_unique", F.col("profile_id")).alias("buyers"),
        R.measure("sum", F.col("amount")).alias("revenue"))


REPORT_GROUPED_MEASURES_SQL = with_events(f"""
SELECT project_id, payment_method, item, count(*) AS events, count(DISTINCT profile_id) AS buyers,
       sum(amount) AS revenue FROM (
  SELECT project_id, profile_id, {sql_str('props', 'payment_method')} AS payment_method,
         {sql_str('props', 'item')} AS item, {sql_num('props', 'amount')} AS amount
  FROM ev WHERE event_name = 'purchase') GROUP BY ALL""")


def report_percentile(spark: SparkSession, base: str) -> DataFrame:
    """Exact median and 90th percentile (linear interpolation) of purchase amounts.

    Spark's exact percentile aggregates a value-to-count map with a map-side
    partial step, so memory follows distinct amounts rather than rows.
    """
    ev = events(spark, base).where(F.col("event_name") == "purchase")
    a = ev.select("project_id", J.number(J.parse("props"), "amount").alias("a")).where(F.col("a").isNotNull())
    return a.groupBy("project_id").agg(F.percentile("a", 0.5).alias("p50"),
                                       F.percentile("a", 0.9).alias("p90"))


REPORT_PERCENTILE_SQL = with_events(f"""
SELECT project_id, quantile_cont(a, 0.5) AS p50, quantile_cont(a, 0.9) AS p90 FROM (
  SELECT project_id, {sql_num('props', 'amount')} AS a FROM ev WHERE event_name = 'purchase')
WHERE a IS NOT NULL GROUP BY ALL""")


def approx_percentile_report(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of page-view durations per tenant and day.

    ``percentile_approx`` keeps a bounded sketch per group; with the default
    accuracy the rank error is at most n / 10000.
    """
    ev = events(spark, base).where(F.col("event_name") == "page_view")
    d = ev.select("project_id", utc_date(F.col("event_ms")).alias("day"),
                  J.number(J.parse("props"), "duration_ms").alias("d")).where(F.col("d").isNotNull())
    q = F.percentile_approx("d", [0.5, 0.9], accuracy)
    return (d.groupBy("project_id", "day").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("project_id", "day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def report_condition_tree(spark: SparkSession, base: str, tree: R.Group | None = None) -> DataFrame:
    """Events per tenant matching a nested AND/OR tree of report operators.

    Leaves address props by name; string operators read JSON strings and
    numeric ones JSON numbers. Matching is literal ('%' and '_' are plain).
    """
    tree = tree or R.Group("AND", (
        R.Group("OR", (R.Condition("page", "starts_with", "/products"),
                       R.Condition("page", "contains", "100%_"),
                       R.Condition("button", "is", "Buy Now"))),
        R.Condition("duration_ms", "less_than", 60000),
        R.Condition("browser", "is_not", "Safari")))
    ev = events(spark, base).withColumn("pv", J.parse("props"))
    numeric = {"equals", "not_equals", "greater_than", "less_than"}
    boolean = {"true", "false"}

    def resolve(attribute: str, op: str):
        if op in numeric:
            return J.number(F.col("pv"), attribute)
        if op in boolean:
            return J.boolean(F.col("pv"), attribute)
        return J.string(F.col("pv"), attribute)

    return (ev.where(R.condition_tree(tree, resolve))
            .groupBy("project_id").agg(F.count(F.lit(1)).alias("matches")))


REPORT_CONDITION_TREE_SQL = with_events(f"""
SELECT project_id, count(*) AS matches FROM ev
WHERE (coalesce(starts_with({sql_str('props', 'page')}, '/products'), false)
       OR coalesce(contains({sql_str('props', 'page')}, '100%_'), false)
       OR coalesce({sql_str('props', 'button')} = 'Buy Now', false))
  AND coalesce({sql_num('props', 'duration_ms')} < 60000, false)
  AND coalesce({sql_str('props', 'browser')} <> 'Safari', false)
GROUP BY ALL""")


#: Purchases by what was bought, reach of every event, reading time and campaigns.
REQUESTS = {
    "spend": ReportRequest("sum", "amount", "last_30_days", ("purchase",), R.Group("AND", (
        R.Condition("amount", "greater_than", 20),
        R.Group("OR", (R.Condition("coupon", "is", "WELCOME"), R.Condition("payment_method", "is_not", "card"))))),
        ("currency", "item")),
    "reach": ReportRequest("count_unique", "profile_id", "last_90_days", group_by=("event_name", "device_type")),
    "dwell": ReportRequest("mean", "duration_ms", (1775001600000, 1777593599999), ("page_view", "form_submit"),
                           R.Condition("page", "not_contains", "_"), ("browser",)),
    "campaigns": ReportRequest("tops", "campaign", "last_60_days"),
}


def run_report_requests(spark: SparkSession, base: str, requests: dict[str, ReportRequest] | None = None,
                        now_ms: int = NOW_MS) -> DataFrame:
    """Answer named report requests; groups that a request doesn't use are null."""
    requests = REQUESTS if requests is None else requests
    if not requests:
        raise ValueError("no report requests")
    ev = events(spark, base)
    answers = [report(ev, r, now_ms).select(F.lit(name).alias("request"), "*") for name, r in requests.items()]
    out = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), answers)
    groups = [f"group_{i}" for i in range(1, 3 + max(0, len(out.columns) - 5))]
    return out.select("request", "project_id", *[
        F.col(g) if g in out.columns else F.lit(None).cast("string").alias(g) for g in groups], "value")


RUN_REPORT_REQUESTS_SQL = with_events(f"""
, a AS (SELECT *, {sql_num('props', 'amount')} AS amount, {sql_str('props', 'coupon')} AS coupon,
               {sql_str('props', 'payment_method')} AS method, {sql_str('props', 'page')} AS page FROM ev)
SELECT 'spend' AS request, project_id, {sql_str('props', 'currency')} AS group_1, {sql_str('props', 'item')} AS group_2,
       sum(amount) AS value
FROM a WHERE event_name = 'purchase' AND event_ms BETWEEN {NOW_MS - 30 * DAY_MS} AND {NOW_MS}
  AND amount > 20 AND (coupon = 'WELCOME' OR method <> 'card') GROUP BY ALL
UNION ALL
SELECT 'reach', project_id, event_name, {sql_str('ctx', 'device_type')}, CAST(count(DISTINCT profile_id) AS DOUBLE)
FROM a WHERE event_ms BETWEEN {NOW_MS - 90 * DAY_MS} AND {NOW_MS} GROUP BY ALL
UNION ALL
SELECT 'dwell', project_id, {sql_str('props', 'browser')}, NULL, avg({sql_num('props', 'duration_ms')})
FROM a WHERE event_name IN ('page_view', 'form_submit') AND event_ms BETWEEN 1775001600000 AND 1777593599999
  AND NOT contains(page, '_') GROUP BY ALL
UNION ALL
SELECT 'campaigns', project_id, {sql_str('props', 'campaign')}, NULL, CAST(count(*) AS DOUBLE)
FROM a WHERE event_ms BETWEEN {NOW_MS - 60 * DAY_MS} AND {NOW_MS} GROUP BY ALL""")


#: Single events: the latest error, the first large sale not paid on delivery, and the latest of all.
EVENT_REQUESTS = {
    "latest_error": ReportRequest("last_event", None, "last_30_days", ("error",), group_by=("error_code", "page")),
    "first_sale": ReportRequest("first_event", None, (1775001600000, 1777593599999), ("purchase",), R.Group("AND", (
        R.Condition("amount", "greater_than", 100), R.Condition("payment_method", "is_not", "cod"))), ("item",)),
    "latest": ReportRequest("last_event", None, "last_90_days"),
}


def first_last_event_requests(spark: SparkSession, base: str, requests: dict[str, ReportRequest] | None = None,
                              now_ms: int = NOW_MS) -> DataFrame:
    """Answer named requests for the first or last event of each group with the whole event."""
    requests = EVENT_REQUESTS if requests is None else requests
    if not requests or any(r.measure not in EVENT_MEASURES for r in requests.values()):
        raise ValueError("every request needs the measure first_event or last_event")
    ev = events(spark, base)
    answers = [report(ev, r, now_ms).withColumn("request", F.lit(name)) for name, r in requests.items()]
    out = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), answers)
    groups = [f"group_{i}" for i in range(1, 1 + max(2, *(len(r.group_by) for r in requests.values())))]
    return out.select("request", "project_id", *[
        F.col(g) if g in out.columns else F.lit(None).cast("string").alias(g) for g in groups],
        "event_id", "event_name", "cts", "sts", "profile_id", "props", "ctx")


_EVENT_REQUEST_SQL = """
SELECT request, project_id, group_1, group_2, unnest(event) FROM (
  SELECT '{name}' AS request, project_id, {one} AS group_1, {two} AS group_2, {pick}(struct_pack(
    event_id := event_id, event_name := event_name, cts := cts, sts := sts, profile_id := profile_id, props := props,
    ctx := ctx), (event_ms, event_id)) AS event FROM ev WHERE {where} GROUP BY ALL)"""
_attribute = lambda name: f"CASE WHEN json_exists(props, '$.{name}') THEN {sql_str('props', name)} ELSE {sql_str('ctx', name)} END"
FIRST_LAST_EVENT_REQUESTS_SQL = with_events("\nUNION ALL\n".join([
    _EVENT_REQUEST_SQL.format(
        name="latest_error", one=_attribute("error_code"), two=_attribute("page"), pick="arg_max",
        where=f"event_name = 'error' AND event_ms BETWEEN {NOW_MS - 30 * DAY_MS} AND {NOW_MS}"),
    _EVENT_REQUEST_SQL.format(
        name="first_sale", one=_attribute("item"), two="NULL", pick="arg_min",
        where=f"event_name = 'purchase' AND event_ms BETWEEN 1775001600000 AND 1777593599999 AND "
              f"{sql_num('props', 'amount')} > 100 AND {_attribute('payment_method')} <> 'cod'"),
    _EVENT_REQUEST_SQL.format(
        name="latest", one="NULL", two="NULL", pick="arg_max",
        where=f"event_ms BETWEEN {NOW_MS - 90 * DAY_MS} AND {NOW_MS}")]))


def report_hourly_active_profiles(spark: SparkSession, base: str, now_ms: int = NOW_MS,
                                  timeframe: str = "last_90_days") -> DataFrame:
    """Exact distinct profiles per tenant and UTC hour; 0 where all events are anonymous."""
    ev = events(spark, base, "profile_id").where(in_range(F.col("event_ms"), *relative_bounds(timeframe, now_ms)))
    return ev.groupBy("project_id", R.interval_start(F.col("event_ms"), "hour").alias("hour")).agg(
        F.count_distinct("profile_id").alias("profiles"))


REPORT_HOURLY_ACTIVE_PROFILES_SQL = with_events(f"""
SELECT project_id, event_ms - event_ms % 3600000 AS hour, count(DISTINCT profile_id) AS profiles
FROM ev WHERE event_ms BETWEEN {NOW_MS - 90 * DAY_MS} AND {NOW_MS} GROUP BY ALL""")


def event_lookup(spark: SparkSession, base: str, wanted: list[tuple[str, str]] | None = None) -> DataFrame:
    """Single events by (project_id, event_id), with all their details; by default each project's greatest id."""
    log = tables.event_log(spark, base)
    ids = (log.groupBy("project_id").agg(F.max("event_id").alias("event_id")) if wanted is None
           else spark.createDataFrame(wanted, "project_id string, event_id string"))
    return find_events(log, ids).select("project_id", "event_id", "event_name", "cts", "sts", "profile_id", "props", "ctx")


EVENT_LOOKUP_SQL = with_events("""
SELECT project_id, event_id, event_name, cts, sts, profile_id, props, ctx FROM ev
WHERE (project_id, event_id) IN (SELECT (project_id, max(event_id)) FROM event_log GROUP BY project_id)""")


def report_calendar_month(spark: SparkSession, base: str, now_ms: int = NOW_MS) -> DataFrame:
    """Events in this and last calendar month, in each tenant's own time zone.

    Month bounds are computed per project (a small, fixed-size table) and
    joined to the events; every project gets both periods, zero included.
    """
    proj = tables.projects(spark, base).select("project_id", "timezone")
    now_ts = F.timestamp_millis(F.lit(now_ms))
    local_month = F.date_trunc("month", F.from_utc_timestamp(now_ts, F.col("timezone")))
    bounds = proj.select(
        "project_id",
        F.unix_millis(F.to_utc_timestamp(local_month, F.col("timezone"))).alias("this_start"),
        F.unix_millis(F.to_utc_timestamp(F.add_months(local_month, -1).cast("timestamp"),
                                         F.col("timezone"))).alias("last_start"))
    ev = events(spark, base, "profile_id").select("project_id", "event_ms")
    j = ev.join(bounds, "project_id", "inner")
    counts = j.groupBy("project_id").agg(
        F.count_if(in_range(F.col("event_ms"), F.col("this_start"), F.lit(now_ms))).alias("this_month"),
        F.count_if((F.col("event_ms") >= F.col("last_start"))
                   & (F.col("event_ms") < F.col("this_start"))).alias("last_month"))
    full = bounds.select("project_id").join(counts, "project_id", "left")
    return full.select("project_id", F.explode(F.array(
        F.struct(F.lit("this_month").alias("period"), F.coalesce("this_month", F.lit(0)).alias("events")),
        F.struct(F.lit("last_month").alias("period"), F.coalesce("last_month", F.lit(0)).alias("events"))
    )).alias("x")).select("project_id", "x.period", F.col("x.events").cast("bigint").alias("events"))


def browse_events_page(spark: SparkSession, base: str, project_id: str = "media-tamar",
                       event_name: str = "error", page: int = 3, page_size: int = 50) -> DataFrame:
    """One page of a tenant's events, newest first, with the total count."""
    ev = events(spark, base).where((F.col("project_id") == project_id) & (F.col("event_name") == event_name))
    ev = ev.select("event_id", "event_ms", "profile_id")
    out = R.paginate(ev, [F.col("event_ms").desc(), F.col("event_id").asc()], page, page_size)
    return out.select(F.col("position").cast("int"), "event_id", "event_ms", "profile_id", "total")


BROWSE_EVENTS_PAGE_SQL = with_events("""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY event_ms DESC, event_id ASC) AS INTEGER) AS position,
         event_id, event_ms, profile_id, count(*) OVER () AS total
  FROM ev WHERE project_id = 'media-tamar' AND event_name = 'error')
WHERE position BETWEEN 101 AND 150""")


def _profiles_where(spark: SparkSession, base: str, predicate) -> DataFrame:
    p = known_profiles(spark, base).withColumn("pv", J.parse("props"))
    return p.where(predicate(F.col("pv"))).select(*KEY).distinct()


def events_of_profiles(spark: SparkSession, base: str, tag: str = "vip") -> DataFrame:
    """All events of the profiles tagged ``tag``, by semi join on (tenant, profile)."""
    group = _profiles_where(spark, base, lambda pv: F.coalesce(F.array_contains(
        F.try_variant_get(pv, '$["tags"]', "array<string>"), F.lit(tag)), F.lit(False))
        & (J.kind(J.member(pv, "tags")) == "array"))
    ev = events(spark, base)
    return ev.join(group, list(KEY), "left_semi").select("project_id", "event_id", "profile_id", "event_name")


def event_summary_for_profiles(spark: SparkSession, base: str, plan: str = "pro") -> DataFrame:
    """All-time event counts by name for the profiles on a plan."""
    group = _profiles_where(spark, base, lambda pv: J.string(pv, "plan") == plan)
    ev = events(spark, base).join(group, list(KEY), "left_semi")
    return ev.groupBy("project_id", "event_name").agg(F.count(F.lit(1)).alias("count"))


EVENT_SUMMARY_FOR_PROFILES_SQL = with_events(f"""
, grp AS (SELECT DISTINCT project_id, profile_id FROM profiles WHERE {sql_str('props', 'plan')} = 'pro')
SELECT project_id, event_name, count(*) AS count FROM ev
WHERE EXISTS (SELECT 1 FROM grp g WHERE g.project_id = ev.project_id AND g.profile_id = ev.profile_id)
GROUP BY ALL""")


def profile_timeline(spark: SparkSession, base: str, plan: str = "pro", now_ms: int = NOW_MS,
                     timeframe: str = "last_30_days", names=("page_view", "purchase"),
                     unit: str = "day") -> DataFrame:
    """Event counts per time bucket for a profile group; empty buckets are absent."""
    lo, hi = relative_bounds(timeframe, now_ms)
    group = _profiles_where(spark, base, lambda pv: J.string(pv, "plan") == plan)
    ev = (events(spark, base).where(in_range(F.col("event_ms"), lo, hi) & F.col("event_name").isin(*names))
          .join(group, list(KEY), "left_semi"))
    return ev.groupBy("project_id", R.date_bucket(F.col("event_ms"), unit).alias("bucket")).agg(
        F.count(F.lit(1)).alias("count"))


def timeline_by_event(spark: SparkSession, base: str, project_id: str = "app-kestrel",
                      now_ms: int = NOW_MS, timeframe: str = "last_14_days",
                      unit: str = "week") -> DataFrame:
    """One series per event name, zero-filled over every bucket seen in any series."""
    lo, hi = relative_bounds(timeframe, now_ms)
    ev = events(spark, base, "profile_id").where((F.col("project_id") == project_id) & in_range(F.col("event_ms"), lo, hi))
    counts = ev.groupBy(R.date_bucket(F.col("event_ms"), unit).alias("bucket"), "event_name").agg(
        F.count(F.lit(1)).alias("count"))
    return R.zero_filled(counts, "bucket", "event_name", "count")


def project_overview(spark: SparkSession, base: str, now_ms: int = NOW_MS, active_days: int = 30) -> DataFrame:
    """Total events and profiles active in the last ``active_days`` days, per project."""
    ev = events(spark, base, "profile_id")
    active = in_range(F.col("event_ms"), now_ms - active_days * DAY_MS, now_ms)
    agg = ev.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct(F.when(active, F.col("profile_id"))).alias("active_profiles"))
    proj = tables.projects(spark, base).select("project_id").distinct()
    return proj.join(agg, "project_id", "left").select(
        "project_id", F.coalesce("total_events", F.lit(0)).cast("bigint").alias("total_events"),
        F.coalesce("active_profiles", F.lit(0)).cast("bigint").alias("active_profiles"))


PROJECT_OVERVIEW_SQL = with_events(f"""
SELECT p.project_id, coalesce(a.total_events, 0) AS total_events,
       coalesce(a.active_profiles, 0) AS active_profiles
FROM (SELECT DISTINCT project_id FROM projects) p LEFT JOIN (
  SELECT project_id, count(*) AS total_events,
         count(DISTINCT CASE WHEN event_ms BETWEEN {NOW_MS - 30 * DAY_MS} AND {NOW_MS} THEN profile_id END)
           AS active_profiles
  FROM ev GROUP BY project_id) a USING (project_id)""")


def segment_breakdown(spark: SparkSession, base: str, attribute: str = "country") -> DataFrame:
    """Events, distinct profiles and purchase revenue per value of a stored profile attribute."""
    ev = events(spark, base).select("project_id", "profile_id", "event_name",
                                    J.number(J.parse("props"), "amount").alias("amount"))
    attr = profile_strings(spark, base, attribute)
    j = ev.join(attr, list(KEY), "left")
    return j.groupBy("project_id", attribute).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("profile_id").alias("profiles"),
        F.sum(F.when(F.col("event_name") == "purchase", F.col("amount"))).alias("revenue"))


SEGMENT_BREAKDOWN_SQL = with_events(f"""
SELECT e.project_id, p.country, count(*) AS events, count(DISTINCT e.profile_id) AS profiles,
       sum(CASE WHEN e.event_name = 'purchase' THEN {sql_num('e.props', 'amount')} END) AS revenue
FROM ev e LEFT JOIN (SELECT DISTINCT project_id, profile_id, {sql_str('props', 'country')} AS country
                     FROM profiles) p
  ON e.project_id = p.project_id AND e.profile_id = p.profile_id
GROUP BY ALL""")


def export_report(spark: SparkSession, base: str, out_dir: str | None = None,
                  now_ms: int = NOW_MS) -> DataFrame:
    """Export the 7-day event-count report as a CSV folder (with header) and a JSON-lines folder.

    Files go to ``out_dir`` (a fresh folder under the session's checkpoint
    root by default). The returned rows are read back from the JSON export
    with the report's schema, so they are exactly what was written.
    """
    from eventlens.sources.sinks import export

    report = report_event_counts(spark, base, now_ms)
    target = out_dir or _fresh_dir(spark, "export")
    return export(report, target)


def _fresh_dir(spark: SparkSession, purpose: str) -> str:
    from eventlens.session import scratch_path
    return scratch_path(spark, purpose)


REPORT_CALENDAR_MONTH_SQL = with_events(f"""
, b AS (SELECT project_id,
          epoch_ms(timezone(timezone, date_trunc('month', timezone(timezone, make_timestamptz({NOW_MS} * 1000)))))
            AS this_start,
          epoch_ms(timezone(timezone, date_trunc('month', timezone(timezone, make_timestamptz({NOW_MS} * 1000)))
            - INTERVAL 1 MONTH)) AS last_start
        FROM projects),
c AS (SELECT b.project_id,
        count(e.event_id) FILTER (WHERE e.event_ms BETWEEN b.this_start AND {NOW_MS}) AS this_month,
        count(e.event_id) FILTER (WHERE e.event_ms >= b.last_start AND e.event_ms < b.this_start) AS last_month
      FROM b LEFT JOIN ev e USING (project_id) GROUP BY b.project_id)
SELECT project_id, 'this_month' AS period, this_month AS events FROM c
UNION ALL SELECT project_id, 'last_month', last_month FROM c""")


EVENTS_OF_PROFILES_SQL = with_events("""
, grp AS (SELECT DISTINCT project_id, profile_id FROM profiles
          WHERE json_type(props, '$.tags') = 'ARRAY'
            AND list_contains(json_extract_string(props, '$.tags[*]'), 'vip'))
SELECT project_id, event_id, profile_id, event_name FROM ev
WHERE EXISTS (SELECT 1 FROM grp g WHERE g.project_id = ev.project_id AND g.profile_id = ev.profile_id)""")


PROFILE_TIMELINE_SQL = with_events(f"""
, grp AS (SELECT DISTINCT project_id, profile_id FROM profiles WHERE {sql_str('props', 'plan')} = 'pro')
SELECT project_id, CAST(epoch_ms(event_ms) AS DATE) AS bucket, count(*) AS count FROM ev
WHERE event_ms BETWEEN {NOW_MS - 30 * DAY_MS} AND {NOW_MS} AND event_name IN ('page_view', 'purchase')
  AND EXISTS (SELECT 1 FROM grp g WHERE g.project_id = ev.project_id AND g.profile_id = ev.profile_id)
GROUP BY ALL""")


TIMELINE_BY_EVENT_SQL = with_events(f"""
, f AS (SELECT CAST(date_trunc('week', epoch_ms(event_ms)) AS DATE) AS bucket, event_name FROM ev
        WHERE project_id = 'app-kestrel' AND event_ms BETWEEN {NOW_MS - 14 * DAY_MS} AND {NOW_MS}),
c AS (SELECT bucket, event_name, count(*) AS n FROM f GROUP BY ALL)
SELECT b.bucket, n.event_name, coalesce(c.n, 0) AS count
FROM (SELECT DISTINCT bucket FROM f) b CROSS JOIN (SELECT DISTINCT event_name FROM f) n
LEFT JOIN c ON c.bucket = b.bucket AND c.event_name = n.event_name""")


# The export holds exactly the 7-day event-count report.
EXPORT_REPORT_SQL = REPORT_EVENT_COUNTS_SQL
