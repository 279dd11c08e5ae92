"""Trend, attribution, cohort, funnel and session reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions import json as J
from eventlens.model import DAY_MS, KEY, NOW_MS
from eventlens.operators import reports as R
from eventlens.operators import segments as SG
from eventlens.operators import sequence as S
from eventlens.operators.events import canonical_events, in_range, relative_bounds, utc_date
from eventlens.operators.requests import trend
from eventlens.sources import tables
from eventlens.plans.common import CANONICAL_EVENTS_SQL, events, known_profiles, profile_strings, sql_num, sql_str, with_events


def trend_people_actions_by_segment(spark: SparkSession, base: str, now_ms: int = NOW_MS,
                                    days: int = 14, min_purchases: int = 3,
                                    min_amount: float = 50.0) -> DataFrame:
    """Daily people and actions by plan for frequent buyers.

    The segment is every profile with at least ``min_purchases`` purchases of
    more than ``min_amount`` in the last ``days`` days; the trend counts all
    of its members' events in that window, split by the stored plan.
    Distinct people per group run as Spark's two-level distinct aggregation,
    so one busy profile never forces a group into a single task.
    """
    ev = events(spark, base).where(in_range(F.col("event_ms"), now_ms - days * DAY_MS, now_ms))
    ev = ev.select(*KEY, "event_name", "event_ms", J.parse("props").alias("pv"))
    members = (ev.where((F.col("event_name") == "purchase")
                        & (J.number(F.col("pv"), "amount") > min_amount))
               .groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") >= min_purchases).select(*KEY))
    member_events = ev.join(members, list(KEY), "left_semi")
    plans = profile_strings(spark, base, "plan")
    joined = member_events.join(plans, list(KEY), "left")
    return (joined.groupBy("project_id", utc_date(F.col("event_ms")).alias("day"), "plan")
            .agg(F.count_distinct("profile_id").alias("people"),
                 F.count(F.lit(1)).alias("actions")))


TREND_PEOPLE_ACTIONS_BY_SEGMENT_SQL = with_events(f"""
, win AS (SELECT * FROM ev WHERE event_ms BETWEEN {NOW_MS - 14 * DAY_MS} AND {NOW_MS}),
members AS (SELECT project_id, profile_id FROM win
            WHERE event_name = 'purchase' AND {sql_num('props', 'amount')} > 50
            GROUP BY ALL HAVING count(*) >= 3),
plans AS (SELECT DISTINCT project_id, profile_id, {sql_str('props', 'plan')} AS plan FROM profiles)
SELECT w.project_id, CAST(epoch_ms(w.event_ms) AS DATE) AS day, p.plan,
       count(DISTINCT w.profile_id) AS people, count(*) AS actions
FROM win w JOIN members m ON w.project_id = m.project_id AND w.profile_id = m.profile_id
LEFT JOIN plans p ON w.project_id = p.project_id AND w.profile_id = p.profile_id
GROUP BY ALL""")


def trend_by_saved_segment(spark: SparkSession, base: str, now_ms: int = NOW_MS, timeframe: str = "last_30_days",
                           interval: str = "day", dimension: str = "ctx.os",
                           measured: str = "props.duration_ms") -> DataFrame:
    """People, actions and the mean of a property per interval for the members of every saved segment.

    ``dimension`` splits each series by a text and ``measured`` is averaged
    where it is a number; both are keys of ``props`` or ``ctx``. Members are
    those of today; a segment's own timeframe decides on membership alone.
    """
    read = lambda path, reader: reader(J.parse(path.split(".", 1)[0]), path.split(".", 1)[1])
    ev = events(spark, base)
    segs = SG.load_segments(tables.segment_defs(spark, base), now_ms)
    members = SG.members(ev, known_profiles(spark, base), segs, now_ms)
    rows = ev.where(in_range(F.col("event_ms"), *relative_bounds(timeframe, now_ms))).select(
        *KEY, R.date_bucket(F.col("event_ms"), interval).alias(interval),
        read(dimension, J.string).alias(dimension.split(".", 1)[1]), read(measured, J.number).alias("_x"))
    return (rows.join(members, list(KEY)).groupBy("segment_id", interval, dimension.split(".", 1)[1])
            .agg(F.count_distinct(*KEY).alias("people"), F.count(F.lit(1)).alias("actions"), F.avg("_x").alias("duration")))


def rolling_active_profiles(spark: SparkSession, base: str, first_day: dt.date = dt.date(2026, 3, 1),
                            days: int = 92) -> DataFrame:
    """Profiles active on each day, in the 7 days and in the 30 days that end with it, per tenant."""
    return R.rolling_active(events(spark, base, "profile_id"), {"daily": 1, "weekly": 7, "monthly": 30}, first_day, days)


ROLLING_ACTIVE_PROFILES_SQL = with_events("""
, a AS (SELECT DISTINCT project_id, profile_id, CAST(epoch_ms(event_ms) AS DATE) AS day FROM ev WHERE profile_id IS NOT NULL),
d AS (SELECT project_id, CAST(unnest(generate_series(DATE '2026-03-01', DATE '2026-05-31', INTERVAL 1 DAY)) AS DATE) AS day
      FROM (SELECT DISTINCT project_id FROM a))
SELECT d.project_id, d.day, count(DISTINCT a.profile_id) FILTER (WHERE a.day = d.day) AS daily,
       count(DISTINCT a.profile_id) FILTER (WHERE a.day > d.day - 7) AS weekly, count(DISTINCT a.profile_id) AS monthly
FROM d LEFT JOIN a ON a.project_id = d.project_id AND a.day BETWEEN d.day - 29 AND d.day GROUP BY ALL""")


def trend_daily(spark: SparkSession, base: str, now_ms: int = NOW_MS, days: int = 30,
                event_name: str = "purchase") -> DataFrame:
    """Daily purchases and revenue per tenant over the last ``days`` days."""
    ev = events(spark, base).where((F.col("event_name") == event_name)
                                   & in_range(F.col("event_ms"), now_ms - days * DAY_MS, now_ms))
    return (ev.select("project_id", utc_date(F.col("event_ms")).alias("bucket"),
                      J.number(J.parse("props"), "amount").alias("amount"))
            .groupBy("project_id", "bucket")
            .agg(F.count(F.lit(1)).alias("actions"), F.sum("amount").alias("revenue")))


TREND_DAILY_SQL = with_events(f"""
SELECT project_id, CAST(epoch_ms(event_ms) AS DATE) AS bucket, count(*) AS actions,
       sum({sql_num('props', 'amount')}) AS revenue
FROM ev WHERE event_name = 'purchase' AND event_ms BETWEEN {NOW_MS - 30 * DAY_MS} AND {NOW_MS}
GROUP BY ALL""")


def trend_compare_previous_period(spark: SparkSession, base: str, now_ms: int = NOW_MS,
                                  days: int = 7, comparison: str = "previous_period") -> DataFrame:
    """Daily actions in the last ``days`` days against an earlier period of equal length.

    ``previous_period`` compares with the ``days`` days just before;
    ``same_period_last_year`` with the same days 52 weeks earlier (weekdays
    line up). Day offset k counts whole days from the start of each period.
    Every project with an event in either period gets a row for every k.
    """
    shift = {"previous_period": days, "same_period_last_year": 364}.get(comparison)
    if shift is None:
        raise ValueError(f"unknown comparison {comparison!r}")
    cur_lo = now_ms - days * DAY_MS
    prev_lo, prev_hi = cur_lo - shift * DAY_MS, now_ms - shift * DAY_MS
    ms = F.col("event_ms")
    ev = events(spark, base).where(((ms >= cur_lo) & (ms < now_ms)) | ((ms >= prev_lo) & (ms < prev_hi)))
    current = ms >= cur_lo
    start = F.when(current, F.lit(cur_lo)).otherwise(F.lit(prev_lo))
    k = F.floor((F.col("event_ms") - start) / DAY_MS).cast("int")
    counts = ev.groupBy("project_id", k.alias("k")).agg(
        F.count_if(current).alias("current"), F.count_if(~current).alias("previous"))
    grid = counts.select("project_id").distinct().select(
        "project_id", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("k"))
    out = grid.join(counts, ["project_id", "k"], "left").select(
        "project_id", "k",
        F.coalesce("current", F.lit(0)).cast("bigint").alias("current"),
        F.coalesce("previous", F.lit(0)).cast("bigint").alias("previous"))
    return out.withColumn("change", F.try_divide(F.col("current") - F.col("previous"),
                                                 F.col("previous").cast("double")))


TREND_COMPARE_PREVIOUS_PERIOD_SQL = with_events(f"""
, c AS (
  SELECT project_id, CAST(floor((event_ms - CASE WHEN event_ms >= {NOW_MS - 7 * DAY_MS}
           THEN {NOW_MS - 7 * DAY_MS} ELSE {NOW_MS - 14 * DAY_MS} END) / {DAY_MS}) AS INTEGER) AS k,
         count(*) FILTER (WHERE event_ms >= {NOW_MS - 7 * DAY_MS}) AS cur,
         count(*) FILTER (WHERE event_ms < {NOW_MS - 7 * DAY_MS}) AS prev
  FROM ev WHERE event_ms >= {NOW_MS - 14 * DAY_MS} AND event_ms < {NOW_MS} GROUP BY ALL),
g AS (SELECT DISTINCT project_id, CAST(unnest(range(0, 7)) AS INTEGER) AS k FROM c)
SELECT g.project_id, g.k, coalesce(cur, 0) AS current, coalesce(prev, 0) AS previous,
       CASE WHEN coalesce(prev, 0) = 0 THEN NULL ELSE (coalesce(cur, 0) - prev) / prev END AS change
FROM g LEFT JOIN c USING (project_id, k)""")


def trend_by_interval(spark: SparkSession, base: str, now_ms: int = NOW_MS, days: int = 90,
                      event_name: str = "purchase", attribute: str = "amount",
                      label: str = "device_type") -> DataFrame:
    """People, actions and mean amount of purchases per hour, day, week and month, split by device."""
    ev = events(spark, base).where((F.col("event_name") == event_name)
                                   & in_range(F.col("event_ms"), now_ms - days * DAY_MS, now_ms))
    return trend(ev, ("hour", "day", "week", "month"), attribute, label).select(
        "interval", "project_id", "bucket", "label", "people", "actions", "average")


TREND_BY_INTERVAL_SQL = with_events(f"""
, p AS (SELECT project_id, profile_id, epoch_ms(event_ms) AS ts, {sql_str('ctx', 'device_type')} AS label,
               {sql_num('props', 'amount')} AS amount
        FROM ev WHERE event_name = 'purchase' AND event_ms BETWEEN {NOW_MS - 90 * DAY_MS} AND {NOW_MS}),
u AS (SELECT unnest(['hour', 'day', 'week', 'month']) AS interval)
SELECT interval, project_id, epoch_ms(CAST(date_trunc(interval, ts) AS TIMESTAMP)) AS bucket, label,
       count(DISTINCT profile_id) AS people, count(*) AS actions, avg(amount) AS average
FROM p CROSS JOIN u GROUP BY ALL""")


def trend_same_period_last_year(spark: SparkSession, base: str, first_day: str = "2026-03-03",
                                last_day: str = "2026-05-31") -> DataFrame:
    """Daily actions compared with those on the same month and day one year earlier.

    Events of both years come from the log and its archive together. Every
    project with an event in either period gets a row for every day. The 29th
    of February is compared with the 28th.
    """
    log = tables.event_log(spark, base).unionByName(tables.event_archive(spark, base))
    day, first, last = utc_date(F.col("event_ms")), F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    counts = canonical_events(log, "cts").groupBy("project_id", day.alias("day")).agg(F.count(F.lit(1)).alias("n")).where(
        F.col("day").between(first, last) | F.col("day").between(F.add_months(first, -12), F.add_months(last, -12)))
    grid = counts.select("project_id").distinct().select(
        "project_id", F.explode(F.sequence(first, last)).alias("day")).withColumn("before", F.add_months("day", -12))
    out = (grid.join(counts.withColumnRenamed("n", "current"), ["project_id", "day"], "left")
           .join(counts.select("project_id", F.col("day").alias("before"), F.col("n").alias("previous")),
                 ["project_id", "before"], "left"))
    zero = F.lit(0).cast("bigint")
    return out.select("project_id", "day", F.coalesce("current", zero).alias("current"),
                      F.coalesce("previous", zero).alias("previous")).withColumn(
        "change", F.try_divide((F.col("current") - F.col("previous")).cast("double"), F.col("previous").cast("double")))


TREND_SAME_PERIOD_LAST_YEAR_SQL = f"""
WITH event_log AS (SELECT * FROM main.event_log UNION ALL BY NAME SELECT * FROM event_archive),
ev AS ({CANONICAL_EVENTS_SQL}),
d AS (SELECT project_id, CAST(epoch_ms(event_ms) AS DATE) AS day FROM ev),
c AS (SELECT project_id, day, count(*) AS n FROM d
      WHERE day BETWEEN DATE '2026-03-03' AND DATE '2026-05-31' OR day BETWEEN DATE '2025-03-03' AND DATE '2025-05-31'
      GROUP BY project_id, day),
g AS (SELECT project_id, CAST(unnest(range(DATE '2026-03-03', DATE '2026-06-01', INTERVAL 1 DAY)) AS DATE) AS day
      FROM (SELECT DISTINCT project_id FROM c))
SELECT g.project_id, g.day, coalesce(a.n, 0) AS current, coalesce(b.n, 0) AS previous,
       CASE WHEN b.n > 0 THEN (coalesce(a.n, 0) - b.n) / b.n END AS change
FROM g LEFT JOIN c a ON a.project_id = g.project_id AND a.day = g.day
LEFT JOIN c b ON b.project_id = g.project_id AND b.day = g.day - INTERVAL 1 YEAR"""


def trend_table_pivot(spark: SparkSession, base: str, unit: str = "week") -> DataFrame:
    """Weekly event counts as a table: one row per (tenant, event name) series,
    one column per bucket in ascending order; gaps stay empty (NULL).

    The bucket values become columns through Spark's pivot, which first
    computes the (small) set of distinct buckets.
    """
    ev = events(spark, base)
    counts = ev.groupBy("project_id", F.col("event_name").alias("label"),
                        R.date_bucket(F.col("event_ms"), unit).cast("string").alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"))
    buckets = sorted(r[0] for r in counts.select("bucket").distinct().collect())
    return counts.groupBy("project_id", "label").pivot("bucket", buckets).agg(F.first("n"))


def trend_in_project_timezone(spark: SparkSession, base: str) -> DataFrame:
    """Daily event counts by each tenant's own IANA time zone (daylight saving applied)."""
    proj = tables.projects(spark, base).select("project_id", "timezone").dropDuplicates(["project_id"])
    ev = events(spark, base, "profile_id").select("project_id", "event_ms").join(proj, "project_id", "inner")
    return ev.groupBy("project_id", R.local_date(F.col("event_ms"), F.col("timezone")).alias("local_day")).agg(
        F.count(F.lit(1)).alias("count"))


TREND_IN_PROJECT_TIMEZONE_SQL = with_events("""
SELECT e.project_id, CAST(timezone(p.timezone, make_timestamptz(e.event_ms * 1000)) AS DATE) AS local_day, count(*) AS count
FROM ev e JOIN projects p USING (project_id) GROUP BY ALL""")


def _touches_and_conversions(spark: SparkSession, base: str, touch: str, conversion: str,
                             source_prop: str):
    ev = events(spark, base).where(F.col("profile_id").isNotNull())
    touches = (ev.where(F.col("event_name") == touch)
               .select(*KEY, "event_ms", "event_id",
                       J.string(J.parse("props"), source_prop).alias("source"))
               .where(F.col("source").isNotNull() & (F.col("source") != "")))
    conversions = ev.where(F.col("event_name") == conversion).select(*KEY, "event_ms", "event_id")
    return touches, conversions


def attribution(spark: SparkSession, base: str, model: str = "last_touch", lookback_ms: int = 7 * DAY_MS,
                touch: str = "page_view", conversion: str = "purchase", source_prop: str = "campaign",
                chunk_ms: int = S.CHUNK_MS) -> DataFrame:
    """Credit each conversion to one touch of the same profile within the lookback.

    last_touch: the latest touch strictly before the conversion; first_touch:
    the earliest touch at or after (conversion - lookback) and before it.
    Ties in time break on event_id. Conversions with no touch are credited
    to a NULL name. Both models are exact as-of lookups computed in
    per-(profile, minute) chunks, so a profile with very many events is still
    spread over many tasks and no touch/conversion pairs are materialized.
    """
    touches, conversions = _touches_and_conversions(spark, base, touch, conversion, source_prop)
    chunk = S.chunk_fn(chunk_ms)
    if model == "last_touch":
        hit = S.asof(conversions, touches, list(KEY), F.col("event_ms"), F.col("event_ms"), chunk,
                     ["source", "event_ms"], tiebreak=[F.col("event_id")], backward=True, inclusive=False)
        ok = F.col("m_event_ms") >= F.col("event_ms") - lookback_ms
    elif model == "first_touch":
        hit = S.asof(conversions, touches, list(KEY), F.col("event_ms") - lookback_ms, F.col("event_ms"), chunk,
                     ["source", "event_ms"], tiebreak=[F.col("event_id")], backward=False, inclusive=True)
        ok = F.col("m_event_ms") < F.col("event_ms")
    else:
        raise ValueError(f"unknown attribution model {model!r}")
    credited = hit.select("project_id", F.when(ok, F.col("m_source")).alias("name"))
    return credited.groupBy("project_id", "name").agg(F.count(F.lit(1)).alias("value"))


def attribution_last_touch(spark: SparkSession, base: str) -> DataFrame:
    """Purchases credited to the campaign of the buyer's latest earlier page view within 7 days."""
    return attribution(spark, base, "last_touch")


def attribution_first_touch(spark: SparkSession, base: str) -> DataFrame:
    """Purchases credited to the campaign of the buyer's earliest page view in the 7 days before."""
    return attribution(spark, base, "first_touch")


_ATTRIBUTION_SQL = f"""
, t AS (SELECT project_id, profile_id, event_ms, event_id, {sql_str('props', 'campaign')} AS source
        FROM ev WHERE profile_id IS NOT NULL AND event_name = 'page_view'
          AND coalesce({sql_str('props', 'campaign')}, '') <> ''),
c AS (SELECT project_id, profile_id, event_ms, event_id FROM ev
      WHERE profile_id IS NOT NULL AND event_name = 'purchase'),
hit AS (SELECT c.project_id, c.event_id,
          {{pick}}(t.source, (t.event_ms, t.event_id)) AS name
        FROM c LEFT JOIN t ON c.project_id = t.project_id AND c.profile_id = t.profile_id
          AND t.event_ms >= c.event_ms - {7 * DAY_MS} AND t.event_ms < c.event_ms
        GROUP BY c.project_id, c.event_id)
SELECT project_id, name, count(*) AS value FROM hit GROUP BY ALL"""
ATTRIBUTION_LAST_TOUCH_SQL = with_events(_ATTRIBUTION_SQL.replace("{pick}", "arg_max"))
ATTRIBUTION_FIRST_TOUCH_SQL = with_events(_ATTRIBUTION_SQL.replace("{pick}", "arg_min"))


def cohort_retention(spark: SparkSession, base: str, now_ms: int = NOW_MS, entry: str = "signup") -> DataFrame:
    """Weekly retention by the (Monday, UTC) week of each profile's first ``entry`` event.

    pct is the share of the cohort active (any event) in cohort week +
    period, from period 0 to the week holding ``now``; 0 when nobody was.
    All steps are per-key aggregations with map-side combining.
    """
    ev = events(spark, base, "profile_id").where(F.col("profile_id").isNotNull())
    week = R.date_bucket(F.col("event_ms"), "week")
    cohorts = (ev.where(F.col("event_name") == entry).groupBy(*KEY)
               .agg(F.min("event_ms").alias("first_ms"))
               .select(*KEY, R.date_bucket(F.col("first_ms"), "week").alias("cohort")))
    cohorts = cohorts.where(F.col("cohort") <= F.to_date(F.date_trunc("week", F.timestamp_millis(F.lit(now_ms)))))
    active = ev.select(*KEY, week.alias("week")).distinct()
    last_week = F.to_date(F.date_trunc("week", F.timestamp_millis(F.lit(now_ms))))
    sizes = cohorts.groupBy("project_id", "cohort").agg(F.count(F.lit(1)).alias("size"))
    period = (F.datediff(F.col("week"), F.col("cohort")) / 7).cast("int")
    retained = (cohorts.join(active, list(KEY), "inner")
                .where(F.col("week") >= F.col("cohort"))
                .groupBy("project_id", "cohort", period.alias("period"))
                .agg(F.count(F.lit(1)).alias("active")))
    grid = sizes.select("project_id", "cohort", "size", F.explode(F.sequence(
        F.lit(0), (F.datediff(last_week, F.col("cohort")) / 7).cast("int"))).alias("period"))
    return (grid.join(retained, ["project_id", "cohort", "period"], "left")
            .select("project_id", "cohort", F.col("size").cast("bigint"), F.col("period").cast("int"),
                    (F.lit(100.0) * F.coalesce(F.col("active"), F.lit(0)) / F.col("size")).alias("pct")))


COHORT_RETENTION_SQL = with_events(f"""
, e AS (SELECT * FROM ev WHERE profile_id IS NOT NULL),
co AS (SELECT project_id, profile_id, CAST(date_trunc('week', epoch_ms(min(event_ms))) AS DATE) AS cohort
       FROM e WHERE event_name = 'signup' GROUP BY ALL),
act AS (SELECT DISTINCT project_id, profile_id, CAST(date_trunc('week', epoch_ms(event_ms)) AS DATE) AS week FROM e),
sz AS (SELECT project_id, cohort, count(*) AS size FROM co GROUP BY ALL),
lw AS (SELECT CAST(date_trunc('week', epoch_ms({NOW_MS})) AS DATE) AS lw),
g AS (SELECT project_id, cohort, size, CAST(unnest(range(0, CAST((lw - cohort) / 7 AS BIGINT) + 1)) AS INTEGER) AS period
      FROM sz, lw),
r AS (SELECT co.project_id, co.cohort, CAST((a.week - co.cohort) / 7 AS INTEGER) AS period, count(*) AS n
      FROM co JOIN act a USING (project_id, profile_id) WHERE a.week >= co.cohort GROUP BY ALL)
SELECT g.project_id, g.cohort, g.size, g.period, 100.0 * coalesce(r.n, 0) / g.size AS pct
FROM g LEFT JOIN r USING (project_id, cohort, period)""")


def funnel_conversion(spark: SparkSession, base: str, steps=("page_view", "add_to_cart", "purchase"),
                      window_ms: int = DAY_MS) -> DataFrame:
    """Profiles reaching each step of an ordered funnel within ``window_ms`` of step 1.

    Step 1 is a profile's earliest first-step event; each later step is the
    earliest matching event strictly after the previous step and within the
    window. Each step is a per-profile min joined back to that step's
    events only (AQE splits the partitions of very busy profiles).
    """
    ev = events(spark, base, "profile_id").where(F.col("profile_id").isNotNull()).select(*KEY, "event_name", "event_ms")
    reached = (ev.where(F.col("event_name") == steps[0]).groupBy(*KEY)
               .agg(F.min("event_ms").alias("t1")).withColumn("t", F.col("t1")))
    counts = [reached.groupBy("project_id").agg(F.count(F.lit(1)).alias("n")).withColumn("step", F.lit(1))]
    for i, name in enumerate(steps[1:], start=2):
        cand = ev.where(F.col("event_name") == name).join(reached, list(KEY), "inner")
        cand = cand.where((F.col("event_ms") > F.col("t")) & (F.col("event_ms") <= F.col("t1") + window_ms))
        reached = cand.groupBy(*KEY, "t1").agg(F.min("event_ms").alias("t"))
        counts.append(reached.groupBy("project_id").agg(F.count(F.lit(1)).alias("n")).withColumn("step", F.lit(i)))
    long = counts[0]
    for c in counts[1:]:
        long = long.unionByName(c)
    grid = counts[0].select("project_id").select(
        "project_id", F.explode(F.sequence(F.lit(1), F.lit(len(steps)))).alias("step"))
    return grid.join(long, ["project_id", "step"], "left").select(
        "project_id", F.col("step").cast("int"), F.coalesce("n", F.lit(0)).cast("bigint").alias("profiles"))


FUNNEL_CONVERSION_SQL = with_events(f"""
, e AS (SELECT project_id, profile_id, event_name, event_ms FROM ev WHERE profile_id IS NOT NULL),
s1 AS (SELECT project_id, profile_id, min(event_ms) AS t1 FROM e WHERE event_name = 'page_view' GROUP BY ALL),
s2 AS (SELECT s1.project_id, s1.profile_id, s1.t1, min(e.event_ms) AS t2 FROM s1 JOIN e USING (project_id, profile_id)
       WHERE e.event_name = 'add_to_cart' AND e.event_ms > s1.t1 AND e.event_ms <= s1.t1 + {DAY_MS} GROUP BY ALL),
s3 AS (SELECT s2.project_id, s2.profile_id FROM s2 JOIN e USING (project_id, profile_id)
       WHERE e.event_name = 'purchase' AND e.event_ms > s2.t2 AND e.event_ms <= s2.t1 + {DAY_MS} GROUP BY ALL),
n AS (SELECT project_id, 1 AS step, count(*) AS c FROM s1 GROUP BY ALL
      UNION ALL SELECT project_id, 2, count(*) FROM s2 GROUP BY ALL
      UNION ALL SELECT project_id, 3, count(*) FROM s3 GROUP BY ALL),
g AS (SELECT DISTINCT project_id, unnest([1, 2, 3]) AS step FROM s1)
SELECT g.project_id, CAST(g.step AS INTEGER) AS step, coalesce(n.c, 0) AS profiles
FROM g LEFT JOIN n USING (project_id, step)""")


def session_duration(spark: SparkSession, base: str, gap_ms: int = 1_800_000) -> DataFrame:
    """Sessions per profile, split where the gap to the previous event exceeds ``gap_ms``.

    Events of one stretch of ``gap_ms`` are never further apart than that, so
    they are in one session. They are first summed up per stretch, in parallel
    for any profile, and only these sums are put in order.
    """
    ev = events(spark, base, "profile_id").where(F.col("profile_id").isNotNull())
    stretches = ev.groupBy(*KEY, S.time_chunk("event_ms", max(gap_ms, 1)).alias("stretch")).agg(
        F.min("event_ms").alias("first"), F.max("event_ms").alias("last"), F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*KEY).orderBy("stretch")
    gap = F.col("first") - F.lag("last").over(w)
    starts = stretches.withColumn("start", F.when(gap.isNull() | (gap > gap_ms), F.col("first")))
    return (starts.withColumn("start_ms", F.last("start", ignorenulls=True).over(w))
            .groupBy(*KEY, "start_ms")
            .agg((F.max("last") - F.min("first")).alias("duration_ms"), F.sum("n").alias("events")))


SESSION_DURATION_SQL = with_events("""
, e AS (SELECT project_id, profile_id, event_ms, CASE WHEN event_ms - lag(event_ms) OVER w > 1800000
          OR lag(event_ms) OVER w IS NULL THEN 1 ELSE 0 END AS s
        FROM ev WHERE profile_id IS NOT NULL
        WINDOW w AS (PARTITION BY project_id, profile_id ORDER BY event_ms, event_id)),
f AS (SELECT *, sum(s) OVER (PARTITION BY project_id, profile_id ORDER BY event_ms
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM e)
SELECT project_id, profile_id, min(event_ms) AS start_ms, max(event_ms) - min(event_ms) AS duration_ms,
       count(*) AS events FROM f GROUP BY project_id, profile_id, sid""")
