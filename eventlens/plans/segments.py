"""Segment jobs: single-rule segments, saved segments and segment event lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions import json as J
from eventlens.model import DAY_MS, KEY, NOW_MS
from eventlens.operators import segments as SG
from eventlens.operators.events import in_range, relative_bounds
from eventlens.operators.profiles import BAG
from eventlens.operators.segments import Segment, members
from eventlens.plans.common import events, known_profiles, sql_num, sql_str, with_events
from eventlens.sources import tables


def segment_by_profile_attribute(spark: SparkSession, base: str, prop: str = "vip_level",
                                 at_least: float = 3) -> DataFrame:
    """Profiles whose stored property is a JSON number of at least ``at_least``."""
    p = known_profiles(spark, base)
    return p.where(J.number(J.parse("props"), prop) >= at_least).select(*KEY).distinct()


SEGMENT_BY_PROFILE_ATTRIBUTE_SQL = f"""
SELECT DISTINCT project_id, profile_id FROM profiles WHERE {sql_num('props', 'vip_level')} >= 3"""


def segment_by_event_count(spark: SparkSession, base: str, event_name: str = "purchase",
                           timeframe: str = "last_14_days", now_ms: int = NOW_MS) -> DataFrame:
    """Known profiles (snapshot or events) with no ``event_name`` event in the timeframe, zero counts included."""
    lo, hi = relative_bounds(timeframe, now_ms)
    ev = events(spark, base, "profile_id").where(F.col("profile_id").isNotNull())
    candidates = known_profiles(spark, base).select(*KEY).unionByName(ev.select(*KEY)).distinct()
    did = ev.where((F.col("event_name") == event_name) & in_range(F.col("event_ms"), lo, hi)).select(*KEY)
    return candidates.join(did, list(KEY), "left_anti")


SEGMENT_BY_EVENT_COUNT_SQL = with_events(f"""
, c AS (SELECT project_id, profile_id FROM profiles UNION SELECT project_id, profile_id FROM ev
        WHERE profile_id IS NOT NULL)
SELECT project_id, profile_id FROM c WHERE NOT EXISTS (SELECT 1 FROM ev WHERE ev.project_id = c.project_id
  AND ev.profile_id = c.profile_id AND ev.event_name = 'purchase'
  AND ev.event_ms BETWEEN {NOW_MS - 14 * DAY_MS} AND {NOW_MS})""")


def segment_by_aggregate(spark: SparkSession, base: str, start_ms: int = 1772323200000,
                         end_ms: int = 1780271999999, threshold: float = 500.0) -> DataFrame:
    """Profiles whose summed purchase amount in the period exceeds ``threshold``."""
    ev = events(spark, base).where(F.col("profile_id").isNotNull() & (F.col("event_name") == "purchase")
                                   & in_range(F.col("event_ms"), start_ms, end_ms))
    spend = ev.groupBy(*KEY).agg(F.sum(J.number(J.parse("props"), "amount")).alias("spend"))
    return spend.where(F.col("spend") > threshold)


SEGMENT_BY_AGGREGATE_SQL = with_events(f"""
SELECT project_id, profile_id, sum({sql_num('props', 'amount')}) AS spend FROM ev
WHERE profile_id IS NOT NULL AND event_name = 'purchase' AND event_ms BETWEEN 1772323200000 AND 1780271999999
GROUP BY ALL HAVING sum({sql_num('props', 'amount')}) > 500""")


def segment_members(spark: SparkSession, base: str, now_ms: int = NOW_MS) -> DataFrame:
    """Members of every saved segment."""
    segs = SG.load_segments(tables.segment_defs(spark, base), now_ms)
    return SG.members(events(spark, base), known_profiles(spark, base), segs)


def segment_membership_history(spark: SparkSession, base: str, first_day: dt.date = dt.date(2026, 3, 1),
                               days: int = 92) -> DataFrame:
    """Members of every saved segment at the end of each UTC day of the period."""
    segs = SG.load_segments(tables.segment_defs(spark, base))
    return SG.membership_history(events(spark, base), known_profiles(spark, base), segs, first_day, days)


def write_segment_sizes(spark: SparkSession, base: str, path: str, first_day: dt.date = dt.date(2026, 3, 1),
                        days: int = 92) -> None:
    """Write each segment's size at the end of each day, zeros included."""
    segs = SG.load_segments(tables.segment_defs(spark, base))
    history = segment_membership_history(spark, base, first_day, days)
    SG.segment_sizes(history, segs, first_day, days).write.mode("overwrite").parquet(path)


def segment_events(spark: SparkSession, base: str, timeframe: str = "last_7_days", now_ms: int = NOW_MS,
                   event_name: str = "error", prop: str = "error_code", needle: str = "PAYMENT") -> DataFrame:
    """Events in a segment's timeframe matching its predicate (name and a property containing text)."""
    lo, hi = relative_bounds(timeframe, now_ms)
    ev = events(spark, base).where(in_range(F.col("event_ms"), lo, hi) & (F.col("event_name") == event_name))
    hit = F.coalesce(F.contains(J.string(J.parse("props"), prop), F.lit(needle)), F.lit(False))
    return ev.where(hit).select("project_id", "event_id", "profile_id", "event_ms")


SEGMENT_EVENTS_SQL = with_events(f"""
SELECT project_id, event_id, profile_id, event_ms FROM ev
WHERE event_ms BETWEEN {NOW_MS - 7 * DAY_MS} AND {NOW_MS} AND event_name = 'error'
  AND coalesce(contains({sql_str('props', 'error_code')}, 'PAYMENT'), false)""")


_LAST_90_DAYS = (NOW_MS - 90 * DAY_MS, NOW_MS)
#: Audiences of all tenants by date, flag, pattern and event rules.
AUDIENCES = [
    Segment("recent", None, "AND", (
        {"type": "profile", "property": "last_active_at", "operator": "IN_RECENT_DAYS", "value": 180},
        {"type": "profile", "property": "plan", "operator": "NEQ", "value": "free"}), *_LAST_90_DAYS),
    Segment("named", None, "AND", (
        {"type": "profile", "property": "premium", "operator": "IS_TRUE"},
        {"type": "profile", "property": "name", "operator": "REGEX_MATCH", "value": "[A-Z][a-z]+ .*"}), *_LAST_90_DAYS),
    Segment("buyers", None, "OR", (
        {"type": "profile", "property": "company", "operator": "ENDS_WITH", "value": " GmbH"},
        {"type": "event", "eventName": "purchase", "aggregation": "AVG", "aggregationProperty": "amount",
         "comparisonOp": "GTE", "comparisonValue": 150}), *_LAST_90_DAYS),
    Segment("explorers", None, "AND", (
        {"type": "event", "eventName": "*", "aggregation": "UNIQUE", "aggregationProperty": "page",
         "comparisonOp": "GTE", "comparisonValue": 10},
        {"type": "event", "eventName": "page_view", "aggregation": "MAX", "aggregationProperty": "duration_ms",
         "comparisonOp": "LT", "comparisonValue": 30000}), *_LAST_90_DAYS),
]


def audience_members(spark: SparkSession, base: str, audiences: list[Segment] | None = None,
                     now_ms: int = NOW_MS) -> DataFrame:
    """Stored profiles that belong to each audience.

    Rules also see when a profile was last active and whether it is premium
    (a vip_level above 3).
    """
    stored = known_profiles(spark, base)
    premium = F.coalesce(J.number(J.parse("props"), "vip_level") > 3, F.lit(False))
    own = F.map_filter(F.from_json("props", BAG), lambda k, v: ~k.isin("last_active_at", "premium"))
    added = F.create_map(F.lit("last_active_at"), F.parse_json(F.col("updated_at").cast("string")),
                         F.lit("premium"), F.parse_json(premium.cast("string")))
    profiles = stored.withColumn("props", F.to_json(F.map_concat(own, added)))
    found = members(events(spark, base), profiles, AUDIENCES if audiences is None else audiences, now_ms)
    return found.join(stored, list(KEY), "left_semi").select(F.col("segment_id").alias("audience"), *KEY)


AUDIENCE_MEMBERS_SQL = with_events(f"""
, e AS (SELECT project_id, profile_id,
               avg({sql_num('props', 'amount')}) FILTER (WHERE event_name = 'purchase') AS spent,
               count(DISTINCT {sql_str('props', 'page')}) AS pages,
               max({sql_num('props', 'duration_ms')}) FILTER (WHERE event_name = 'page_view') AS longest
        FROM ev WHERE event_ms BETWEEN {NOW_MS - 90 * DAY_MS} AND {NOW_MS} GROUP BY ALL),
p AS (SELECT DISTINCT ON (project_id, profile_id) * FROM profiles),
j AS (SELECT p.*, spent, pages, longest FROM p
      LEFT JOIN e ON e.project_id = p.project_id AND e.profile_id = p.profile_id)
SELECT 'recent' AS audience, project_id, profile_id FROM j
WHERE updated_at >= {NOW_MS - 180 * DAY_MS} AND {sql_str('props', 'plan')} <> 'free'
UNION ALL SELECT 'named', project_id, profile_id FROM j
WHERE {sql_num('props', 'vip_level')} > 3 AND regexp_full_match({sql_str('props', 'name')}, '[A-Z][a-z]+ .*')
UNION ALL SELECT 'buyers', project_id, profile_id FROM j
WHERE ends_with({sql_str('props', 'company')}, ' GmbH') OR spent >= 150
UNION ALL SELECT 'explorers', project_id, profile_id FROM j WHERE pages >= 10 AND longest < 30000""")
