"""Segment members day by day against the members computed for single days."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from eventlens.model import DAY_MS, KEY, NOW_MS
from eventlens.operators import segments as SG
from eventlens.plans import segments
from eventlens.plans.common import events, known_profiles
from eventlens.sources import tables
from tests.conftest import data_dir

FIRST = dt.date(2026, 3, 1)


def day_end(day: dt.date) -> int:
    return NOW_MS - (dt.date(2026, 5, 31) - day).days * DAY_MS


def members_on(events, profiles, segs, day: dt.date) -> set:
    """Members as of the end of one day, from the events that had arrived."""
    now = day_end(day)
    return {tuple(r) for r in SG.members(events.where(F.col("sts") <= now), profiles, segs(now), now).collect()}


def on_day(history, day: dt.date) -> set:
    return {tuple(r) for r in history.where(F.col("day") == day).select("segment_id", *KEY).collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_saved_segments(spark, folder, tmp_path):
    base = data_dir(folder)
    history = segments.segment_membership_history(spark, base).cache()
    defs = tables.segment_defs(spark, base)
    ev, profiles = events(spark, base).cache(), known_profiles(spark, base)
    for day in (FIRST, dt.date(2026, 4, 7), dt.date(2026, 5, 31)):
        assert on_day(history, day) == members_on(ev, profiles, lambda now: SG.load_segments(defs, now), day), day
    sizes = SG.segment_sizes(history, SG.load_segments(defs), FIRST, 92)
    assert sizes.count() == 92 * defs.count() and sizes.agg(F.sum("members")).first()[0] == history.count()


def test_rows_per_day_are_not_shuffled(spark, capsys):
    """Sums are brought together by profile before they are copied to the days."""
    segments.segment_membership_history(spark, data_dir("sf0.001")).explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(project_id" in plan and not re.search(r"hashpartitioning\([^)]*\bd#", plan)


def test_all_kinds_of_rules(spark):
    """Averages, extremes, distinct texts and dates, which can't be subtracted from a sum."""
    base = data_dir("sf0.01")

    def segs(now):
        event = lambda agg, prop, op, value, name="*", **more: {
            "type": "event", "eventName": name, "aggregation": agg, "aggregationProperty": prop, "comparisonOp": op,
            "comparisonValue": value, **more}
        made = {
            "avg": [event("AVG", "amount", "GTE", 150, "purchase")], "max": [event("MAX", "duration_ms", "GT", 60000)],
            "min": [event("MIN", "duration_ms", "LT", 2000)], "unique": [event("UNIQUE", "page", "GTE", 3)],
            "few": [event("COUNT", None, "LTE", 1), {"type": "profile", "property": "last_active_at", "operator": "IN_RECENT_DAYS", "value": 60}],
            "broken": [event("MEDIAN", "amount", "GT", 1)]}
        return [SG.Segment(k, None, "AND", tuple(rules), now - 10 * DAY_MS, now, 10 * DAY_MS) for k, rules in made.items()]

    ev, profiles = events(spark, base).cache(), known_profiles(spark, base)
    history = SG.membership_history(ev, profiles, segs(NOW_MS), FIRST, 40).cache()
    for day in (dt.date(2026, 3, 2), dt.date(2026, 4, 9)):
        wanted = members_on(ev, profiles, segs, day)
        assert on_day(history, day) == wanted and len({r[0] for r in wanted}) >= 4
