"""General reports, sliding windows, broken rules and profile messages on small inputs."""

from __future__ import annotations

import json

import pytest

from eventlens.model import EVENT_SCHEMA, NOW_MS
from eventlens.operators import reports as R
from eventlens.operators.events import with_event_time
from eventlens.operators.requests import ReportRequest, report
from eventlens.operators.segments import Segment, members
from eventlens.streaming import jobs

HOUR = 3_600_000


def _events(spark, rows):
    return with_event_time(spark.createDataFrame(
        [(f"e{i}", "p", name, ms, ms, "u", json.dumps(props), "{}") for i, (name, ms, props) in enumerate(rows)],
        EVENT_SCHEMA))


@pytest.mark.parametrize("request_", [
    ReportRequest("count", timeframe=(None, 5)), ReportRequest("count", timeframe=(5, 4)),
    ReportRequest("count", events=()), ReportRequest("sum"), ReportRequest("tops")])
def test_incomplete_requests_are_refused(spark, request_):
    with pytest.raises(ValueError):
        report(_events(spark, [("a", 1, {})]), request_)


def test_report_groups_and_measures(spark):
    ev = _events(spark, [("buy", NOW_MS, {"x": 2, "k": "a"}), ("buy", NOW_MS, {"x": "9", "k": "a"}),
                         ("buy", NOW_MS, {"x": 5, "k": 1}), ("see", NOW_MS, {"x": 7, "k": "a"})])
    rows = report(ev, ReportRequest("sum", "x", events=("buy",), group_by=("k",))).collect()
    assert {(r.group_1, r.value) for r in rows} == {("a", 2.0), (None, 5.0)}
    rows = report(ev, ReportRequest("count", where=R.Condition("x", "greater_than", 4))).collect()
    assert [r.value for r in rows] == [2.0]


def test_late_events_count_in_their_windows(spark, tmp_path):
    source, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    day = 24 * HOUR
    for rows in ([("purchase", 10 * day, {"amount": 4})], [("purchase", 10 * day + 1, {"amount": 8}), ("view", 2 * day, {})]):
        _events(spark, rows).drop("event_ms").write.mode("append").parquet(source)
        stream = spark.readStream.schema(EVENT_SCHEMA).parquet(source)
        jobs.start_sliding_metrics(stream, out, ckpt, size="1 hour", slide="1 hour").awaitTermination()
    rows = jobs.window_metrics(spark, out).orderBy("window_start").collect()
    assert [(r.events, r.avg_purchase_amount) for r in rows] == [(1, None), (2, 6.0)]


def test_a_broken_rule_stops_only_its_segment(spark):
    profiles = spark.createDataFrame([("u", "p", '{"name": "Ada", "seen": %d}' % NOW_MS)],
                                     "profile_id string, project_id string, props string")
    rule = lambda op, value, name="name": ({"type": "profile", "property": name, "operator": op, "value": value},)
    segments = [Segment(name, "p", "AND", rules, None, None) for name, rules in {
        "pattern": rule("REGEX_MATCH", "(A"), "operator": rule("LIKES", "A"), "rules": None,
        "good": rule("REGEX_MATCH", r"\p{Lu}.*"), "recent": rule("IN_RECENT_DAYS", 2, "seen")}.items()]
    found = members(_events(spark, [("a", 1, {})]), profiles, segments)
    assert {r.segment_id for r in found.collect()} == {"good", "recent"}
