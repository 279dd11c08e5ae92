"""Saved segments against a brute-force Python evaluation of the same definitions."""

from __future__ import annotations

import json

import pytest

from eventlens.model import DAY_MS, NOW_MS
from eventlens.plans import segments
from tests.conftest import data_dir, duck

_OPS = {"EQ": lambda a, b: a == b, "NEQ": lambda a, b: a != b, "GT": lambda a, b: a > b,
        "GTE": lambda a, b: a >= b, "LT": lambda a, b: a < b, "LTE": lambda a, b: a <= b}


def _is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _test(v, op, value):
    if v is None:
        return False
    if isinstance(value, bool):
        return isinstance(v, bool) and _OPS[op](v, value)
    if _is_num(value):
        return _is_num(v) and _OPS[op](float(v), float(value))
    return isinstance(v, str) and _OPS[op](v, value)


def brute_force(base):
    con = duck(base)
    events = con.sql("SELECT project_id, profile_id, event_name, coalesce(cts, sts), props FROM (SELECT *, "
                     "row_number() OVER (PARTITION BY project_id, event_id ORDER BY sts, cts NULLS LAST, event_name, "
                     "profile_id NULLS LAST, props, ctx) rn FROM event_log) WHERE rn = 1 AND profile_id IS NOT NULL"
                     ).fetchall()
    profiles = {(p, pid): json.loads(props) for p, pid, props in con.sql(
        "SELECT DISTINCT project_id, profile_id, props FROM profiles").fetchall()}
    by_key = {}
    for p, pid, name, ms, props in events:
        by_key.setdefault((p, pid), []).append((name, ms, json.loads(props)))
    keys = set(profiles) | set(by_key)
    out = set()
    for sid, project, logic, rules, tf_start, tf_end, tf_rel in con.sql(
            "SELECT segment_id, project_id, logic, rules, tf_start, tf_end, tf_relative FROM segment_defs").fetchall():
        lo, hi = tf_start, tf_end
        if tf_rel:
            lo, hi = NOW_MS - int(tf_rel.split("_")[1]) * DAY_MS, NOW_MS
        rules = json.loads(rules)
        for key in keys:
            if key[0] != project:
                continue
            results = []
            for rule in rules:
                if rule["type"] == "profile":
                    v = profiles.get(key, {}).get(rule["property"])
                    results.append(_test(v, rule["operator"], rule["value"]))
                    continue
                hits = [props for name, ms, props in by_key.get(key, [])
                        if (lo is None or ms >= lo) and (hi is None or ms <= hi)
                        and (rule["eventName"] == "*" or name == rule["eventName"])
                        and all(_test(props.get(c["property"]), c["operator"], c["value"])
                                for c in rule.get("constraints") or [])]
                if rule["aggregation"] == "COUNT":
                    agg = len(hits)
                else:
                    agg = sum(float(h[rule["aggregationProperty"]]) for h in hits
                              if _is_num(h.get(rule["aggregationProperty"])))
                results.append(_OPS[rule["comparisonOp"]](agg, rule["comparisonValue"]))
            if results and (any(results) if logic == "OR" else all(results)):
                out.add((sid, key[0], key[1]))
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_saved_segments_match_brute_force(spark, sf):
    base = data_dir(sf)
    got = {tuple(r) for r in segments.segment_members(spark, base).collect()}
    assert got == brute_force(base)
