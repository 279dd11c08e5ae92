"""Trigger backfill against a brute-force Python evaluation of the same rules."""

from __future__ import annotations

import json
import math

import pytest

from eventlens.operators import triggers as TR
from tests.conftest import duck

_MISSING = object()


def _resolve(path, ev, profile_props):
    parts = path.split(".")
    if len(parts) == 2 and parts[0] == "event" and parts[1] in TR.ENVELOPE:
        return ev[parts[1]]
    bags = {("event", "props"): ev["props"], ("event", "ctx"): ev["ctx"], ("profile", "props"): profile_props}
    bag = bags.get(tuple(parts[:2]), _MISSING)
    if bag is _MISSING or bag is None or len(parts) < 3:
        return None
    cur = json.loads(bag)
    for k in parts[2:]:
        if not isinstance(cur, dict) or k not in cur:
            return None
        cur = cur[k]
    return cur


def _text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(v)


def _num(v):
    if isinstance(v, bool):
        return math.nan
    if isinstance(v, (int, float)):
        return float(v)
    try:
        return float(str(v).strip())
    except ValueError:
        return math.nan


def _leaf(node, ev, pp):
    v = _resolve(node["path"], ev, pp)
    if v is None:
        return False
    op, val = node["operator"], node.get("value")
    s, t = _text(v), _text(val)
    if op in ("equal", "not_equal", "larger", "less"):
        a, b = _num(v), _num(val)
        nan = math.isnan(a) or math.isnan(b)
        return {"equal": not nan and a == b, "not_equal": nan or a != b,
                "larger": not nan and a > b, "less": not nan and a < b}[op]
    if op in ("is_true", "is_false"):
        return isinstance(v, bool) and v == (op == "is_true")
    return {"is": s == t, "not_is": s != t, "contain": t in s, "not_contain": t not in s,
            "start_with": s.startswith(t), "not_start_with": not s.startswith(t),
            "end_with": s.endswith(t), "not_end_with": not s.endswith(t)}[op]


def _tree(node, ev, pp, top=True):
    if node is None:
        return True
    if "nodes" in node or "logic" in node:
        parts = [_tree(n, ev, pp, False) for n in node.get("nodes") or []]
        if not parts:
            return top or node.get("logic", "AND").upper() == "AND"
        return any(parts) if node.get("logic", "AND").upper() == "OR" else all(parts)
    return _leaf(node, ev, pp)


def _amount(props):
    v = json.loads(props).get("amount")
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def brute_force(base):
    con = duck(base)
    cols = ["project_id", "event_id", "event_name", "cts", "sts", "profile_id", "props", "ctx"]
    rows = con.sql(f"SELECT {', '.join(cols)} FROM (SELECT *, row_number() OVER (PARTITION BY project_id, event_id "
                   "ORDER BY sts, cts NULLS LAST, event_name, profile_id NULLS LAST, props, ctx) rn FROM event_log) "
                   "WHERE rn = 1").fetchall()
    events = [dict(zip(cols, r)) for r in rows]
    prof = {(p, pid): props for p, pid, props in con.sql(
        "SELECT DISTINCT project_id, profile_id, props FROM profiles").fetchall()}
    rules = [dict(zip(["rule_id", "project_id", "status", "frequency", "timeframe", "names", "constraints",
                       "condition", "actions"], r)) for r in con.sql(
        "SELECT rule_id, project_id, status, frequency, timeframe, selected_event_names, constraints, condition, "
        "actions FROM trigger_rules").fetchall()]
    hist = {}
    for e in sorted(events, key=lambda e: (e["sts"], e["event_id"])):
        if e["profile_id"] is not None:
            hist.setdefault((e["project_id"], e["profile_id"]), []).append(e)
    pos = {(e["project_id"], e["event_id"]): i for h in hist.values() for i, e in enumerate(h)}
    passing = []
    for e in events:
        ms = e["cts"] if e["cts"] is not None else e["sts"]
        for r in rules:
            if r["project_id"] != e["project_id"] or r["status"] != "active":
                continue
            if r["names"] and e["event_name"] not in r["names"]:
                continue
            tf = r["timeframe"]
            if tf is not None:
                if tf["absolute"]:
                    if (tf["start"] is not None and ms < tf["start"]) or (tf["end"] is not None and ms > tf["end"]):
                        continue
                elif tf["relative_duration_ms"] is None or not (e["sts"] - tf["relative_duration_ms"] <= ms <= e["sts"]):
                    continue
            tree = json.loads(r["constraints"]) if r["constraints"] else None
            if not _tree(tree, e, prof.get((e["project_id"], e["profile_id"]))):
                continue
            if r["condition"]:
                assert r["condition"] == "coalesce(sum(amount), 0.0) > 1000"
                if e["profile_id"] is None:
                    continue
                h = hist[(e["project_id"], e["profile_id"])]
                i = pos[(e["project_id"], e["event_id"])]
                amounts = [a for a in (_amount(x["props"]) for x in h[max(0, i - 999):i + 1]) if a is not None]
                if not sum(amounts) > 1000:
                    continue
            passing.append((r, e))
    first = {}
    for r, e in passing:
        if r["frequency"] == "once_per_profile" and e["profile_id"] is not None:
            k = (r["rule_id"], e["project_id"], e["profile_id"])
            if k not in first or (e["sts"], e["event_id"]) < (first[k][1]["sts"], first[k][1]["event_id"]):
                first[k] = (r, e)
    fired = [(r, e) for r, e in passing if r["frequency"] != "once_per_profile"] + list(first.values())
    out = set()
    for r, e in fired:
        for i, a in enumerate(r["actions"] or []):
            if a and a["enabled"] is True:
                out.add((e["project_id"], r["rule_id"], e["event_id"], i, e["profile_id"], a["type"]))
    return out


def test_payload_rendering(spark):
    # Made-up event and templates for the test.
    ev = spark.createDataFrame([("p", "r1", "e1", 0, "u1", "purchase", '{"amount": 5999, "name": "a\\"b", "n": null}',
                                 '{"ip": "1.2.3.4"}')],
                               "project_id string, rule_id string, event_id string, action_index int, profile_id string, "
                               "event_name string, props string, ctx string")
    rules = [TR.Rule("r1", "p", "every_time", None, None,
                     ('{"amount": "{{event.props.amount}}", "who": "{{ profile_id }}", "x": "{{event.props.nope}}", '
                      '"n": "{{event.props.name}}", "z": "{{event.props.n}}", "ip": "{{event.ctx.ip}}"}',))]
    out = TR.render_payloads(ev, rules).select("rendered_payload").first()[0]
    assert json.loads(out) == {"amount": "5999", "who": "u1", "x": "", "n": 'a"b', "z": "", "ip": "1.2.3.4"}
    empty = TR.render_payloads(ev, [TR.Rule("r1", "p", "every_time", None, None, (None,))])
    assert empty.select("rendered_payload").first()[0] == "{}"


def test_constraints_parse_each_event_once(spark):
    pairs = spark.createDataFrame([("p", "e", '{"a": 2, "b": 1}', "{}", "r"), ("p", "f", '{"a": 3, "b": 1}', "{}", "r"),
                                   ("p", "g", None, None, "other")],
                                  "project_id string, event_id string, props string, ctx string, rule_id string").repartition(1)
    tree = {"logic": "AND", "nodes": [{"path": f"event.props.{name}", "operator": "is", "value": value}
                                      for name, value in (("a", "2"), ("b", "1"))]}
    kept = TR.constraint_filter(pairs, [TR.Rule("r", "p", "every_time", tree, None, ())], None)
    assert kept.columns == pairs.columns and {r.event_id for r in kept.collect()} == {"e", "g"}
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("parseJson") <= 2


def test_events_of_a_busy_profile_are_spread_over_tasks(spark):
    events = spark.range(2000).selectExpr("'t' AS project_id", "if(id % 10 = 0, 'other', 'busy') AS profile_id", "cast(id AS string) AS event_id")
    asked = spark.createDataFrame([("t", "busy"), ("t", "busy")], "project_id string, profile_id string")
    found = TR.events_of(events, asked.hint("merge"))
    assert found.columns == events.columns and found.count() == 1800
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # it would put these few rows into one task
    try:
        tasks = TR.events_of(events.hint("merge"), asked).rdd.glom().map(len).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(tasks) == 1800 and max(tasks) < 900
