"""The live stream on a few made-up requests, stopped and started again between two slices."""

from __future__ import annotations

import json

from eventlens.model import INGEST_REQUEST_SCHEMA, PROFILE_SCHEMA, TRIGGER_RULE_SCHEMA
from eventlens.streaming import live


def post(number: int, time: int, name: str, profile: str | None = "p", event_id: str | None = None, **bags):
    body = {"event_name": name, "project_id": "t", "profile_id": profile, "event_id": event_id, **bags}
    return (number, time, "POST", "/", json.dumps(body), "10.0.0.1", None, None)


def rule(name: str, events: list[str], constraints=None, condition=None, frequency="every_time", status="active"):
    action = ("webhook", True, None, None, None, '{"to": "{{profile_id}}", "id": "{{event_id}}"}')
    return (name, "t", name, status, frequency, None, events, constraints and json.dumps(constraints), condition, [action])


def test_requests_to_triggers(spark, tmp_path):
    pro = {"logic": "AND", "nodes": [{"path": "profile.props.plan", "operator": "is", "value": "pro"}]}
    rules = [rule("is-pro", ["view"], pro), rule("spent", ["buy"], condition="sum(amount) > 100"),
             rule("once", ["view"], frequency="once_per_profile"), rule("late", ["view"], status="draft")]
    slices = [[
        post(1, 10, "view", event_id="a"),
        post(2, 20, "view", event_id="a"),                       # a retry
        post(3, 30, "buy", props={"amount": 60}),
        post(4, 30, "profile", profile_props={"plan": "pro"}),
        post(5, 30, "view"),
        post(6, 40, "view", profile=None),
        post(7, 50, ""),
        post(8, 60, "view", profile="q"),                        # has its plan from the stored profiles
    ], [
        post(9, 70, "buy", props={"amount": 60.5}),              # together with the first purchase above 100
        post(10, 80, "buy", event_id="a", props={"amount": 900}),  # a retry again: enters no history
        post(11, 90, "buy", profile="q", props={"amount": 60}),
        post(12, 95, "profile", profile_props={"plan": "free"}),
        post(13, 99, "view"),
    ]]
    path = str(tmp_path / "rules")
    save = lambda rows: spark.createDataFrame(rows, TRIGGER_RULE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)
    save(rules)
    profiles = spark.createDataFrame([("q", "t", 1, 5, '{"plan": "pro"}'), ("p", "t", 1, 5, '{"plan": "new"}')], PROFILE_SCHEMA)
    cfg = live.LiveConfig(str(tmp_path / "store"), path)
    for i, rows in enumerate(slices):
        spark.createDataFrame(rows, INGEST_REQUEST_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "in" / f"{i}"))
        stream = spark.readStream.schema(INGEST_REQUEST_SCHEMA).parquet(str(tmp_path / "in" / "*"))
        live.start(stream, profiles, cfg, str(tmp_path / "checkpoint")).awaitTermination()
        save([*rules[:3], rule("late", ["view"])])  # in force from the second slice on

    found = {r.request_id: (r.outcome, r.fired) for r in live.outcomes(spark, cfg).collect()}
    fired = {1: ["once"], 5: ["is-pro"], 8: ["is-pro", "once"], 9: ["spent"], 13: ["late"]}
    kinds = {4: "profile_update", 12: "profile_update", 7: "rejected"}
    assert found == {n: (kinds.get(n, "event"), fired.get(n, [])) for n in range(1, 14)}

    read = lambda name: spark.read.parquet(str(tmp_path / "store" / name)).collect()
    triggers = [json.loads(r.value) for r in read("triggers")]
    assert len(triggers) == 6 and {r.key for r in read("triggers")} == {"t:p", "t:q"}
    assert {"to": "p", "id": "a"} in [json.loads(t["rendered_payload"]) for t in triggers]
    assert sorted(json.loads(r.value)["props"]["plan"] for r in read("profile_updates")) == ["free", "pro"]
    assert [(r.request_id, r.errors) for r in read("rejects")] == [(7, ["event_name"])]
    assert len(read("events")) == 10


def test_unreadable_rules_mean_no_rules(spark, tmp_path):
    cfg = live.LiveConfig(str(tmp_path), str(tmp_path / "missing"))
    frame, rules = live.current_rules(spark, cfg)
    assert rules == [] and frame.count() == 0
