"""Profile store merge and as-of enrichment against brute-force Python versions."""

from __future__ import annotations

import json

import pytest
from tests.conftest import data_dir, duck


def _text(v):
    return json.dumps(v, separators=(",", ":"), sort_keys=True, ensure_ascii=False)


def _merge(snap_row, updates):
    """Latest write per property: (time, update over snapshot, greatest JSON text)."""
    best = {}
    if snap_row is not None:
        for k, v in json.loads(snap_row[1]).items():
            best[k] = ((snap_row[0], 0, _text(v)), v)
    for t, props in updates:
        for k, v in json.loads(props).items():
            cand = ((t, 1, _text(v)), v)
            if k not in best or cand[0] > best[k][0]:
                best[k] = cand
    return {k: v for k, (_, v) in best.items()}


def _tables(base):
    con = duck(base)
    snap = {(r[0], r[1]): (r[2], r[3], r[4]) for r in con.sql(
        "SELECT DISTINCT project_id, profile_id, created_at, updated_at, props FROM profiles").fetchall()}
    ups = {}
    for p, pid, t, props in con.sql(
            "SELECT project_id, profile_id, updated_at, props FROM profile_updates WHERE profile_id <> ''").fetchall():
        ups.setdefault((p, pid), []).append((t, props))
    return con, snap, ups


def test_byte_cap_keeps_the_newest_events_that_fit(spark):
    from pyspark.sql import functions as F

    from eventlens.operators import history as H
    from eventlens.plans.history import retained_history

    base = data_dir("sf0.01")
    h = retained_history(spark, base)
    sized = {(r.project_id, r.event_id): (r.profile_id, r.pos, r.size) for r in h.select(
        "project_id", "event_id", "profile_id", "pos",
        F.octet_length(H.serialized_event(h)).alias("size")).collect()}
    cap = 5000
    got = {(r.project_id, r.event_id) for r in H.byte_capped(h, cap).collect()}
    by_key = {}
    for (project, event_id), (profile, pos, size) in sized.items():
        by_key.setdefault((project, profile), []).append((pos, event_id, size))
    want = set()
    for (project, _), rows in by_key.items():
        total = 1
        for pos, event_id, size in sorted(rows):
            total += size + 1
            if total > cap:
                break
            want.add((project, event_id))
    assert got == want
