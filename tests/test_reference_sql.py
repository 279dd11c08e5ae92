"""Each job checked against reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import math

import pytest

from eventlens.plans import reports
from tests.conftest import data_dir, duck


def test_approximate_percentiles_are_close_in_rank(spark):
    base = data_dir("sf0.01")
    con = duck(base)
    values = {}
    for project, day, d in con.sql(
            "WITH ev AS (" + reports.CANONICAL_EVENTS_SQL + ") SELECT project_id, "
            "CAST(epoch_ms(event_ms) AS DATE), CAST(json_extract(props, '$.duration_ms') AS DOUBLE) FROM ev "
            "WHERE event_name = 'page_view' AND json_type(props, '$.duration_ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    ).fetchall():
        values.setdefault((project, day), []).append(d)
    rows = reports.approx_percentile_report(spark, base).collect()
    assert len(rows) == len(values)
    for r in rows:
        vs = sorted(values[(r.project_id, r.day)])
        n = len(vs)
        assert r.n == n
        slack = max(1, n // 100)
        for p, q in ((r.p50, 0.5), (r.p90, 0.9)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == p]
            assert ranks and min(abs(k - target) for k in ranks) <= slack
