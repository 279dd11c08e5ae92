"""Ordered per-profile computations on made-up events, against plain Python."""

from pyspark.sql import functions as F

from eventlens.operators import history as H
from eventlens.operators import sequence as S

KEY = ["project_id", "profile_id"]


def _events(spark, rows):
    return spark.createDataFrame([("p", who, f"e{i:04}", ms, amount) for i, (who, ms, amount) in enumerate(rows)],
                                 "project_id string, profile_id string, event_id string, sts long, amount double"
                                 ).withColumn("event_ms", F.col("sts"))


def test_one_profiles_day_is_cut_into_many_chunks(spark):
    day = _events(spark, [("a", i * 60_000, 1.0) for i in range(500)])
    assert day.select(S.time_chunk("sts")).distinct().count() == 500
    newest = {r.event_id: r.pos for r in H.retained(day, 7).collect()}
    assert newest == {f"e{499 - i:04}": i + 1 for i in range(7)}


def test_running_window_keeps_very_small_and_very_large_amounts(spark):
    rows = [("a", i * 20_000, [1e-10, 1e30, 2.0, None, 3.5][i % 5]) for i in range(37)] + [("b", 5, 1e-10), (None, 6, 1.0)]
    for n in (1, 4, 5, 100):
        out = {r.event_id: (r.events_in_window, r.spend) for r in
               H.running_window(_events(spark, rows), n, F.col("amount")).collect()}
        assert len(out) == 38
        assert out["e0037"] == (1, 1e-10)
        for i in range(37):
            window = [r[2] or 0.0 for r in rows[max(0, i - n + 1):i + 1]]
            assert out[f"e{i:04}"][0] == len(window)
            assert abs(out[f"e{i:04}"][1] - sum(window)) <= 1e-12 * sum(window)


def test_trailing_count_includes_both_ends_and_ties(spark):
    times = [0, 0, 10, 50_000, 100_000, 100_001, 100_001, 160_000, 200_001, 200_002]
    ev = _events(spark, [("a", t, float(i % 2)) for i, t in enumerate(times)])
    out = {r.event_id: r.trailing for r in H.trailing_count(ev, F.col("amount") == 1, 100_000).collect()}
    assert out == {f"e{i:04}": sum(j % 2 and t - 100_000 <= u <= t for j, u in enumerate(times))
                   for i, t in enumerate(times)}


def test_neighbours_within_and_across_chunks(spark):
    times = {"a": [0, 1, 2, 59_999, 60_000, 200_000, 200_001, 200_002, 200_003, 500_000], "b": [7]}
    rows = spark.createDataFrame([(k, t) for k, ts in times.items() for t in ts] + [(None, 1), ("a", None)], "k string, t long")
    for backward, step in ((True, -1), (False, 1)):
        got = {(r.k, r.t): r.m_t for r in S.neighbour(rows.repartition(3), ["k"], "t", S.chunk_fn(), ["t"], backward).collect()}
        assert got == {(k, t): dict(enumerate(ts)).get(i + step) for k, ts in times.items() for i, t in enumerate(ts)}
