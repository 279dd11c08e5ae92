"""Ordered per-key computations that stay parallel under skew.

Many jobs need, per (project_id, profile_id), a position in arrival order,
a running sum, or the nearest earlier row. A plain
``Window.partitionBy(key)`` sends every row of a key to one task, and one
monitoring profile can hold a large share of all events. These operators
split each key's sequence into *chunks* (ranges of an order column such as
one minute of server time), do the ordered work inside each (key, chunk) in
parallel, and carry values across chunk boundaries through a narrow
per-chunk table (one row per key and chunk). One key has at most as many
chunks as its time span has minutes, however many rows it holds. Results are
exact.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: One minute: short enough that the busiest key's rows of one chunk fit in a task.
CHUNK_MS = 60_000


def time_chunk(col: str | Column, chunk_ms: int = CHUNK_MS) -> Column:
    """Chunk id of an epoch-millisecond column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c / F.lit(chunk_ms)).cast("long")


def chunk_fn(chunk_ms: int = CHUNK_MS):
    """A chunk mapping for epoch-millisecond times, for ``asof``."""
    def chunk(t: Column) -> Column:
        return F.floor(t / F.lit(chunk_ms)).cast("long")
    return chunk


def ranked(df: DataFrame, key: list[str], order: list[str], chunk: Column,
           sums: dict[str, Column] | None = None, rank_col: str = "seq",
           first: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in its key's ``order``.

    ``chunk`` must be non-decreasing along ``order`` (for example the minute
    of the first order column). Optional ``sums`` maps an output name to a
    numeric column whose running total (this row included) is added too.
    Within-chunk numbering runs per (key, chunk); chunk offsets come from a
    per-chunk count table. With ``first``, only each key's first so many rows
    are returned, and the others are dropped before they are joined.
    """
    sums = sums or {}
    base = df.withColumn("_chunk", chunk)
    for name, c in sums.items():
        base = base.withColumn(f"_v_{name}", c)
    w_in = Window.partitionBy(*key, "_chunk").orderBy(*order)
    w_run = w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = base.withColumn("_rn", F.row_number().over(w_in))
    for name in sums:
        inner = inner.withColumn(f"_in_{name}", F.sum(f"_v_{name}").over(w_run))
    if first is not None:
        inner = inner.where(F.col("_rn") <= first)

    per_chunk = base.groupBy(*key, "_chunk").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(f"_v_{name}").alias(f"_s_{name}") for name in sums])
    w_chunks = Window.partitionBy(*key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select(
        *key, "_chunk",
        F.coalesce(F.sum("_n").over(w_chunks), F.lit(0)).alias("_off"),
        *[F.sum(f"_s_{name}").over(w_chunks).alias(f"_off_{name}") for name in sums])

    if first is not None:
        offsets = offsets.where(F.col("_off") < first)

    # Both sides lie sorted by key already; merged, the offsets never pass through the driver.
    out = inner.join(offsets.hint("merge"), [*key, "_chunk"], "inner").withColumn(rank_col, F.col("_off") + F.col("_rn"))
    if first is not None:
        out = out.where(F.col(rank_col) <= first)
    for name in sums:
        out = out.withColumn(name, _add_nullable(F.col(f"_off_{name}"), F.col(f"_in_{name}")))
    drop = ["_chunk", "_rn", "_off"] + [f"_{p}_{n}" for n in sums for p in ("v", "in", "off")]
    return out.drop(*drop)


def _add_nullable(a: Column, b: Column) -> Column:
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


def neighbour(df: DataFrame, key: list[str], at: str, chunk_of, values: list[str], backward: bool = True,
              prefix: str = "m_") -> DataFrame:
    """Add the ``values`` of the row before each row of its key, or after it, in the order of ``at``.

    A key's times must be distinct; rows without a key or time are left out. Chunks
    are ordered by themselves, then the outer rows of each key's chunks, which
    follow one another. Every row is read once, and nothing is joined.
    """
    rows = df.where(functools.reduce(operator.and_, [F.col(c).isNotNull() for c in [*key, at]]))
    step = F.lag if backward else F.lead
    beside = F.struct(*values)
    within = Window.partitionBy(*key, "_chunk").orderBy(at)
    rows = rows.withColumn("_chunk", chunk_of(F.col(at))).withColumns({
        "_near": step(beside).over(within),
        "_outer": F.lag(F.lit(1)).over(within).isNull() | F.lead(F.lit(1)).over(within).isNull()})
    rows = rows.withColumn("_chunk", F.when(~F.col("_outer"), F.col("_chunk")))
    across = Window.partitionBy(*key, "_chunk").orderBy(at)
    found = rows.withColumn("_near", F.coalesce("_near", F.when(F.col("_outer"), step(beside).over(across))))
    return found.select(*df.columns, *[F.col(f"_near.{v}").alias(prefix + v) for v in values])


def asof(probes: DataFrame, marks: DataFrame, key: list[str], probe_at: Column, mark_at: Column,
         chunk_of, values: list[str], tiebreak: list[Column] | None = None,
         backward: bool = True, inclusive: bool = True, prefix: str = "m_") -> DataFrame:
    """For every probe row, the nearest mark of the same key in time order.

    backward: the latest mark at or before the probe (``inclusive``) or
    strictly before it. forward: the earliest mark at or after the probe
    (``inclusive``) or strictly after it. Marks at equal time are ordered by
    ``tiebreak`` (the latest wins backward, the earliest forward). The
    mark's ``values`` columns are added as ``prefix + name``, NULL when no
    mark qualifies. ``chunk_of(time_column)`` maps a time to its chunk and
    must be monotone. Probe columns are kept unchanged.
    """
    tiebreak = tiebreak or []
    probe_cols = probes.columns
    # Order of a probe relative to marks at the same time.
    probe_side = 1 if backward == inclusive else 0
    mark_side = 1 - probe_side

    m = marks.select(
        *[F.col(k) for k in key],
        mark_at.alias("_t"), F.lit(mark_side).alias("_side"),
        F.struct(*[t.alias(f"_tb{i}") for i, t in enumerate(tiebreak)]).alias("_tb") if tiebreak
        else F.struct(F.lit(0).alias("_tb0")).alias("_tb"),
        F.struct(*[F.col(v).alias(v) for v in values]).alias("_m"),
        F.lit(None).cast(probes.select(F.struct(*probe_cols)).schema[0].dataType).alias("_p"))
    p = probes.select(
        *[F.col(k) for k in key],
        probe_at.alias("_t"), F.lit(probe_side).alias("_side"),
        F.lit(None).cast(m.schema["_tb"].dataType).alias("_tb"),
        F.lit(None).cast(m.schema["_m"].dataType).alias("_m"),
        F.struct(*probe_cols).alias("_p"))
    rows = m.unionByName(p).withColumn("_chunk", chunk_of(F.col("_t")))

    order = [F.col("_t"), F.col("_side"), F.col("_tb")]
    w = Window.partitionBy(*key, "_chunk").orderBy(*order)
    if backward:
        near = F.last("_m", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    else:
        near = F.first("_m", ignorenulls=True).over(w.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = rows.withColumn("_near", near)

    # One row per (key, chunk) present on either side, with the chunk's
    # extreme mark; carry the nearest one from other chunks. The rows are
    # already clustered by (key, chunk) after the window, so this aggregate
    # reuses that partitioning instead of scanning the input again.
    edge = (F.last("_m", ignorenulls=True) if backward else F.first("_m", ignorenulls=True)).over(
        w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    rows = rows.withColumn("_edge", edge)
    chunks = rows.groupBy(*key, "_chunk").agg(F.first("_edge").alias("_edge"))
    wc = Window.partitionBy(*key).orderBy("_chunk")
    if backward:
        carry = F.last("_edge", ignorenulls=True).over(wc.rowsBetween(Window.unboundedPreceding, -1))
    else:
        carry = F.first("_edge", ignorenulls=True).over(wc.rowsBetween(1, Window.unboundedFollowing))
    chunks = chunks.select(*key, "_chunk", carry.alias("_carry"))

    found = (rows.where(F.col("_p").isNotNull())
             .join(chunks.hint("merge"), [*key, "_chunk"], "inner")
             .withColumn("_hit", F.coalesce(F.col("_near"), F.col("_carry"))))
    return found.select(*[F.col(f"_p.{c}").alias(c) for c in probe_cols],
                        *[F.col(f"_hit.{v}").alias(prefix + v) for v in values])
