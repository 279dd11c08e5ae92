"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.store import saved


def _to_least(edges: DataFrame) -> DataFrame:
    """Each node's least neighbour, itself included."""
    return edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the least id reachable) of every node, from a table of edges ``u``, ``v``.

    In turn, each node links its larger neighbours and then its smaller ones to
    the least node that it knows. Both steps keep the components and shrink the
    distances, until every node is linked to its component's least one alone.
    """
    edges = saved(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                  .where("u != v").distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        large = (both.join(_to_least(both), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("least").alias("v")).distinct())
        least = _to_least(large)
        small = (large.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).where("u != v")
                 .union(least.select("u", "least")).distinct())
        edges = saved(small, "edges")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())
