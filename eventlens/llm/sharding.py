"""Shards along a Hilbert curve, for pruning by several columns at once.

Language, source and size are each cut into levels. A Hilbert curve visits all
cells of that cube without jumps, so documents that are near in all columns get
near places on it. Sorted by the curve and cut into runs of equal count, each
shard covers a small range of every column, and a reader that filters by any of
them skips most files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.store import saved, table

SHARDS = 16
#: Levels per column, as a power of two.
LEVEL_BITS = 5


def size_level(column: str) -> Column:
    """Level of a size on a logarithmic scale."""
    return F.least(F.floor(F.log2(F.col(column) + 1)), F.lit((1 << LEVEL_BITS) - 1)).cast("int")


def with_curve(df: DataFrame, levels: list[Column], name: str = "curve") -> DataFrame:
    """Add the place on the Hilbert curve of the cell that ``levels`` name.

    Follows Skilling's transform: from the highest bit down, cells are turned
    and mirrored so that neighbouring sub-cubes join; the Gray code of what
    remains is the place.
    """
    axes = [f"_axis{i}" for i in range(len(levels))]
    out = df.withColumns(dict(zip(axes, levels)))
    for bit in range(LEVEL_BITS - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in axes:
            first, this = F.col(axes[0]), F.col(axis)
            is_set = this.bitwiseAND(1 << bit) != 0
            swap = first.bitwiseXOR(this).bitwiseAND(low)
            changed = {axes[0]: F.when(is_set, first.bitwiseXOR(F.lit(low))).otherwise(first.bitwiseXOR(swap))}
            if axis != axes[0]:
                changed[axis] = F.when(is_set, this).otherwise(this.bitwiseXOR(swap))
            out = out.withColumns(changed)
    for before, axis in zip(axes, axes[1:]):
        out = out.withColumn(axis, F.col(axis).bitwiseXOR(F.col(before)))
    flips = [F.when(F.col(axes[-1]).bitwiseAND(1 << bit) != 0, (1 << bit) - 1).otherwise(0)
             for bit in range(LEVEL_BITS - 1, 0, -1)]
    out = out.withColumn("_flip", reduce(Column.bitwiseXOR, flips))
    out = out.withColumns({axis: F.col(axis).bitwiseXOR(F.col("_flip")) for axis in axes})
    place = F.lit(0).cast("bigint")
    for bit in range(LEVEL_BITS - 1, -1, -1):
        for axis in axes:
            place = F.shiftleft(place, 1) + F.shiftright(axis, bit).bitwiseAND(1)
    return out.withColumn(name, place).drop(*axes, "_flip")


def with_rank(df: DataFrame, by: list[str], name: str = "rank") -> DataFrame:
    """Add each row's place, from 0, in the order of ``by``.

    Rows are sorted into ranges, each range numbers its own, and the counts of
    the ranges before it are added. No task holds more than one range.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The upper bits of this id number the range, the lower 33 the rows in it.
    sorted_rows = saved(df.repartitionByRange(partitions, *by).sortWithinPartitions(*by)
                        .withColumn("_id", F.monotonically_increasing_id()), "ranked")
    ranges = sorted_rows.groupBy(F.shiftright("_id", 33).alias("_range")).agg(F.count("*").alias("_rows"))
    ranges = ranges.select("_range", (F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")).alias("_before"))
    # One row per range is broadcast.
    return (sorted_rows.withColumn("_range", F.shiftright("_id", 33)).join(F.broadcast(ranges), "_range")
            .withColumn(name, F.col("_before") + F.col("_id").bitwiseAND((1 << 33) - 1)).drop("_id", "_range", "_before"))


def with_name_level(df: DataFrame, column: str) -> DataFrame:
    """Add ``<column>_level``: the place of a name among the distinct ones, spread over all levels.

    Neighbouring names get the same or neighbouring levels, so a shard covers a short range of names. Null comes first.
    """
    names = with_rank(df.groupBy(column).agg(F.count("*").alias("rows")), [column]).select(F.col(column).alias("_name"), "rank")
    names = saved(names, "name-levels")
    level = F.expr(f"cast(rank * {1 << LEVEL_BITS} div {max(names.count(), 1)} as int)")
    return df.join(names.select("_name", level.alias(f"{column}_level")), F.col(column).eqNullSafe(F.col("_name"))).drop("_name")


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """doc_id, size, text_crc32, curve, shard and slot of every document; the shards' counts differ by one at most.

    Size is the text's bytes plus one. A null text counts as empty, and its
    checksum is that of the empty text.
    """
    text = F.coalesce("text", F.lit(""))
    rows = saved(documents.select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64("doc_id", text).alias("tie")), "shard-columns")
    total = rows.count()
    levels = with_name_level(with_name_level(rows, "lang"), "source")
    curved = with_curve(levels, [F.col("source_level"), F.col("lang_level"), size_level("size")])
    ranked = with_rank(curved, ["curve", "tie", "doc_id"])
    shard = F.expr(f"(rank * {shards}) div {max(total, 1)}")
    first = F.expr(f"(shard * {max(total, 1)} + {shards - 1}) div {shards}")
    return ranked.withColumn("shard", shard.cast("int")).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("rank") - first).alias("slot"), "curve")


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Shard and slot of every document, with equal row counts per shard."""
    return shard_documents(table(spark, base, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve")
