"""Mixing of sources to target weights by capped water-filling.

Every source is to supply words in proportion to its weight, but none more
than a fixed number of times its own words. What such a source can't supply
goes to the others by their weights, until no target is above its cap. The
sources' documents are then repeated: each as often as the whole part of
target / size says, and a seeded random part of them once more.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.store import saved, table

WORDS = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3.0
#: Bits of the random order that each round of the cut looks at.
DIGIT_BITS = 12
ROUNDS = 4
#: Weights of the sources in code-point order, null last; they repeat.
PATTERN = (5.0, 2.0, 1.0)
SEED = 7
#: Documents with more than this part of their source's words are chosen together, so there are fewer than 16.
LARGE = 1 / 16


def source_targets(sizes: DataFrame, pattern: tuple[float, ...] = PATTERN, cap: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to a table of source and source_size.

    Weights follow the sources in code-point order, null last, repeating
    ``pattern``. The water-filling needs no loop over sources: in order of
    size / weight the capped sources come first, so running sums find where
    the caps end.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    weighted = sizes.withColumn("weight", F.element_at(
        F.array(*map(F.lit, pattern)), ((F.row_number().over(order) - 1) % len(pattern) + 1).cast("int")))
    rising = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    room = F.sum("source_size").over(everywhere) - cap * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    level = room / F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    found = weighted.withColumn("level", level).withColumn("rank", F.row_number().over(rising)).withColumn(
        "capped", F.col("level") * F.col("weight") >= cap * F.col("source_size"))
    final = F.min(F.when(~F.col("capped"), F.struct("rank", "level"))).over(everywhere)
    return found.select("source", "source_size", F.when(F.col("capped"), cap * F.col("source_size")).otherwise(
        final["level"] * F.col("weight")).alias("target"))


def _size() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("bigint")


def _place(seed: int) -> Column:
    """A document's place in the seeded random order; rows equal in id and text share it."""
    return F.xxhash64("doc_id", "text", F.lit(seed))


def _digits(rounds: int) -> Column:
    """The first digits of a place, as one number."""
    return F.shiftrightunsigned("place", 64 - DIGIT_BITS * rounds) if rounds else F.lit(0).cast("bigint")


def _is_large(rows: str = "r") -> Column:
    return F.col(f"{rows}.size") > LARGE * F.col("c.source_size")


def _choose_large(rows: pa.Table) -> pa.Table:
    """Which of one source's large documents to take once more.

    All their subsets are looked at. Those come first from which the smaller
    documents can reach the target to within a hundredth, then those that hold
    about the same part of the large documents as the mix does of all. The seed
    decides between the rest.
    """
    rows = rows.sort_by("place")
    sizes = rows["words"].to_numpy().astype(np.float64)
    share, source_size = rows["share"][0].as_py(), rows["source_size"][0].as_py()
    subsets = np.arange(1 << len(sizes))
    words = sum(((subsets >> i) & 1) * size for i, size in enumerate(sizes))
    missing = share * source_size - words
    half = rows["size"].to_numpy().max() / 2
    miss = np.maximum(np.maximum(-missing, missing - (source_size - sizes.sum())), share * source_size / 100)
    uneven = np.maximum(np.abs(words - share * sizes.sum()), half)
    drawn = np.random.default_rng(rows["place"].to_numpy().view(np.uint64)).permutation(len(subsets))
    best = np.lexsort((drawn, uneven, miss))[0]
    taken = [p for i, p in enumerate(rows["place"].to_pylist()) if best >> i & 1]
    return pa.Table.from_arrays([rows["source"].slice(0, 1), pa.array([taken], pa.list_(pa.int64())), pa.array([words[best]])],
                                ["source", "large", "words"])


def find_cuts(rows: DataFrame, pattern: tuple[float, ...] = PATTERN, cap: float = MAX_EPOCHS) -> DataFrame:
    """Target and cut of each source, from a table of source, size and place.

    Documents whose place is before the cut are taken ``whole`` + 1 times, the
    others ``whole`` times. The cut is found digit by digit: sums per leading
    digit show in which digit it falls, and only that digit's documents are
    looked at again, so no task ever holds a whole source. Very large documents
    are chosen first, and the cut makes up for what they bring.
    """
    sizes = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), pattern, cap)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    shares = saved(sizes.withColumn("whole", F.floor(ratio + 1e-12)).withColumn(
        "share", F.greatest(ratio - F.col("whole"), F.lit(0.0))), "mix-targets")
    drawn = (rows.alias("r").join(shares.alias("c"), F.col("r.source").eqNullSafe(F.col("c.source")))
             .where(_is_large()).groupBy("r.source", "place", "share", "source_size")
             .agg(F.max("size").alias("size"), F.sum("size").alias("words"))
             .groupBy("source").applyInArrow(_choose_large, "source string, large array<bigint>, words double"))
    cuts = saved(shares.alias("c").join(drawn.alias("d"), F.col("c.source").eqNullSafe(F.col("d.source")), "left").select(
        "c.*", "d.large", (F.col("c.share") * F.col("c.source_size") - F.coalesce("d.words", F.lit(0))).alias("rest"),
        F.lit(0).cast("bigint").alias("prefix")), "mix-rest")
    for k in range(1, ROUNDS + 1):
        here = rows.select("source", "size", _digits(k - 1).alias("prefix"), _digits(k).alias("digit")).alias("h")
        of = F.col("h.source").eqNullSafe(F.col("c.source")) & (
            F.col("h.prefix") == F.col("c.prefix")) & ~_is_large("h")
        sums = (here.join(cuts.alias("c"), of, "left_semi").groupBy("source", "digit")
                .agg(F.sum("size").alias("words"))
                .withColumn("upto", F.sum("words").over(Window.partitionBy("source").orderBy("digit"))))
        # The last digit is taken if that brings the sum nearer to the target.
        end = F.col("s.upto") if k < ROUNDS else F.col("s.upto") - F.col("s.words") / 2
        found = (cuts.alias("c").join(sums.alias("s"), F.col("c.source").eqNullSafe(F.col("s.source")))
                 .where(end > F.col("c.rest")).groupBy("c.source")
                 .agg(F.min(F.struct("s.digit", (F.col("s.upto") - F.col("s.words")).alias("before"))).alias("cut")))
        done = sums.groupBy("source").agg(F.sum("words").alias("words"))
        # Where no digit reaches the rest, all of the prefix is taken and the next one goes on.
        cuts = saved(
            cuts.alias("c").join(found.alias("f"), F.col("c.source").eqNullSafe(F.col("f.source")), "left")
            .join(done.alias("d"), F.col("c.source").eqNullSafe(F.col("d.source")), "left")
            .select("c.source", "c.source_size", "c.target", "c.whole", "c.share", "c.large",
                    (F.col("c.rest") - F.coalesce("f.cut.before", "d.words", F.lit(0))).alias("rest"),
                    F.coalesce("f.cut.digit", F.shiftleft(F.col("c.prefix") + 1, DIGIT_BITS)).alias("prefix")),
            "mix-cut")
    return cuts


def with_copies(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add source_size, target and copies to rows that have source and place."""
    taken = F.when(_is_large(), F.coalesce(F.array_contains("c.large", F.col("r.place")), F.lit(False))).otherwise(_digits(ROUNDS) < F.col("c.prefix")).cast("bigint")
    return rows.alias("r").join(cuts.alias("c"), F.col("r.source").eqNullSafe(F.col("c.source"))).select(
        "r.*", "c.source_size", "c.target",
        F.when(F.col("c.target") >= MAX_EPOCHS * F.col("c.source_size"), F.col("c.whole"))
        .otherwise(F.col("c.whole") + taken).alias("copies"))


def document_sizes(documents: DataFrame, seed: int = SEED) -> DataFrame:
    """doc_id, source, size in words (a null text has none) and place of each document."""
    return documents.select("doc_id", "source", _size().alias("size"), _place(seed).alias("place"))


def mix(documents: DataFrame, pattern: tuple[float, ...] = PATTERN, seed: int = SEED) -> DataFrame:
    """The mixed corpus: every document as many times as its source's target asks for."""
    cuts = find_cuts(saved(document_sizes(documents, seed), "mix-sizes"), pattern)
    rows = documents.select(F.struct(*documents.columns).alias("row"), "source", _size().alias("size"),
                            _place(seed).alias("place"))
    repeated = with_copies(rows, cuts).where("copies > 0")
    return repeated.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that the mix takes from each document, next to its source's size and target."""
    sizes = saved(document_sizes(table(spark, base, "documents")), "mix-sizes")
    return with_copies(sizes, find_cuts(sizes)).select(
        "doc_id", "size", F.coalesce("source_size", F.lit(0)).alias("source_size"), "target",
        (F.col("size") * F.col("copies")).alias("taken"), "source")
