"""Near-duplicate documents by MinHash with tensored tables.

Two texts are linked if their sets of word shingles have at least a given part
in common. To find candidates, a MinHash index would give each of many tables
its own row of hashes. Here two small collections of rows are computed, and
each pair of rows, one from either collection, makes a table: 12 + 12 rows serve
144 tables. Candidates are then compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.bloom import split_by
from eventlens.llm.components import components
from eventlens.llm.store import saved, table
from eventlens.llm.words import Texts, mix, pieces, windows

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
#: Rows in each of the two collections, and minima in each row.
ROWS = 12
WIDTH = 3
#: Documents compared in one go: a pair of blocks.
BLOCK = 128
_U = np.uint64


def shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Text number and fingerprint of every distinct shingle, in order; A-Z count as a-z.

    A text with fewer words than ``size`` has all of them as its only shingle.
    """
    texts = Texts(column, lower=True)
    starts, stops, of = texts.runs()
    words = texts.fingerprints(starts, stops)
    keys, at = windows(words, of, size)
    keys, at = [keys], [of[at]]
    count = np.bincount(of, minlength=texts.n)
    for n in range(1, size):
        short = count[of] == n
        if short.any():
            key, first = windows(words[short], of[short], n)
            keys.append(mix(key + _U(n)))
            at.append(of[short][first])
    keys, at = np.concatenate(keys), np.concatenate(at)
    order = np.lexsort((keys, at))
    keys, at = keys[order], at[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (at[1:] != at[:-1])
    return at[new], keys[new], texts.n


def _signatures(size: int):
    seeds = mix(np.arange(1, 2 * ROWS * WIDTH + 1, dtype=_U))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            at, keys, n = shingles(batch.column("text"), size)
            count = np.bincount(at, minlength=n)
            some = np.flatnonzero(count)
            first = np.searchsorted(at, some)
            rows = np.zeros((n, 2 * ROWS), _U)
            prints = np.zeros((2, n), _U)
            if len(some):
                for k in range(2 * ROWS):
                    row = np.full(len(some), k, _U)
                    for seed in seeds[k * WIDTH:(k + 1) * WIDTH]:
                        row = mix(row + np.minimum.reduceat((keys ^ seed) * (seed | _U(1)), first))
                    # The lowest bit tells the collections apart.
                    rows[some, k] = row & ~_U(1) | _U(k >= ROWS)
                for k in (0, 1):
                    prints[k, some] = np.add.reduceat(mix(keys + _U(k)), first)
            ids = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * 2 * ROWS, rows.astype(np.int64).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(count.astype(np.int64)), *map(pa.array, prints.astype(np.int64)), ids],
                ["doc_id", "n_shingles", "print_a", "print_b", "rows"])

    return sign


def _canopies(sets: DataFrame) -> DataFrame:
    """``id`` and ``component`` of sets that share a table key, directly or through others."""
    rows = saved(sets.select("id", F.explode("rows").alias("key")), "minhash-rows")
    shared = rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    # A document has at most two rows per table side left, so these arrays stay short.
    left = rows.join(shared, "key", "left_semi").groupBy("id").agg(F.collect_list("key").alias("keys"))
    side = lambda bit: F.filter("keys", lambda k: k.bitwiseAND(F.lit(1)) == bit)
    keys = (left.select("id", F.explode(side(0)).alias("a"), side(1).alias("others"))
            .select("id", "a", F.explode("others").alias("b")).select("id", F.xxhash64("a", "b").alias("key")))
    keys = saved(keys, "minhash-tables")
    least = keys.groupBy("key").agg(F.min("id").alias("least"), F.count("*").alias("n")).where("n > 1")
    return components(keys.join(least, "key").select(F.col("id").alias("u"), F.col("least").alias("v")))


def _linked(ids: np.ndarray, sets: list[np.ndarray], block: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Edges that join all documents which links within one pair of blocks connect."""
    owner = np.repeat(np.arange(len(ids)), [len(s) for s in sets])
    _, place = np.unique(np.concatenate(sets), return_inverse=True)
    common = np.zeros((len(ids), len(ids)), np.float32)
    step = 1 << 14
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    for low in range(0, int(place[-1]) + 1, step):
        a, b = np.searchsorted(place, [low, low + step])
        part = np.zeros((len(ids), step), np.float32)
        part[owner[a:b], place[a:b] - low] = 1
        common += part @ part.T
    size = np.array([len(s) for s in sets])
    link = 100 * common >= percent * (size[:, None] + size[None, :] - common)
    if block[0] != block[-1]:  # links within a block are found where it meets itself
        link &= block[:, None] != block[None, :]
    np.fill_diagonal(link, True)
    least = np.arange(len(ids))
    while True:
        new = np.where(link, least[None, :], len(ids)).min(1)
        new = new[new]
        if (new == least).all():
            break
        least = new
    return [(int(ids[i]), int(ids[j])) for i, j in enumerate(least) if i != j]


def _compare(percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = None, []

        def links(rows):
            rows.sort(key=lambda r: r[0])
            found = _linked(np.array([r[1] for r in rows]), [r[2] for r in rows], np.array([r[0] for r in rows]),
                            percent) if len(rows) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([e[k] for e in found], pa.int64()) for k in (0, 1)], ["u", "v"])

        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in ("canopy", "low", "high")))
            sets = batch.column("shingles")
            at, flat = sets.offsets.to_numpy(), sets.values.to_numpy()
            for i, (key, block, doc) in enumerate(zip(keys, batch.column("block").to_pylist(), batch.column("id").to_pylist())):
                if key != group:
                    if len(held) > 1:
                        yield links(held)
                    group, held = key, []
                held.append((block, doc, flat[at[i]:at[i + 1]].copy()))
        if len(held) > 1:
            yield links(held)

    return compare


def near_duplicates(documents: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row.

    ``component_id`` is the least doc_id that links lead to. Texts without
    words are linked with nothing. Rows without a doc_id are not compared and
    have no component; they are kept.
    """
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signed = saved(documents.mapInArrow(
        _signatures(size), "doc_id bigint, n_shingles bigint, print_a bigint, print_b bigint, rows array<bigint>"), "minhash")
    # Documents with the same set count as one from here on.
    sets = saved(signed.where("n_shingles > 0 and doc_id is not null").groupBy("print_a", "print_b").agg(
        F.min(F.struct("doc_id", "rows")).alias("first")).select("print_a", "print_b", "first.doc_id", "first.rows"), "sets")
    canopies = saved(_canopies(sets.select(F.col("doc_id").alias("id"), "rows")), "canopies")

    # Large canopies are cut into blocks, and every block meets every other one.
    sizes = canopies.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = canopies.join(sizes, "component").select(
        F.col("component").alias("canopy"), "id", "blocks", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"))
    _, near = split_by(documents, "doc_id", canopies.select("id"))

    def with_sets(batches):
        for batch in pieces(batches):
            at, keys, n = shingles(batch.column("text"), size)
            sets = pa.ListArray.from_arrays(np.searchsorted(at, np.arange(n + 1)).astype(np.int32), keys.astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sets], ["id", "shingles"])

    full = near.mapInArrow(with_sets, "id bigint, shingles array<bigint>")
    # Repeated rows of one doc_id with equal texts are one document here.
    pairs = (members.join(full, "id").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("canopy", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "id", "shingles"))
    links = (pairs.repartition("canopy", "low", "high").sortWithinPartitions("canopy", "low", "high")
             .mapInArrow(_compare(percent), "u bigint, v bigint"))
    groups = saved(components(links), "near-duplicate-groups")
    same = sets.select("print_a", "print_b", F.col("doc_id").alias("first_id"))
    return (signed.drop("rows").join(same, ["print_a", "print_b"], "left")
            .join(groups.withColumnRenamed("id", "first_id"), "first_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(
                "component", F.when(F.col("n_shingles") > 0, F.col("first_id")), "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(documents: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One document of every group, with all columns. Of rows with the same doc_id one stays."""
    found = saved(near_duplicates(documents, size, percent), "near-duplicates")
    repeated = found.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 and doc_id is not null")
    dropped = found.where("not kept").select("doc_id")
    clear, rest = split_by(documents, "doc_id", dropped.union(repeated.select("doc_id")))
    return clear.union(rest.join(dropped, "doc_id", "left_anti").select(*documents.columns).dropDuplicates(["doc_id"]))


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of four words."""
    return near_duplicates(table(spark, base, "documents"), size=4)
