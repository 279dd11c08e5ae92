"""Passages that occur more than once, found with a family of suffix arrays.

A suffix array lists the suffixes of all texts in a fixed order, so that equal
beginnings stand together. To find repeats of 200 bytes it need not hold every
suffix: of the places in each 200-byte string, the one whose 50 bytes have the
least hash is an anchor, and equal strings have equal anchors. Only suffixes at
anchors are listed, about one in 75, ordered by a fingerprint of their first 50
bytes.

The corpus comes in batches. Each batch gets an array of its own, which is
merged with an existing array of the same size, if there is one, and so on
upwards, as when counting in binary. What the merges and a scan of the larger
arrays find twice may belong to a repeat, and only there the texts are compared
in full.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.bloom import split_by
from eventlens.llm.store import saved, table
from eventlens.llm.words import Texts, mix, pieces

#: Bytes that a repeated passage has at least.
LENGTH = 200
#: Bytes of a suffix that decide its place in the order.
HEAD = 50
BATCHES = 4
#: Passages that are compared together before single ones are.
GROUP = 12
_RUNS = "print bigint, start int, n int, anchor int, head bigint, run bigint, sure boolean"
_U = np.uint64


def anchored(texts: Texts, length: int, head: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring passages that share an anchor: first start, number of passages, and anchor."""
    none = np.zeros(0, np.int64)
    inside = np.maximum(np.diff(texts.ends) - length + 1, 0)
    if not inside.sum():
        return none, none, none
    first = texts.ends[:-1]
    starts = np.repeat(first - np.cumsum(inside) + inside, inside) + np.arange(inside.sum())
    at = np.arange(len(texts.data) - head + 1)
    # Hash in the upper half, place in the lower: the leftmost of equal hashes wins.
    value = texts.fingerprints(at, at + head) >> _U(32) << _U(32) | at.astype(_U)
    width = length - head + 1
    value = np.concatenate([value, np.full(-len(value) % width + width, ~_U(0))]).reshape(-1, width)
    upto = np.minimum.accumulate(value, 1).ravel()
    beyond = np.minimum.accumulate(value[:, ::-1], 1)[:, ::-1].ravel()
    anchor = (np.minimum(beyond[starts], upto[starts + width - 1]) & _U(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    return starts[new], np.diff(np.append(new, len(anchor))), anchor[new]


def _suffixes(length: int, head: int):
    def suffixes(batches):
        for batch in pieces(batches):
            texts = Texts(batch.column("text"))
            start, n, anchor = anchored(texts, length, head)
            of = texts.text_of(start)
            yield pa.RecordBatch.from_arrays(
                [batch.column("print").take(pa.array(of)), pa.array((start - texts.ends[of]).astype(np.int32)),
                 pa.array(n.astype(np.int32)), pa.array((anchor - texts.ends[of]).astype(np.int32)),
                 pa.array(texts.fingerprints(anchor, anchor + head).astype(np.int64)),
                 pa.array(texts.fingerprints(start, start + n - 1 + length).astype(np.int64)),
                 pa.array(np.zeros(len(n), bool))], ["print", "start", "n", "anchor", "head", "run", "sure"])

    return suffixes


class SuffixArrays:
    """Sorted arrays of suffix heads, one per size; sizes are powers of two in batches."""

    def __init__(self) -> None:
        self.levels: dict[int, DataFrame] = {}

    def add(self, heads: DataFrame) -> DataFrame:
        """Take in a batch of ``head`` and return those heads that the family now holds more than once."""
        size = 0
        while size in self.levels:
            heads = heads.union(self.levels.pop(size))
            size += 1
        array = saved(heads.groupBy("head").agg(F.count("*").alias("n")).sortWithinPartitions("head"), "suffix-array")
        twice = array.where("n > 1").select("head")
        for larger in self.levels.values():
            twice = twice.union(array.select("head").join(larger, "head", "left_semi"))
        self.levels[size] = array.select("head")
        return twice


def _passages(length: int, step: int):
    """Cut open runs into groups of at most ``step`` passages, by their distance to the anchor.

    ``core`` is the fingerprint of what all passages of a whole group have in
    common, ``run`` that of all their bytes. Without a repeated core no passage
    is repeated, and with a repeated run all are. A group that its run cuts short
    counts as different from all others. ``sure`` marks groups of runs that are
    known to stand elsewhere too.
    """
    def passages(batches):
        for batch in pieces(batches):
            texts = Texts(batch.column("text"))
            runs = batch.column("runs")
            of = np.repeat(np.arange(batch.num_rows), runs.value_lengths().to_numpy(zero_copy_only=False))
            begin, n, anchor = (runs.flatten().field(c).to_numpy().astype(np.int64) for c in ("start", "n", "anchor"))
            sure = runs.flatten().field("sure").to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(n)), n)
            start = begin[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            group = (anchor[row] - start) // step
            new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (group[1:] != group[:-1])])[:len(row)])
            row, start, group, n = row[new], start[new], group[new], np.diff(np.append(new, len(row)))
            last = texts.ends[of[row]] + anchor[row] - group * step  # where the group's last passage begins
            first = last - step + 1
            core = texts.fingerprints(last, first + length)
            whole = n == step
            prints = batch.column("print").take(pa.array(of[row]))
            run = np.where(whole, texts.fingerprints(np.where(whole, first, 0), np.where(whole, last + length, 0)),
                           mix(prints.to_numpy().astype(_U) + mix(start.astype(_U))))
            yield pa.RecordBatch.from_arrays(
                [prints, *(pa.array(x.astype(np.int32)) for x in (start, n, anchor[row])),
                 pa.array(core.astype(np.int64)), pa.array(run.astype(np.int64)), pa.array(sure[row])],
                ["print", "start", "n", "anchor", "head", "run", "sure"])

    return passages


def _compared(runs: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Spans of the runs that occur twice, and the runs that may still share some of their passages.

    Those are the runs whose head also stands in other runs; of equal runs one is enough.
    """
    kinds = saved(runs.groupBy("head", "run").agg(
        (F.bool_or("sure") | (F.count("*") > 1)).alias("twice"), F.min(F.struct("print", "start", "n", "anchor")).alias("one")), "runs")
    spans = runs.join(kinds.where("twice").select("head", "run"), ["head", "run"], "left_semi").select(
        "print", "start", (F.col("start") + F.col("n") - 1 + length).alias("stop"))
    several = kinds.groupBy("head").agg(F.count("*").alias("runs")).where("runs > 1").select("head")
    return spans, kinds.join(several, "head", "left_semi").select("one.*", F.col("twice").alias("sure"))


def repeated_spans(documents: DataFrame, length: int = LENGTH, head: int = HEAD, batches: int = BATCHES) -> DataFrame:
    """``print`` of each text with repeated passages, and ``spans``: start and stop in bytes, which may overlap.

    ``documents`` has text and print, a 64-bit hash of the text. Equal texts have equal spans.
    """
    suffixes = saved(documents.where("text is not null").mapInArrow(_suffixes(length, head), _RUNS), "suffixes")
    arrays, twice = SuffixArrays(), None
    for k in range(batches):
        found = arrays.add(suffixes.where(F.pmod("print", F.lit(batches)) == k).select("head"))
        twice = found if twice is None else twice.union(found)
    twice = saved(twice.distinct(), "repeated-heads")
    _, likely = split_by(suffixes, "head", twice)
    spans, rest = _compared(saved(likely.join(twice, "head", "left_semi"), "likely-repeats"), length)
    # What whole runs don't settle is compared in groups of passages, and then one by one.
    for step in (GROUP, 1):
        rest = saved(rest.groupBy("print").agg(F.collect_list(F.struct("start", "n", "anchor", "sure")).alias("runs")), "open-runs")
        _, texts = split_by(documents, "print", rest.select("print"))
        texts = texts.select("print", "text").join(rest, "print").dropDuplicates(["print"])
        found, rest = _compared(saved(texts.mapInArrow(_passages(length, step), _RUNS), "passages"), length)
        spans = spans.union(found)
    return spans.distinct().groupBy("print").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))


def _cut(text: bytes, spans: list[dict]) -> tuple[list[bytes], int]:
    """What stays of a text outside the spans, which are in order, and the number of gaps."""
    kept, end, gaps = [], 0, 0
    stop = -1
    for span in spans:
        if span["start"] > stop:
            if stop >= 0:
                end = stop
            kept.append(text[end:span["start"]])
            gaps += 1
            stop = span["stop"]
        stop = max(stop, span["stop"])
    kept.append(text[max(stop, 0):])
    return kept, gaps


def _with_spans(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents without repeated passages, and the others with their ``spans``."""
    documents = documents.withColumn("print", F.xxhash64("text"))
    spans = saved(repeated_spans(documents.select("text", "print")), "repeated-spans")
    clear, rest = split_by(documents, "print", spans.select("print"))
    joined = rest.join(spans, "print", "left")
    return clear.union(joined.where("spans is null").select(*clear.columns)), joined.where("spans is not null")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """The documents without their repeated passages; those of which no word is left go.

    A character that is cut in two goes as well. A null text stays null.
    """
    # Other columns get plain numbers for names meanwhile, so that none is taken for one made here.
    columns = ["text" if c == "text" else f"_{i}" for i, c in enumerate(documents.columns)]
    names, documents = documents.columns, documents.toDF(*columns)
    clear, rest = _with_spans(documents)

    def cut(batches):
        for batch in batches:
            texts = [b"".join(_cut(t.encode(), s)[0]).decode(errors="ignore")
                     for t, s in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist())]
            left = pa.array([bool(t.strip()) for t in texts], pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in columns], columns).filter(left)

    return clear.select(*columns).union(rest.select(*columns, "spans").mapInArrow(cut, documents.schema)).toDF(*names)


def passage_removal(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and runs that removing repeated passages takes from each document, and a digest of the rest."""
    documents = table(spark, base, "documents").select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    clear, rest = _with_spans(documents)

    def measure(batches):
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                text = text.encode()
                kept, gaps = _cut(text, spans)
                rows.append((len(text), len(text) - sum(map(len, kept)), gaps, hashlib.sha256(b"".join(kept)).hexdigest()))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    nothing = F.lit(0).cast("bigint")
    return clear.select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), nothing.alias("n_removed"),
                        nothing.alias("n_spans"), F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")).union(
        rest.select("doc_id", "text", "spans").mapInArrow(
            measure, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"))
