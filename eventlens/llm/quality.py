"""Quality rules: counted signs of junk, then a learned score for the rest.

A document fails outright if it has too few words or mostly repeats itself.
The others get a probability of being good text from a logistic regression on
hashed words and byte 4-grams, which is fitted on labelled documents and then
calibrated. Documents whose probability reaches a fixed threshold stay.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from eventlens.llm.store import table
from eventlens.llm.training import labelled_texts
from eventlens.llm.words import SPACE, Texts, _table, pieces, repeats, windows

BITS = 17
#: Labelled documents that the model is fitted on, at most.
SAMPLE_ROWS = 4000
#: Sampled texts that one step of the fit looks at together.
TEXTS_AT_ONCE = 256
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MIN_PROBABILITY = 0.5
#: Frequencies are scaled by this, so that weights stay near 1.
SCALE = 30.0
_SYMBOL = _table("#*$%&|<>")
_NEWLINE = _table("\n")


@dataclass
class QualityModel:
    """``weights`` holds the words' buckets, then those of the 4-grams; ``slope`` and ``shift`` calibrate the margin."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (margin + self.bias) + self.shift, -30, 30)))


def _grams(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of the 4-gram that begins at each byte, and where the grams of each text begin and end."""
    d = texts.data.astype(np.uint32)
    if len(d) < 4:
        return np.zeros(0, np.uint32), np.zeros(texts.n, np.int64), np.zeros(texts.n, np.int64)
    gram = d[:-3] | d[1:-2] << np.uint32(8) | d[2:-1] << np.uint32(16) | d[3:] << np.uint32(24)
    start = np.minimum(texts.ends[:-1], len(gram))
    return (gram * np.uint32(2654435761)) >> np.uint32(32 - BITS), start, np.maximum(texts.ends[1:] - 3, start)


def _word_buckets(texts: Texts, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    return (texts.fingerprints(starts, stops) >> np.uint64(64 - BITS)).astype(np.int64)


def _mean(weights: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(weights, dtype=np.float64)])
    return (total[stop] - total[start]) / np.maximum(stop - start, 1)


def _features(batches):
    """For each sampled text: its buckets and their frequencies."""
    for batch in pieces(batches):
        texts = Texts(batch.column("text"))
        starts, stops, of = texts.runs()
        word, (gram, a, b) = _word_buckets(texts, starts, stops), _grams(texts)
        first = np.searchsorted(of, np.arange(texts.n + 1))
        ids, values = [], []
        for i in range(texts.n):
            w, nw = np.unique(word[first[i]:first[i + 1]], return_counts=True)
            g, ng = np.unique(gram[a[i]:b[i]], return_counts=True)
            ids.append(np.concatenate([w, g.astype(np.int64) + (1 << BITS)]).astype(np.int32))
            values.append(np.concatenate([nw / max(nw.sum(), 1), ng / max(ng.sum(), 1)]).astype(np.float32) * SCALE)
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.array(ids, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32()))],
            ["label", "ids", "values"])


def fit_quality(documents: DataFrame, labels: DataFrame, limit: int = SAMPLE_ROWS,
                passes: int = 80) -> QualityModel:
    """Fit on at most ``limit`` labelled documents; every fourth one is kept for the calibration.

    Without both good and bad examples, every text gets a probability of 1.
    """
    sample = labelled_texts(documents, labels, "quality", limit).mapInArrow(
        _features, "label int, ids array<int>, values array<float>").toArrow()
    label = sample["label"].to_numpy()
    if len(set(label.tolist())) < 2:
        return QualityModel(np.zeros(2 << BITS, np.float32), 30.0)
    lists = sample["ids"].combine_chunks()
    ids, values = lists.flatten().to_numpy(), sample["values"].combine_chunks().flatten().to_numpy()
    text = np.repeat(np.arange(len(label), dtype=np.int32), lists.value_lengths().to_numpy(zero_copy_only=False))
    held = np.zeros(len(label), bool)
    held[np.argsort(label, kind="stable")[::4]] = True

    def flat(rows):
        chosen = rows[text]
        return (np.cumsum(rows, dtype=np.int32) - 1)[text[chosen]], ids[chosen], values[chosen], label[rows]

    row, col, x, y = flat(~held)
    share = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9)) / len(y)
    w, bias = np.zeros(2 << BITS), 0.0
    m, v = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    # A few hundred texts at a time, so that no array of all the sample's terms is made again.
    cuts = np.searchsorted(row, np.arange(0, len(y) + TEXTS_AT_ONCE, TEXTS_AT_ONCE))
    for step in range(1, passes + 1):  # Adam on the whole sample, both classes weighing the same
        slope = np.append(1e-6 * w, 0.0)
        for start, a, b in zip(range(0, len(y), TEXTS_AT_ONCE), cuts, cuts[1:]):
            r, c, part = row[a:b] - start, col[a:b], slice(start, start + TEXTS_AT_ONCE)
            margin = np.bincount(r, x[a:b] * w[c], len(y[part])) + bias
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y[part]) * share[part]
            slope[:-1] += np.bincount(c, x[a:b] * error[r], len(w))
            slope[-1] += error.sum()
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        change = 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
        w, bias = w - change[:-1], bias - change[-1]
    model = QualityModel((w * SCALE).astype(np.float32), bias)

    row, col, x, y = flat(held)
    margin = np.bincount(row, x * w[col], len(y)) + bias
    a, b = 1.0, 0.0
    goal = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    for _ in range(50):  # Newton steps of Platt's method
        p = 1 / (1 + np.exp(-np.clip(a * margin + b, -30, 30)))
        d, h = p - goal, np.maximum(p * (1 - p), 1e-6)
        hessian = np.array([[(h * margin**2).sum() + 1e-3, (h * margin).sum()], [(h * margin).sum(), h.sum() + 1e-3]])
        step_a, step_b = np.linalg.solve(hessian, [(d * margin).sum() + 1e-3 * (a - 1), d.sum() + 1e-3 * b])
        a, b = a - np.clip(step_a, -1, 1), b - np.clip(step_b, -1, 1)
    model.slope, model.shift = max(float(a), 1e-3), float(b)
    return model


def measure(column: pa.Array, model: QualityModel) -> dict[str, np.ndarray]:
    """Counts, probability and verdict for each text of an Arrow column."""
    texts = Texts(column)
    starts, stops, of = texts.runs()
    per_text = lambda text, weights=None: np.bincount(text, weights, texts.n).astype(np.int64)
    at = np.flatnonzero(_SYMBOL[texts.data])
    letters = np.concatenate([[0], np.cumsum(~SPACE[texts.data] & ((texts.data & 0xC0) != 0x80))])

    line_start, line_stop, line_of = texts.runs(_NEWLINE)
    with_word = np.searchsorted(starts, line_stop) > np.searchsorted(starts, line_start)
    line_start, line_stop, line_of = line_start[with_word], line_stop[with_word], line_of[with_word]
    _, later = repeats(texts.fingerprints(line_start, line_stop), line_of)

    print_of = texts.fingerprints(starts, stops)
    keys, first = windows(print_of, of, 5)
    twice, _ = repeats(keys, of[first])
    cover = np.zeros(len(of) + 1, np.int64)
    np.add.at(cover, first[twice], 1)
    np.add.at(cover, first[twice] + 5, -1)
    repeated = np.cumsum(cover)[:-1] > 0

    n = per_text(of)
    n_repeat = per_text(of[repeated])
    place = np.searchsorted(of, np.arange(texts.n + 1))
    gram, a, b = _grams(texts)
    margin = (_mean(model.weights[(print_of >> np.uint64(64 - BITS)).astype(np.int64)], place[:-1], place[1:])
              + _mean(model.weights[gram.astype(np.int64) + (1 << BITS)], a, b))
    probability = model.probability(margin)
    failed = (n < MIN_WORDS) | (100 * n_repeat > MAX_REPEAT_PERCENT * n)
    return {"n_words": n, "word_chars": letters[texts.ends[1:]] - letters[texts.ends[:-1]],
            "n_symbols": per_text(texts.text_of(at)), "n_dup_lines": per_text(line_of[later]),
            "n_repeat_words": n_repeat, "base_failed": failed, "kept": ~failed & (probability >= MIN_PROBABILITY),
            "probability": probability}


COUNTS = ("doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
          "n_repeat_words bigint, base_failed boolean, kept boolean, probability double")


def judge_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Counts, probability and verdict of every document. A null or empty text has no words and fails."""

    def judge(batches):
        for batch in pieces(batches):
            found = measure(batch.column("text"), model)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, found.values())],
                                             ["doc_id", *found])

    return documents.select(documents["doc_id"].cast("bigint"), "text").mapInArrow(judge, COUNTS)


def keep_good(documents: DataFrame, model: QualityModel) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with all their columns."""

    def keep(batches):
        for batch in pieces(batches):
            yield batch.filter(pa.array(measure(batch.column("text"), model)["kept"]))

    return documents.mapInArrow(keep, documents.schema)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality counts and verdict of every document, by a model fitted on the labelled ones."""
    documents = table(spark, base, "documents")
    return judge_quality(documents, fit_quality(documents, table(spark, base, "labels")))
