"""Toxicity scores from a factorization machine over hashed terms.

A term is a lower-cased run of letters, or the first five bytes of a longer
one, so that inflected forms share evidence. Next to one weight per term the
machine learns a short vector per term; the product of two terms' vectors is
the weight of their meeting in one text. That catches pairs, such as an insult
beside the mention of a group, that neither term gives away alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.store import table
from eventlens.llm.training import labelled_texts
from eventlens.llm.words import Texts, pieces

BITS = 20
#: Labelled documents that the machine is fitted on, at most.
SAMPLE_ROWS = 8000
#: Terms in fewer sampled documents than this are left out.
MIN_DOCUMENTS = 4
#: Terms kept at most, those that tell the classes apart best.
MAX_TERMS = 4000
FACTORS = 4
STEM_BYTES = 5

_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


@dataclass
class ToxicityModel:
    """``place`` gives a bucket's row in ``weights`` and ``vectors``, or -1 if the machine doesn't know the term."""

    place: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    bias: float


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    """Text number and bucket of every term."""
    texts = Texts(column, lower=True)
    starts, stops, of = texts.runs(_BETWEEN)
    long = stops - starts > STEM_BYTES
    whole = texts.fingerprints(starts, stops) >> np.uint64(64 - BITS)
    stem = texts.fingerprints(starts[long], starts[long] + STEM_BYTES) ^ np.uint64(1 << 63)
    return (np.concatenate([of, of[long]]),
            np.concatenate([whole, stem >> np.uint64(64 - BITS)]).astype(np.int64), texts.n)


def _distinct(of: np.ndarray, term: np.ndarray, n_terms: int) -> tuple[np.ndarray, np.ndarray]:
    pair = np.unique(of * n_terms + term)
    return pair // n_terms, pair % n_terms


def _features(batches):
    for batch in pieces(batches):
        of, term = _distinct(*_terms(batch.column("text"))[:2], 1 << BITS)
        ids = np.split(term.astype(np.int32), np.searchsorted(of, np.arange(1, batch.num_rows)))
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(ids, pa.list_(pa.int32()))], ["label", "ids"])


def _margin(row, term, n, weights, vectors, bias):
    """The machine's output for each text, and its texts' summed vectors."""
    total = np.stack([np.bincount(row, v[term], n) for v in vectors.T], 1)
    squares = np.bincount(row, (vectors**2).sum(1)[term], n)
    return bias + np.bincount(row, weights[term], n) + 0.5 * ((total**2).sum(1) - squares), total


def fit_toxicity(documents: DataFrame, labels: DataFrame, limit: int = SAMPLE_ROWS, rows: Column | None = None,
                 passes: int = 150, seed: int = 1) -> ToxicityModel:
    """Fit on at most ``limit`` labelled documents, of those whose labels ``rows`` admits.

    Without examples of both classes, every text scores near 0.
    """
    sample = labelled_texts(documents, labels, "toxic", limit, rows).mapInArrow(
        _features, "label int, ids array<int>").toArrow()
    y = sample["label"].to_numpy().astype(float)
    place = np.full(1 << BITS, -1, np.int32)
    if len(set(y.tolist())) < 2:
        return ToxicityModel(place, np.zeros(1), np.zeros((1, FACTORS)), -5.0)
    ids = sample["ids"].combine_chunks()
    term = ids.flatten().to_numpy()
    row = np.repeat(np.arange(len(y)), ids.value_lengths().to_numpy(zero_copy_only=False))

    seen, toxic = np.bincount(term, minlength=1 << BITS), np.bincount(term, y[row], 1 << BITS)
    expected = seen * y.mean()
    tells = np.where(seen >= MIN_DOCUMENTS, (toxic - expected)**2 / np.maximum(expected, 1e-9), -1)
    chosen = np.sort(np.argsort(-tells, kind="stable")[:min(MAX_TERMS, int((tells >= 0).sum()))])
    place[chosen] = np.arange(len(chosen))
    row, term = row[place[term] >= 0], place[term[place[term] >= 0]].astype(np.int64)

    n = max(len(chosen), 1)
    share = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())) / len(y)
    w = np.concatenate([np.zeros((n, 1)), np.random.default_rng(seed).normal(0, 0.01, (n, FACTORS))], 1)
    bias, m, v, mb = 0.0, np.zeros_like(w), np.zeros_like(w), 0.0
    for step in range(1, passes + 1):
        out, total = _margin(row, term, len(y), w[:, 0], w[:, 1:], bias)
        error = (1 / (1 + np.exp(-np.clip(out, -30, 30))) - y) * share
        met = np.bincount(term, error[row], n)
        slope = np.stack([met, *(np.bincount(term, (error * t)[row], n) - met * f for t, f in zip(total.T, w[:, 1:].T))], 1)
        slope += w * np.array([2e-5] + [1e-4] * FACTORS)
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        w = w - 0.03 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
        mb = 0.9 * mb + error.sum()
        bias -= 0.1 * mb
    return ToxicityModel(place, w[:, 0], w[:, 1:], bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and the probability, 0 to 1, that the text is toxic. Null and empty texts score by the bias alone."""

    def score(batches):
        for batch in pieces(batches):
            of, term, n = _terms(batch.column("text"))
            term = model.place[term].astype(np.int64)
            of, term = _distinct(of[term >= 0], term[term >= 0], len(model.weights))
            out, _ = _margin(of, term, n, model.weights, model.vectors, model.bias)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(out, -30, 30))))], ["doc_id", "score"])

    return documents.select(documents["doc_id"].cast("bigint"), "text").mapInArrow(score, "doc_id bigint, score double")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document. A fifth of the documents, by checksum of doc_id, is never learnt from."""
    documents = table(spark, base, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = fit_toxicity(documents, table(spark, base, "labels"), rows=~held_out)
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
