"""Encoding of documents to BPE token ids, and back to text.

Long words, where a tokenizer finds nothing to split at, are encoded in halves
whose joins are mended until they agree with the encoding of the whole; see
``tokens``.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType

from eventlens.llm.store import table
from eventlens.llm.tokens import LONG, PartStore, tokenizer
from eventlens.llm.words import pieces

WORD_TOKENIZER = "word_bpe_49k.json"


@lru_cache(4)
def _digests(path: str) -> PartStore:
    """For each part: number of ids, ids in decimals, and text; a joining space precedes each text."""
    whole = tokenizer(path)
    if whole.decoder is not None:
        raise ValueError("the parts of this tokenizer's texts can't be decoded one by one")
    return PartStore(path, lambda ids: (len(ids), " ".join(map(str, ids)), whole.decode(ids, skip_special_tokens=False)))


def encode_texts(documents: DataFrame, path: str, leaf: int = LONG) -> DataFrame:
    """The documents' other columns and ``token_ids``, those of the whole text. A null or empty text has none."""
    rest = [c for c in documents.columns if c not in ("text", "token_ids")]

    def encode(batches):
        # The store lives as long as its task, so workers that go on to other work don't hold it.
        store = PartStore(path, lambda ids: np.array(ids, np.int32).tobytes(), leaf)
        for batch in pieces(batches):
            ids = [np.frombuffer(b"".join(p), np.int32) for p in store.look_up(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(ids, pa.list_(pa.int32()))],
                                             [*rest, "token_ids"])

    schema = documents.select(*rest).schema.add("token_ids", ArrayType(IntegerType()))
    return documents.select(*rest, "text").mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, path: str) -> DataFrame:
    """Replace ``token_ids`` by the ``text`` that they stand for. Null ids give an empty text."""
    rest = [c for c in encoded.columns if c not in ("text", "token_ids")]

    def decode(batches):
        for batch in batches:
            ids = [x or [] for x in batch.column("token_ids").to_pylist()]
            texts = tokenizer(path).decode_batch(ids, skip_special_tokens=False)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(texts, pa.string())],
                                             [*rest, "text"])

    return encoded.select(*rest, "token_ids").mapInArrow(decode, encoded.select(*rest).schema.add("text", "string"))


def encoding_digests(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text that they decode to."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)

    def digest(batches):
        for batch in pieces(batches):
            counts, ids, texts = [], [], []
            for parts in _digests(path).look_up(batch.column("text").to_pylist()):
                parts = [p for p in parts if p[0]]  # white space alone has no ids
                counts.append(sum(p[0] for p in parts))
                ids.append(hashlib.sha256(" ".join([p[1] for p in parts]).encode()).hexdigest())
                texts.append(hashlib.sha256(" ".join([p[2] for p in parts]).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids, pa.string()),
                                              pa.array(texts, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return table(spark, base, "documents").selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(
        digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
