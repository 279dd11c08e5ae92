"""The corpus pipeline: from raw documents to token ids, in five stages.

Each stage takes the documents that the one before it kept. All but the last
return documents with unchanged columns; the last replaces the text by its ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventlens.llm.encoding import WORD_TOKENIZER, encode_texts
from eventlens.llm.mixing import mix
from eventlens.llm.near_duplicates import drop_near_duplicates
from eventlens.llm.quality import fit_quality, keep_good
from eventlens.llm.repeated_passages import remove_repeats
from eventlens.llm.store import saved, table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, by a model fitted on those that are labelled."""
    return keep_good(docs, fit_quality(docs, table(spark, sf_dir, "labels")))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return drop_near_duplicates(docs)


def passage_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that also stand elsewhere."""
    return remove_repeats(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("passage_dedup", passage_dedup),
    ("source_mix", source_mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
