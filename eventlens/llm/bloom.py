"""Bloom filters made and asked with DataFrame functions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.store import saved

HASHES = 5
BITS_PER_KEY = 8
#: Every task gets a copy of a filter, so none may be larger than this.
MAX_FILTER_BYTES = 64 << 20


def filter_bits(keys: int) -> int:
    return (keys * BITS_PER_KEY // 64 + 1) * 64


def _places(key: Column, bits: int, salt: int) -> list[Column]:
    a, b = (F.pmod(F.xxhash64(key, F.lit(2 * salt + k)), F.lit(bits)) for k in (0, 1))
    return [(a + k * b) % bits for k in range(HASHES)]


def make_filter(keys: DataFrame, bits: int, salt: int = 0) -> DataFrame:
    """One row with the filter's ``words`` of 64 bits, for a table of ``key``."""
    places = keys.select(F.explode(F.array(*_places(F.col("key"), bits, salt))).alias("bit"))
    words = places.groupBy((F.col("bit") / 64).cast("bigint").alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("word"))
    every = keys.sparkSession.range(bits // 64).withColumnRenamed("id", "at").join(words, "at", "left")
    return every.agg(F.sort_array(F.collect_list(F.struct("at", F.coalesce("word", F.lit(0)).alias("word"))))
                     .getField("word").alias("words"))


def holds(words: DataFrame, key: Column, bits: int, salt: int = 0) -> Column:
    """Whether the filter admits a key: always if it was put in, and rarely otherwise."""
    bit = lambda place: F.call_function(
        "shiftright", F.get(words.scalar(), (place / 64).cast("int")), (place % 64).cast("int"))
    return reduce(Column.__and__, (bit(place).bitwiseAND(F.lit(1)) == 1 for place in _places(key, bits, salt)))


def split_by(df: DataFrame, column: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose ``column`` is surely not among ``keys``, and the rest.

    Joins with ``keys`` then need to shuffle only the second part. When the
    filter would be too large, all rows are in the second part.
    """
    keys = keys.select(F.col(keys.columns[0]).alias("key")).where("key is not null")
    bits = filter_bits(keys.count())
    if bits > 8 * MAX_FILTER_BYTES:
        return df.where(F.lit(False)), df
    admitted = F.coalesce(holds(saved(make_filter(keys, bits), "key-filter"), F.col(column), bits), F.lit(False))
    return df.where(~admitted | F.col(column).isNull()), df.where(admitted & F.col(column).isNotNull())
