"""Inputs shared by the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions import json as J
from eventlens.model import KEY
from eventlens.operators.events import DEDUP_ORDER, canonical_events
from eventlens.sources import tables


def events(spark: SparkSession, base: str, upto: str = DEDUP_ORDER[-1]) -> DataFrame:
    """Deduplicated events with ``event_ms``; columns beyond ``upto`` in the dedup order are not read."""
    return canonical_events(tables.event_log(spark, base), upto)


def known_profiles(spark: SparkSession, base: str) -> DataFrame:
    """The profile snapshot, one row per key (repeated rows are exact copies)."""
    return tables.profiles(spark, base).dropDuplicates(list(KEY))


def profile_strings(spark: SparkSession, base: str, *keys: str) -> DataFrame:
    """Per profile key, the named props as JSON strings (else NULL)."""
    p = known_profiles(spark, base).select(*KEY, J.parse("props").alias("_pv"))
    return p.select(*KEY, *[J.string(F.col("_pv"), k).alias(k) for k in keys])


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL stating what the jobs return, used by the tests to check the
# Spark plans on the same Parquet tables (registered as views by name).

CANONICAL_EVENTS_SQL = """
SELECT * EXCLUDE (_rn), coalesce(cts, sts) AS event_ms FROM (
  SELECT *, row_number() OVER (PARTITION BY project_id, event_id
    ORDER BY sts ASC NULLS LAST, cts ASC NULLS LAST, event_name ASC NULLS LAST,
             profile_id ASC NULLS LAST, props ASC NULLS LAST, ctx ASC NULLS LAST) AS _rn
  FROM event_log) WHERE _rn = 1
"""


def sql_num(col: str, key: str) -> str:
    """DuckDB: a JSON number under ``key`` as DOUBLE, else NULL."""
    p = f"'$.\"{key}\"'"
    return (f"(CASE WHEN json_type({col}, {p}) IN ('DOUBLE','BIGINT','UBIGINT','HUGEINT','INTEGER') "
            f"THEN CAST(json_extract({col}, {p}) AS DOUBLE) END)")


def sql_str(col: str, key: str) -> str:
    """DuckDB: a JSON string under ``key``, else NULL."""
    p = f"'$.\"{key}\"'"
    return f"(CASE WHEN json_type({col}, {p}) = 'VARCHAR' THEN json_extract_string({col}, {p}) END)"


def with_events(sql: str) -> str:
    """Prefix a query with the canonical events as CTE ``ev``."""
    return f"WITH ev AS ({CANONICAL_EVENTS_SQL})\n{sql}"
