"""Readers for the stored tables.

Each table lives as Parquet under a base folder (``<base>/<name>.parquet``).
Readers only declare the scan; Catalyst prunes columns and pushes filters
into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("event_log", "event_archive", "ingest_requests", "profile_updates", "profiles", "projects",
          "attribute_defs", "trigger_rules", "segment_defs", "ip_ranges")


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def event_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "event_log")


def event_archive(spark: SparkSession, base: str) -> DataFrame:
    """Events of the year before, with the columns of the event log."""
    return read_table(spark, base, "event_archive")


def profiles(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "profiles")


def profile_updates(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "profile_updates")


def ingest_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ingest_requests")


def projects(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "projects")


def attribute_defs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "attribute_defs")


def trigger_rules(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "trigger_rules")


def segment_defs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "segment_defs")


def ip_ranges(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ip_ranges")
