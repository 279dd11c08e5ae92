"""Streaming jobs and their readers.

Every job writes through a checkpointed query, so a restart from the same
checkpoint resumes without loss; outputs are either an exactly-once file
sink or a per-micro-batch folder overwritten on replay, so retries never
duplicate rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pyspark import cloudpickle

from eventlens.functions import json as J
from eventlens.streaming import state as _state
from eventlens.model import KEY
from eventlens.streaming.sources import use_rocksdb_state
from eventlens.streaming.state import (HISTORY_OUTPUT, PROFILE_STATE_OUTPUT, HistoryProcessor,
                                       ProfileStateProcessor)


# The state processors run in Python workers; pickle their module by value so
# the workers need no installed copy of this library.
cloudpickle.register_pickle_by_value(_state)


def _start(df: DataFrame, out: str, checkpoint: str, available_now: bool, mode: str = "append",
           processing_time: str = "10 seconds") -> StreamingQuery:
    w = df.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint) \
        .outputMode(mode)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start()


def start_profile_state(events: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keyed profile state over an event stream; every event is emitted with its profile.

    Spark's own deduplication finds the first delivery of each event. It goes by
    event, so the ids of a busy profile are spread over all tasks.
    """
    use_rocksdb_state(events.sparkSession)
    known = events.where(F.col("profile_id").isNotNull()).select(*KEY, "event_id", "sts")
    firsts = known.where(F.col("event_id").isNotNull()).select(*KEY, "event_id").dropDuplicates()
    rows = known.withColumn("first", F.lit(False)).unionByName(
        firsts.select(*KEY, F.lit(None).cast("string").alias("event_id"), F.lit(None).cast("long").alias("sts"), F.lit(True).alias("first")))
    out_df = rows.groupBy(*KEY).transformWithState(
        ProfileStateProcessor(), PROFILE_STATE_OUTPUT, "Append", "None")
    return _start(out_df, out, checkpoint, available_now)


def profile_state(spark: SparkSession, out: str) -> DataFrame:
    """The current profile state from the job's output (latest values per key)."""
    rows = spark.read.parquet(out)
    return rows.groupBy(*KEY).agg(F.min("created_at").alias("created_at"), F.max("updated_at").alias("updated_at"),
                                  F.max("events").alias("events"))


def start_event_history(events: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                        max_events: int = 1000) -> StreamingQuery:
    """Capped per-profile history kept as streaming state."""
    use_rocksdb_state(events.sparkSession)
    known = events.where(F.col("profile_id").isNotNull() & F.col("event_id").isNotNull()).select(*KEY, "event_id", "sts")
    out_df = known.groupBy(*KEY).transformWithState(
        HistoryProcessor(max_events), HISTORY_OUTPUT, "Append", "None")
    return _start(out_df, out, checkpoint, available_now)


def event_history(spark: SparkSession, out: str) -> DataFrame:
    """The current retained histories: each key's rows of its latest version."""
    rows = spark.read.parquet(out)
    latest = rows.groupBy(*KEY).agg(F.max("version").alias("version"))
    return rows.join(latest, [*KEY, "version"], "left_semi").select(*KEY, "event_id", "sts", "pos")


def window_parts(events: DataFrame, size: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Events, amounts and their sum per tenant and sliding event-time window; results of several batches add up."""
    e = events.select("project_id", F.timestamp_millis(F.coalesce("cts", "sts")).alias("event_ts"),
                      F.when(F.col("event_name") == "purchase", J.number(J.parse("props"), "amount")).alias("amount"))
    return (e.groupBy("project_id", F.window("event_ts", size, slide).alias("window"))
            .agg(F.count(F.lit(1)).alias("events"), F.count("amount").alias("amounts"), F.sum("amount").alias("total"))
            .select("project_id", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "events", "amounts", "total"))


def start_sliding_metrics(events: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                          **window) -> StreamingQuery:
    """Write each micro-batch's share of every window to its own folder (overwritten on replay).

    No window is ever closed, so late events count however late they are, and
    the query keeps no state.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        window_parts(batch, **window).write.mode("overwrite").parquet(os.path.join(out, f"batch_id={batch_id}"))

    w = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def window_metrics(spark: SparkSession, out: str) -> DataFrame:
    """Event count and mean purchase amount of every window, over all micro-batches so far."""
    return spark.read.parquet(out).groupBy("project_id", "window_start", "window_end").agg(
        F.sum("events").alias("events"), F.try_divide(F.sum("total"), F.sum("amounts")).alias("avg_purchase_amount"))
