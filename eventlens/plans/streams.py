"""Streaming jobs over the stored event table read as a file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.session import scratch_path
from eventlens.sources.tables import table_path
from eventlens.streaming import jobs
from eventlens.streaming.sources import event_files


def sliding_window_metrics(spark: SparkSession, base: str, size: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Sliding-window event counts and mean purchase amounts per tenant over the event stream.

    The stored event table is read as a file stream. Each micro-batch adds its
    share to the windows, however late its events are.
    """
    out, ckpt = scratch_path(spark, "sliding-out"), scratch_path(spark, "sliding-ckpt")
    stream = event_files(spark, table_path(base, "event_log"))
    jobs.start_sliding_metrics(stream, out, ckpt, size=size, slide=slide).awaitTermination()
    return jobs.window_metrics(spark, out)
