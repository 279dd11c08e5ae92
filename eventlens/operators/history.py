"""Per-profile retained history and its aggregates.

A profile's history is its most recent ``HISTORY_MAX_EVENTS`` events in
arrival order (server time, then event id), further trimmed so the JSON
array of those events fits in ``HISTORY_MAX_BYTES``. Positions are computed
with the chunked ranking of ``sequence.ranked``, so a profile with a very
large share of events is numbered by many tasks in parallel. After
retention every profile holds at most 1,000 rows, so per-profile
aggregations over the history are small and skew-free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions import json as J
from eventlens.model import HISTORY_MAX_BYTES, HISTORY_MAX_EVENTS, KEY
from eventlens.operators import sequence as S


def retained(events: DataFrame, n: int = HISTORY_MAX_EVENTS, chunk_ms: int = S.CHUNK_MS) -> DataFrame:
    """The last ``n`` events of every identified profile, with ``pos`` (1 = newest).

    Anonymous events have no profile and no history.
    """
    ev = events.where(F.col("profile_id").isNotNull())
    newest_first = S.ranked(ev, list(KEY), [F.col("sts").desc(), F.col("event_id").desc()],
                            -S.time_chunk("sts", chunk_ms), rank_col="pos", first=n)
    return newest_first.withColumn("pos", F.col("pos").cast("int"))


def serialized_event(df: DataFrame):
    """The event as the JSON object stored in a history (bags embedded as objects)."""
    return F.to_json(F.struct(
        "event_id", "project_id", "event_name", "cts", "sts", "profile_id",
        J.parse("props").alias("props"), J.parse("ctx").alias("ctx")))


def byte_capped(history: DataFrame, max_bytes: int = HISTORY_MAX_BYTES) -> DataFrame:
    """Trim a retained history, oldest first, until its JSON array fits in ``max_bytes``.

    The array costs 1 byte for the brackets plus each element and one
    separator byte; rows are kept from the newest while the running total
    stays within the cap (the newest event itself can be dropped).
    """
    w = Window.partitionBy(*KEY).orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sized = history.withColumn("_bytes", F.octet_length(serialized_event(history)) + 1)
    sized = sized.withColumn("history_bytes", F.lit(1) + F.sum("_bytes").over(w))
    return sized.where(F.col("history_bytes") <= max_bytes).drop("_bytes")


def first_seen_values(history: DataFrame, value) -> DataFrame:
    """Per profile, the distinct non-null values in first-seen (oldest first) order."""
    v = history.select(*KEY, "pos", value.alias("v")).where(F.col("v").isNotNull())
    firsts = v.groupBy(*KEY, "v").agg(F.max("pos").alias("first_pos"))
    ordered = firsts.groupBy(*KEY).agg(
        F.array_sort(F.collect_list(F.struct((-F.col("first_pos")).alias("o"), F.col("v").alias("v")))).alias("a"))
    keys = history.select(*KEY).distinct()
    return keys.join(ordered.select(*KEY, F.transform("a", lambda x: x["v"]).alias("values")), list(KEY), "left") \
        .select(*KEY, F.coalesce(F.col("values"), F.array().cast("array<string>")).alias("values"))


def top_n_values(history: DataFrame, value, n: int) -> DataFrame:
    """Per profile, the ``n`` most frequent values (ties by value ascending) with ``rank``."""
    counts = history.groupBy(*KEY, value.alias("value")).agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy(*KEY).orderBy(F.col("count").desc(), F.col("value").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def running_window(events: DataFrame, n: int = HISTORY_MAX_EVENTS, amount=None,
                   chunk_ms: int = S.CHUNK_MS) -> DataFrame:
    """For every identified event: the size of its history window (the event and up
    to ``n - 1`` before it) and the sum of ``amount`` over that window.

    Positions are cut into blocks of ``n``. A window then covers the start of
    one block up to the event, and the end of the block before it. Both sums
    are running sums within a block, and the second is found by an equi-join on
    (key, position). Nothing is subtracted, so very large and very small
    amounts don't cancel out, and the work is linear in events.
    """
    ev = events.where(F.col("profile_id").isNotNull()).withColumn("_amount", F.coalesce(amount.cast("double"), F.lit(0.0)))
    r = S.ranked(ev, list(KEY), [F.col("sts").asc(), F.col("event_id").asc()], S.time_chunk("sts", chunk_ms),
                 rank_col="_seq").withColumn("_block", F.floor((F.col("_seq") - 1) / n))
    block = Window.partitionBy(*KEY, "_block").orderBy("_seq")
    r = (r.withColumn("_to_here", F.sum("_amount").over(block.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
         .withColumn("_from_here", F.sum("_amount").over(block.rowsBetween(Window.currentRow, Window.unboundedFollowing))))
    # A window that starts with its own block needs nothing from the block before.
    before = r.where((F.col("_seq") - 1) % n != 0).select(
        *KEY, (F.col("_seq") + n - 1).alias("_seq"), F.col("_from_here").alias("_before"))
    out = r.join(before, [*KEY, "_seq"], "left")
    return (out.withColumn("events_in_window", F.least(F.col("_seq"), F.lit(n)).cast("bigint"))
            .withColumn("spend", F.col("_to_here") + F.coalesce(F.col("_before"), F.lit(0.0)))
            .drop("_seq", "_block", "_amount", "_to_here", "_from_here", "_before"))


def trailing_count(events: DataFrame, marked, span_ms: int, chunk_ms: int = S.CHUNK_MS) -> DataFrame:
    """For every identified event, the number of the profile's ``marked`` events with
    event_ms in [event_ms - span_ms, event_ms] (both inclusive, the event itself included).

    Each marked event adds one at its own time and takes it away just after
    ``span_ms``. The running total of these changes is the count, so one ordered
    pass in chunks gives it for every event.
    """
    change = lambda at, turn, by: F.struct(at.alias("at"), F.lit(turn).alias("turn"), F.lit(by).cast("bigint").alias("by"))
    at = F.col("event_ms")
    asks = change(at, 1, 0)
    # At one time, additions come before the events that ask, and removals after them.
    changes = F.when(marked, F.array(change(at, 0, 1), asks, change(at + span_ms, 2, -1))).otherwise(F.array(asks))
    rows = events.where(F.col("profile_id").isNotNull()).withColumn("_c", F.explode(changes))
    total = S.ranked(rows, list(KEY), [F.col("_c.at"), F.col("_c.turn")], S.time_chunk(F.col("_c.at"), chunk_ms),
                     sums={"trailing": F.col("_c.by")}, rank_col="_seq")
    return total.where(F.col("_c.turn") == 1).drop("_c", "_seq")
