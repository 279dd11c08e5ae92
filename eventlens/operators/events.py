"""Event table basics: delivery dedup, event time and time filters.

Delivery is at least once: whole rows repeat, and client retries repeat an
event id with a later server time. The canonical event for a
(project_id, event_id) is the row least by
(sts, cts, event_name, profile_id, props, ctx), nulls last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.model import DAY_MS

EVENT_COLUMNS = ("event_id", "project_id", "event_name", "cts", "sts", "profile_id", "props", "ctx")
DEDUP_ORDER = ("sts", "cts", "event_name", "profile_id", "props", "ctx")


def dedup_events(log: DataFrame, upto: str = DEDUP_ORDER[-1]) -> DataFrame:
    """One row per (project_id, event_id): the least by DEDUP_ORDER, nulls last.

    The event id is close to unique, so the shuffle on (project_id, event_id)
    spreads evenly however skewed profiles or tenants are. ``row_number() == 1``
    lets Spark drop repeats map-side (window group limit) before the shuffle.

    Rows that tie on the first columns of the order are equal in them, so a job
    that reads none beyond ``upto`` gets the same values without the others,
    and the scan leaves them out.
    """
    order = DEDUP_ORDER[:DEDUP_ORDER.index(upto) + 1]
    log = log.drop(*DEDUP_ORDER[len(order):])
    w = Window.partitionBy("project_id", "event_id").orderBy(
        *[F.col(c).asc_nulls_last() for c in order])
    return (log.withColumn("_dup_rank", F.row_number().over(w))
            .where(F.col("_dup_rank") == 1)
            .drop("_dup_rank"))


def event_ms(df: DataFrame | None = None) -> Column:
    """Event time: client time when sent, else server receive time."""
    return F.coalesce(F.col("cts"), F.col("sts"))


def with_event_time(df: DataFrame) -> DataFrame:
    return df.withColumn("event_ms", F.coalesce(F.col("cts"), F.col("sts")))


def canonical_events(log: DataFrame, upto: str = DEDUP_ORDER[-1]) -> DataFrame:
    """Deduplicated events with ``event_ms``."""
    return with_event_time(dedup_events(log, upto))


def utc_date(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(ms / DAY_MS).cast("int"))


def find_events(log: DataFrame, wanted: DataFrame) -> DataFrame:
    """The canonical rows of the (project_id, event_id) pairs in ``wanted``.

    Other events are left out before the deduplication, so only the copies
    asked for are shuffled. Unknown ids give no row.
    """
    return dedup_events(log.join(wanted, ["project_id", "event_id"], "left_semi"))


def in_range(ms: Column, start: int | Column | None, end: int | Column | None) -> Column:
    """Both ends inclusive; a None bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ms >= start)
    if end is not None:
        cond = cond & (ms <= end)
    return cond


RELATIVE_TIMEFRAMES = {
    "last_1_hour": 3_600_000,
    "last_24_hours": DAY_MS,
    "last_7_days": 7 * DAY_MS,
    "last_14_days": 14 * DAY_MS,
    "last_30_days": 30 * DAY_MS,
    "last_60_days": 60 * DAY_MS,
    "last_90_days": 90 * DAY_MS,
}


def relative_bounds(name: str, now_ms: int) -> tuple[int, int]:
    """``[now - d, now]`` for a named relative timeframe.

    Besides the fixed names, any ``last_N_days`` is accepted.
    """
    if name in RELATIVE_TIMEFRAMES:
        return now_ms - RELATIVE_TIMEFRAMES[name], now_ms
    parts = name.split("_")
    if len(parts) == 3 and parts[0] == "last" and parts[2] == "days" and parts[1].isdigit():
        return now_ms - int(parts[1]) * DAY_MS, now_ms
    raise ValueError(f"unknown relative timeframe {name!r}")


def absolute_bounds(start: int | None, end: int | None) -> tuple[int, int]:
    """Both bounds are required and ordered for report timeframes."""
    if start is None or end is None:
        raise ValueError("an absolute timeframe needs both start and end")
    if start > end:
        raise ValueError("timeframe start is after its end")
    return start, end
