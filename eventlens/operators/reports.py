"""Report building blocks: measures, buckets, condition trees, pivots and pages."""

from __future__ import annotations

import datetime as dt
import functools
import operator
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.model import DAY_MS
from eventlens.operators.events import utc_date


def date_bucket(ms: Column, unit: str) -> Column:
    """Start of the UTC hour, day, week (Monday) or month holding ``ms``."""
    ts = F.timestamp_millis(ms)
    if unit == "hour":
        return F.date_trunc("hour", ts)
    if unit == "day":
        return utc_date(ms)
    if unit == "week":
        return F.to_date(F.date_trunc("week", ts))
    if unit == "month":
        return F.to_date(F.date_trunc("month", ts))
    raise ValueError(f"unknown bucket unit {unit!r}")


def interval_start(ms: Column, unit: str) -> Column:
    """Start of the UTC hour, day, week (Monday) or month holding ``ms``, in epoch milliseconds."""
    if unit == "hour":
        return ms - F.pmod(ms, F.lit(3_600_000))
    day = utc_date(ms)
    if unit in ("week", "month"):
        day = F.trunc(day, unit)
    elif unit != "day":
        raise ValueError(f"unknown interval {unit!r}")
    return F.unix_date(day).cast("bigint") * DAY_MS


def local_date(ms: Column, tz: Column) -> Column:
    """Calendar date of ``ms`` in the IANA time zone held by ``tz``."""
    return F.to_date(F.from_utc_timestamp(F.timestamp_millis(ms), tz))


# Report measures. Each takes the attribute column (or None) and returns an
# aggregate expression; ``count`` ignores the attribute.
MEASURES = {
    "count": lambda c: F.count(F.lit(1)),
    "sum": lambda c: F.sum(c),
    "count_unique": lambda c: F.count_distinct(c),
    "min": lambda c: F.min(c),
    "max": lambda c: F.max(c),
    "mean": lambda c: F.avg(c),
    "average": lambda c: F.avg(c),
}


def measure(name: str, attribute: Column | None) -> Column:
    if name not in MEASURES:
        raise ValueError(f"unknown measure {name!r}")
    if name != "count" and attribute is None:
        raise ValueError(f"measure {name!r} needs an attribute")
    return MEASURES[name](attribute)


def top_values(df: DataFrame, value: Column, group: list[str]) -> DataFrame:
    """Frequency of every value (null kept) per group, ranked by count then value."""
    counted = df.groupBy(*group, value.alias("value")).agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy(*group).orderBy(F.col("count").desc(), F.col("value").asc_nulls_last())
    return counted.withColumn("rank", F.row_number().over(w))


def first_last_rows(df: DataFrame, key: list[str], order: list[str], keep: list[str]) -> DataFrame:
    """The least and greatest row per key by ``order``, as two rows tagged ``which``.

    ``min_by``/``max_by`` over a struct keep this a hash aggregation with a
    map-side partial step, so a hot key costs no more than any other.
    """
    o = F.struct(*[F.col(c) for c in order])
    row = F.struct(*[F.col(c) for c in keep])
    agg = df.groupBy(*key).agg(F.min_by(row, o).alias("first"), F.max_by(row, o).alias("last"))
    both = agg.select(*key, F.explode(F.array(
        F.struct(F.lit("first").alias("which"), F.col("first").alias("r")),
        F.struct(F.lit("last").alias("which"), F.col("last").alias("r")))).alias("x"))
    return both.select(*key, "x.which", *[F.col(f"x.r.{c}").alias(c) for c in keep])


# ---------------------------------------------------------------- conditions

@dataclass(frozen=True)
class Condition:
    """A report leaf: ``attribute operator value``."""
    attribute: str
    operator: str
    value: object = None


@dataclass(frozen=True)
class Group:
    """AND/OR over conditions and nested groups."""
    logic: str
    children: tuple = field(default_factory=tuple)


def report_leaf(col: Column, op: str, value) -> Column:
    """One report operator; literal, case-sensitive matching.

    A null attribute never matches, negated operators included. Numeric
    operators expect ``col`` to be numeric already.
    """
    lit = F.lit(value)
    ops = {
        "is": lambda: col == lit,
        "is_not": lambda: col != lit,
        "contains": lambda: F.contains(col, lit),
        "not_contains": lambda: ~F.contains(col, lit),
        "starts_with": lambda: F.startswith(col, lit),
        "not_starts_with": lambda: ~F.startswith(col, lit),
        "ends_with": lambda: F.endswith(col, lit),
        "not_ends_with": lambda: ~F.endswith(col, lit),
        "equals": lambda: col == lit,
        "not_equals": lambda: col != lit,
        "greater_than": lambda: col > lit,
        "less_than": lambda: col < lit,
        "true": lambda: col == F.lit(True),
        "false": lambda: col == F.lit(False),
    }
    if op not in ops:
        raise ValueError(f"unknown report operator {op!r}")
    return F.coalesce(col.isNotNull() & ops[op](), F.lit(False))


def condition_tree(node, resolve) -> Column:
    """Fold a Group/Condition tree into one boolean Column.

    ``resolve(attribute, operator)`` returns the Column a leaf tests. An empty
    group filters nothing.
    """
    if isinstance(node, Condition):
        return report_leaf(resolve(node.attribute, node.operator), node.operator, node.value)
    parts = [condition_tree(c, resolve) for c in node.children]
    if not parts:
        return F.lit(True)
    combine = operator.and_ if node.logic.upper() == "AND" else operator.or_
    return functools.reduce(combine, parts)


# ---------------------------------------------------------------- shaping

def paginate(df: DataFrame, order: list[Column], page: int, page_size: int) -> DataFrame:
    """1-based page of ``page_size`` rows in a total order, with ``position`` and ``total``.

    The total is a scalar subquery over the filtered rows. The page itself
    needs only a top-(page * page_size) sort, which Spark runs as a bounded
    per-partition heap (TakeOrderedAndProject) rather than a full sort.
    """
    if page < 1 or not 1 <= page_size <= 100:
        raise ValueError("page is 1-based and page_size is 1 to 100")
    start = (page - 1) * page_size
    total = df.agg(F.count(F.lit(1))).scalar()
    top = df.orderBy(*order).limit(start + page_size)
    w = Window.orderBy(*order)
    return (top.withColumn("position", F.row_number().over(w))
            .where(F.col("position") > start)
            .withColumn("total", total))


def zero_filled(counts: DataFrame, row: str, column: str, value: str) -> DataFrame:
    """Long-format counts completed to every (row, column) pair with zeros.

    The column labels (event names, series) form a small set computed once as
    a scalar subquery; each row value is expanded over it and the counts are
    joined back on both keys, so no cross join is planned.
    """
    labels = counts.agg(F.array_sort(F.collect_set(column))).scalar()
    grid = counts.select(row).distinct().select(row, F.explode(labels).alias(column))
    return (grid.join(counts, [row, column], "left")
            .withColumn(value, F.coalesce(F.col(value), F.lit(0)).cast("bigint")))


# ---------------------------------------------------------------- activity

def rolling_active(events: DataFrame, windows: dict[str, int], first_day: dt.date, days: int) -> DataFrame:
    """Distinct active profiles per tenant for every day, over windows of days that end with it.

    ``windows`` maps a column's name to its number of days. An active day makes
    the profile count from then until its next active day or the end of the
    window, whichever comes first. So each active day adds one and takes one
    away, and running totals of these changes per tenant are the counts: no row
    is copied for each day of a window.
    """
    active = events.where("profile_id is not null").select(
        "project_id", "profile_id", F.floor(F.col("event_ms") / DAY_MS).cast("bigint").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("project_id", "profile_id").orderBy("day"))
    change = lambda day, of, by: F.struct(day.alias("day"), *[
        F.lit(by if of in (None, name) else 0).cast("bigint").alias(name) for name in windows])
    day = F.col("day")
    ends = [change(F.least(day + n, F.coalesce("next", day + n)), name, -1) for name, n in windows.items()]
    changes = active.withColumn("next", following).select("project_id", F.inline(F.array(change(day, None, 1), *ends)))
    start = (first_day - dt.date(1970, 1, 1)).days
    shown = active.select("project_id").distinct().select("project_id", F.explode(F.sequence(
        F.lit(start).cast("bigint"), F.lit(start + days - 1).cast("bigint"))).alias("day"), *[
        F.lit(0).cast("bigint").alias(name) for name in windows])
    daily = changes.unionByName(shown).groupBy("project_id", "day").agg(*[F.sum(name).alias(name) for name in windows])
    to_date = Window.partitionBy("project_id").orderBy("day")
    return (daily.select("project_id", "day", *[F.sum(name).over(to_date).alias(name) for name in windows])
            .where(day.between(start, start + days - 1))
            .withColumn("day", F.date_from_unix_date(day.cast("int"))))
