"""Reports and trends built from a request instead of fixed names.

A request names a timeframe, the events, a condition tree, one measure and
the attributes to group by. An attribute is a column of the event if there is
one of that name, else a key of ``props``, else a key of ``ctx``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions import json as J
from eventlens.model import NOW_MS
from eventlens.operators import reports as R
from eventlens.operators.events import EVENT_COLUMNS, absolute_bounds, in_range, relative_bounds

TEXT_COLUMNS = ("event_id", "project_id", "event_name", "profile_id")
TIME_COLUMNS = ("cts", "sts", "event_ms")
NUMERIC_OPERATORS = ("equals", "not_equals", "greater_than", "less_than")
BOOLEAN_OPERATORS = ("true", "false")
#: Measures whose result is one whole event of the group.
EVENT_MEASURES = {"first_event": F.min_by, "last_event": F.max_by}


@dataclass(frozen=True)
class ReportRequest:
    """``timeframe`` is a relative name or a (start, end) pair in epoch milliseconds, both inclusive.

    ``events`` None stands for all events. The measure ``tops`` counts the
    events of every value of ``attribute``.
    """
    measure: str
    attribute: str | None = None
    timeframe: str | tuple[int | None, int | None] = "last_30_days"
    events: tuple[str, ...] | None = None
    where: R.Group | R.Condition = R.Group("AND")
    group_by: tuple[str, ...] = ()

    def bounds(self, now_ms: int) -> tuple[int, int]:
        return relative_bounds(self.timeframe, now_ms) if isinstance(self.timeframe, str) else absolute_bounds(
            *self.timeframe)

    def check(self) -> None:
        if self.events is not None and not self.events:
            raise ValueError("a report needs at least one event name, or None for all events")
        if self.measure == "tops":
            if self.attribute is None:
                raise ValueError("measure 'tops' needs an attribute")
        elif self.measure not in EVENT_MEASURES:
            R.measure(self.measure, None if self.attribute is None else F.lit(None))


def _property(name: str) -> Column:
    return F.coalesce(J.member(J.parse("props"), name), J.member(J.parse("ctx"), name))


def text_attribute(name: str) -> Column:
    """An attribute as text; NULL unless it is a JSON string or a column."""
    return F.col(name).cast("string") if name in TEXT_COLUMNS + TIME_COLUMNS else J.as_string(_property(name))


def number_attribute(name: str) -> Column:
    """An attribute as DOUBLE; NULL unless it is a JSON number or a time column."""
    if name in TEXT_COLUMNS:
        return F.lit(None).cast("double")
    return F.col(name).cast("double") if name in TIME_COLUMNS else J.as_number(_property(name))


def _tested(name: str, op: str) -> Column:
    if op in NUMERIC_OPERATORS:
        return number_attribute(name)
    if op in BOOLEAN_OPERATORS:
        return F.lit(None).cast("boolean") if name in TEXT_COLUMNS + TIME_COLUMNS else J.as_boolean(_property(name))
    return text_attribute(name)


def report(events: DataFrame, request: ReportRequest, now_ms: int = NOW_MS) -> DataFrame:
    """project_id, group_1, group_2, ... and value: one row per group with events that pass.

    Group values are strings; other values form a group of their own, NULL.
    Raises ValueError for a missing bound, a start after the end, an empty
    list of events, or a measure without the attribute it needs.

    ``first_event`` and ``last_event`` return the columns of the group's least or
    greatest event by (event_ms, event_id) instead of a value.
    """
    request.check()
    wanted = in_range(F.col("event_ms"), *request.bounds(now_ms))
    if request.events is not None:
        wanted &= F.col("event_name").isin(*request.events)
    groups, measured = list(request.group_by), F.lit(None)
    if request.measure == "tops":
        groups.append(request.attribute)
    elif request.measure == "count_unique":
        measured = text_attribute(request.attribute) if request.attribute in TEXT_COLUMNS + TIME_COLUMNS else (
            J.as_plain_text(_property(request.attribute)))
    elif request.measure != "count" and request.measure not in EVENT_MEASURES:
        measured = number_attribute(request.attribute)
    rows = events.where(wanted & R.condition_tree(request.where, _tested))
    names = [f"group_{i}" for i in range(1, len(groups) + 1)]
    if request.measure in EVENT_MEASURES:
        event = EVENT_MEASURES[request.measure](F.struct(*EVENT_COLUMNS), F.struct("event_ms", "event_id"))
        # The tenant is a group by a name of its own, as the event has a project_id too.
        found = rows.groupBy(F.col("project_id").alias("_tenant"), *[text_attribute(g).alias(n) for g, n in zip(groups, names)]).agg(
            event.alias("_event"))
        return found.select(F.col("_tenant").alias("project_id"), *names,
                            *[f"_event.{c}" for c in EVENT_COLUMNS if c != "project_id"])
    value = R.measure("count" if request.measure == "tops" else request.measure, F.col("_x"))
    return (rows.select("project_id", *[text_attribute(g).alias(n) for g, n in zip(groups, names)], measured.alias("_x"))
            .groupBy("project_id", *names).agg(value.cast("double").alias("value")))


def trend(events: DataFrame, units: tuple[str, ...], attribute: str, label: str) -> DataFrame:
    """People, actions and the mean of a numeric attribute per interval, split by ``label``.

    All units are counted in one pass over the events. ``bucket`` is the start
    of the UTC interval in epoch milliseconds.
    """
    starts = F.explode(F.array(*[F.struct(F.lit(u).alias("interval"), R.interval_start(F.col("event_ms"), u).alias(
        "bucket")) for u in units])).alias("i")
    rows = events.select("project_id", "profile_id", text_attribute(label).alias("label"),
                         number_attribute(attribute).alias("_x"), "event_ms")
    return (rows.select("project_id", "profile_id", "label", "_x", starts)
            .groupBy("i.interval", "project_id", "i.bucket", "label")
            .agg(F.count_distinct("profile_id").alias("people"), F.count(F.lit(1)).alias("actions"),
                 F.avg("_x").alias("average")))
