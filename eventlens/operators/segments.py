"""Segments: sets of profiles defined by profile rules and event rules.

A segment combines rules with AND or OR over a timeframe. Profile rules test
a stored property; event rules aggregate a profile's events in the timeframe
(COUNT, SUM, AVG, MIN, MAX or UNIQUE texts of a property, over events of one name
or any name, passing property constraints) and compare the result. All
segments are evaluated together: one grouped pass over the events computes
every event-rule aggregate as a conditional aggregate, then each candidate
profile is tested against every segment of its tenant.
"""

from __future__ import annotations

import datetime as dt
import functools
import json
import logging
import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions import json as J
from eventlens.functions import predicates as PR
from eventlens.model import DAY_MS, KEY, NOW_MS
from eventlens.operators.events import in_range, relative_bounds
from eventlens.operators.specs import collect_spec

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Segment:
    """Rules over a timeframe; without a project_id they apply to every tenant's profiles.

    ``last_ms`` is the length of a timeframe that ends now, whose start and end move with the clock.
    """
    segment_id: str
    project_id: str | None
    logic: str
    rules: tuple
    start: int | None
    end: int | None
    last_ms: int | None = None


def load_segments(defs: DataFrame, now_ms: int = NOW_MS) -> list[Segment]:
    out = []
    for r in collect_spec(defs.select("segment_id", "project_id", "logic", "rules", "tf_start", "tf_end",
                                      "tf_relative")):
        try:
            rules = tuple(json.loads(r.rules or "[]"))
        except ValueError:
            rules = None
        start, end, last_ms = r.tf_start, r.tf_end, None
        if r.tf_relative:
            start, end = relative_bounds(r.tf_relative, now_ms)
            last_ms = end - start
        out.append(Segment(r.segment_id, r.project_id, (r.logic or "AND").upper(), rules, start, end, last_ms))
    return sorted(out, key=lambda s: s.segment_id)


def _value_test(v: Column, op: str, value, now_ms: int | Column) -> Column:
    """Compare a JSON property with a rule value by the value's type."""
    if op.upper() == "IN_RECENT_DAYS":
        return PR.compare("GTE", J.as_number(v), now_ms - float(value) * DAY_MS)
    if isinstance(value, bool):
        return PR.compare(op, J.as_boolean(v), value)
    if isinstance(value, (int, float)):
        return PR.compare(op, J.as_number(v), float(value))
    if op.upper() in ("IS_TRUE", "IS_FALSE"):
        return PR.compare(op, J.as_boolean(v), None)
    return PR.compare(op, J.as_string(v), value)


_AGGS = {
    "COUNT": lambda cond, x: F.count_if(cond),
    "SUM": lambda cond, x: F.coalesce(F.sum(F.when(cond, x)), F.lit(0.0)),
    "AVG": lambda cond, x: F.avg(F.when(cond, x)),
    "MIN": lambda cond, x: F.min(F.when(cond, x)),
    "MAX": lambda cond, x: F.max(F.when(cond, x)),
    "UNIQUE": lambda cond, x: F.count_distinct(F.when(cond, x)),
}


def broken_rules(spark: SparkSession, segments: list[Segment]) -> dict[str, str]:
    """Error text by segment_id for segments with a rule that cannot be evaluated."""
    broken = {}
    for s in segments:
        try:
            if s.rules is None:
                raise ValueError("rules are not a JSON array")
            for rule in s.rules:
                if rule.get("type") == "event":
                    _AGGS[str(rule.get("aggregation", "COUNT")).upper()]
                    PR.compare(rule.get("comparisonOp", "EQ"), F.lit(0), rule.get("comparisonValue"))
                for test in [*(rule.get("constraints") or []), *([] if rule.get("type") == "event" else [rule])]:
                    op, value = test.get("operator", "EQ"), test.get("value")
                    _value_test(F.lit(None).cast("variant"), op, value, 0)
                    if op.upper() == "REGEX_MATCH":  # only the engine that will run a pattern can judge it
                        spark.range(1).select(F.lit("").rlike(str(value))).collect()
        except Exception as e:  # errors of rules that users wrote
            broken[s.segment_id] = f"{type(e).__name__}: {e}"
    return broken


def members(events: DataFrame, profiles: DataFrame, segments: list[Segment], now_ms: int = NOW_MS) -> DataFrame:
    """(segment_id, project_id, profile_id) for every qualifying candidate.

    Candidates of a segment are the keys of its tenant found in the profile
    snapshot or among identified events; a rule on a missing or null
    property fails. A segment with a rule that cannot be evaluated is logged
    and has no members.
    """
    broken = broken_rules(events.sparkSession, segments)
    for segment_id, error in broken.items():
        log.warning("segment %s cannot be evaluated: %s", segment_id, error)
    segments = [s for s in segments if s.segment_id not in broken]
    ours = lambda s: F.lit(True) if s.project_id is None else F.col("project_id") == s.project_id
    ev = events.where(F.col("profile_id").isNotNull()).withColumn("_pv", J.parse("props"))
    aggs, tests = [], {}
    for s in segments:
        for i, rule in enumerate(s.rules):
            if rule.get("type") != "event":
                continue
            name = rule.get("eventName", "*")
            cond = ours(s) & in_range(F.col("event_ms"), s.start, s.end)
            if name != "*":
                cond = cond & (F.col("event_name") == name)
            for c in rule.get("constraints") or []:
                cond = cond & _value_test(J.member(F.col("_pv"), c.get("property", "")), c.get("operator", "EQ"),
                                          c.get("value"), now_ms)
            agg = str(rule.get("aggregation", "COUNT")).upper()
            prop = rule.get("aggregationProperty")
            x = J.number(F.col("_pv"), prop) if prop and agg != "UNIQUE" else (
                J.string(F.col("_pv"), prop) if prop else F.lit(None))
            col = f"_agg_{s.segment_id}_{i}"
            aggs.append(_AGGS[agg](cond, x).alias(col))
            default = 0 if agg in ("COUNT", "SUM", "UNIQUE") else None
            tests[(s.segment_id, i)] = (col, default)
    keys = (profiles.select(*KEY).unionByName(ev.select(*KEY)).distinct())
    cand = keys
    if aggs:
        cand = cand.join(ev.groupBy(*KEY).agg(*aggs), list(KEY), "left")
    cand = cand.join(profiles.dropDuplicates(list(KEY)).select(*KEY, J.parse("props").alias("_pp")),
                     list(KEY), "left")
    hits = []
    for s in segments:
        parts = []
        for i, rule in enumerate(s.rules):
            if rule.get("type") == "event":
                col, default = tests[(s.segment_id, i)]
                val = F.col(col) if default is None else F.coalesce(F.col(col), F.lit(default))
                parts.append(PR.compare(rule.get("comparisonOp", "EQ"), val, rule.get("comparisonValue")))
            else:
                parts.append(_value_test(J.member(F.col("_pp"), rule.get("property", "")),
                                         rule.get("operator", "EQ"), rule.get("value"), now_ms))
        if not parts:
            continue
        combine = operator.or_ if s.logic == "OR" else operator.and_
        ok = ours(s) & functools.reduce(combine, parts)
        hits.append(F.when(ok, F.lit(s.segment_id)))
    if not hits:
        return events.sparkSession.createDataFrame([], "segment_id string, project_id string, profile_id string")
    return (cand.select(*KEY, F.explode(F.array_compact(F.array(*hits))).alias("segment_id"))
            .select("segment_id", *KEY))


#: Stands for a rule's number where a row tells from which day on a profile is a candidate.
_SEEN = -1


def _contributions(segments: list[Segment], first_ms: int, days: int) -> Column:
    """For each event rule that an event passes: the rule's number and value, and the days that the event counts for.

    Day ``d`` ends at ``first_ms`` + (d + 1) days. An event counts from the end of the day on which it arrived. A
    timeframe that ends with the day also starts with it, so there the event drops out again.
    """
    at = lambda ms, rounded: (rounded((ms - F.lit(first_ms)) / F.lit(DAY_MS)) - 1).cast("int")
    none = F.lit(None)
    found = []
    for number, (s, rule) in enumerate((s, r) for s in segments for r in s.rules if r.get("type") == "event"):
        cond = F.lit(True) if s.project_id is None else F.col("project_id") == s.project_id
        if rule.get("eventName", "*") != "*":
            cond &= F.col("event_name") == rule["eventName"]
        since, until = F.col("sts"), []
        if s.last_ms is None:
            cond &= in_range(F.col("event_ms"), s.start, s.end)
        else:
            since = F.greatest(since, "event_ms")
            until.append(F.col("event_ms") + F.lit(s.last_ms))
        for c in rule.get("constraints") or []:
            value = J.member(F.col("_pv"), c.get("property", ""))
            if c.get("operator", "EQ").upper() == "IN_RECENT_DAYS":  # holds until the property's time is too long ago
                until.append(J.as_number(value) + F.lit(float(c["value"]) * DAY_MS))
                cond &= J.as_number(value).isNotNull()
            else:
                cond &= _value_test(value, c.get("operator", "EQ"), c.get("value"), 0)
        last = F.lit(days - 1)
        for ms in until:
            last = F.least(last, at(ms, F.floor))
        prop, unique = rule.get("aggregationProperty"), str(rule.get("aggregation", "COUNT")).upper() == "UNIQUE"
        found.append(F.when(cond, F.struct(
            F.lit(number).alias("rule"), F.greatest(at(since, F.ceil), F.lit(0)).alias("a"), last.alias("b"),
            (J.number(F.col("_pv"), prop) if prop and not unique else none).cast("double").alias("x"),
            (J.string(F.col("_pv"), prop) if prop and unique else none).cast("string").alias("u"))))
    # The event's own day, so that the least of them tells when its profile was first seen.
    found.append(F.struct(
        F.lit(_SEEN).alias("rule"), F.lit(0).alias("a"), F.lit(days - 1).alias("b"),
        F.greatest(at(F.col("sts"), F.ceil), F.lit(0)).cast("double").alias("x"), none.cast("string").alias("u")))
    return F.filter(F.array_compact(F.array(*found)), lambda c: c["a"] <= c["b"])


def membership_history(events: DataFrame, profiles: DataFrame, segments: list[Segment], first_day: dt.date,
                       days: int) -> DataFrame:
    """(segment_id, day, project_id, profile_id): the segments' members at the end of each of ``days`` days.

    One pass over the events serves all days. Events are first added up per
    profile, rule and range of days that they count for. Those few sums are
    brought together by profile and only then copied to the days, so no row per
    day is ever shuffled. Profiles and rules are those of today; a profile that
    isn't stored is a candidate from its first event on.
    """
    spark = events.sparkSession
    first_ms = int(dt.datetime.combine(first_day, dt.time(), dt.timezone.utc).timestamp() * 1000)
    broken = broken_rules(spark, segments)
    for segment_id, error in broken.items():
        log.warning("segment %s cannot be evaluated: %s", segment_id, error)
    segments = [s for s in segments if s.segment_id not in broken and s.rules]
    now = F.lit(first_ms) + (F.col("d") + 1) * F.lit(DAY_MS)
    of_rule = lambda number, name: F.when(F.col("rule") == number, F.col(name))
    sums, stored, hits, number = [F.max(F.col("rule") == _SEEN).alias("_known")], [], [], 0
    for s in segments:
        tests = []
        for rule in s.rules:
            if rule.get("type") == "event":
                kind, name = str(rule.get("aggregation", "COUNT")).upper(), f"_e{number}"
                sums.append({
                    "COUNT": lambda n: F.sum(of_rule(n, "n")).cast("double"), "SUM": lambda n: F.sum(of_rule(n, "sum")),
                    "MIN": lambda n: F.min(of_rule(n, "min")), "MAX": lambda n: F.max(of_rule(n, "max")),
                    "AVG": lambda n: F.try_divide(F.sum(of_rule(n, "sum")), F.sum(of_rule(n, "nx"))),
                    "UNIQUE": lambda n: F.size(F.array_distinct(F.flatten(F.collect_list(of_rule(n, "texts"))))).cast("double"),
                }[kind](number).alias(name))
                number += 1
                value = F.coalesce(name, F.lit(0.0)) if kind in ("COUNT", "SUM", "UNIQUE") else F.col(name)
                tests.append(PR.compare(rule.get("comparisonOp", "EQ"), value, rule.get("comparisonValue")))
                continue
            name, op, wanted = f"_p{len(stored)}", rule.get("operator", "EQ"), rule.get("value")
            value = J.member(F.col("_pp"), rule.get("property", ""))
            if op.upper() == "IN_RECENT_DAYS":  # the one test that depends on the day
                stored.append(J.as_number(value).alias(name))
                tests.append(PR.compare("GTE", F.col(name), now - float(wanted) * DAY_MS))
            else:
                stored.append(_value_test(value, op, wanted, 0).alias(name))
                tests.append(F.coalesce(name, F.lit(False)))
            sums.append(F.max(name).alias(name))
        ours = F.lit(True) if s.project_id is None else F.col("project_id") == s.project_id
        hits.append(F.when(ours & functools.reduce(operator.or_ if s.logic == "OR" else operator.and_, tests), F.lit(s.segment_id)))

    texts = any(str(r.get("aggregation")).upper() == "UNIQUE" for s in segments for r in s.rules)
    known = events.where(F.col("profile_id").isNotNull()).withColumn("_pv", J.parse("props"))
    parts = (known.select(*KEY, F.explode(_contributions(segments, first_ms, days)).alias("c")).select(*KEY, "c.*")
             .groupBy(*KEY, "rule", "a", "b").agg(
                 F.count("*").alias("n"), F.count("x").alias("nx"), F.sum("x").alias("sum"), F.min("x").alias("min"),
                 F.max("x").alias("max"), *([F.collect_set("u").alias("texts")] if texts else [])))
    parts = parts.withColumn("a", F.when(F.col("rule") == _SEEN, F.col("min").cast("int")).otherwise(F.col("a")))
    own = profiles.dropDuplicates(list(KEY)).withColumn("_pp", J.parse("props")).select(
        *KEY, F.lit(_SEEN).alias("rule"), F.lit(0).alias("a"), F.lit(days - 1).alias("b"), *stored)
    # With a number given, Spark doesn't merge these partitions, whose rows are about to multiply.
    together = parts.where("a <= b").unionByName(own, allowMissingColumns=True).repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), *KEY)
    grid = together.withColumn("d", F.explode(F.sequence("a", "b"))).groupBy(*KEY, "d").agg(*sums).where("_known")
    found = grid.select(*KEY, "d", F.explode(F.array_compact(F.array(*hits, F.lit(None).cast("string")))).alias("segment_id"))
    return found.select("segment_id", F.date_add(F.lit(first_day), F.col("d")).alias("day"), *KEY)


def segment_sizes(history: DataFrame, segments: list[Segment], first_day: dt.date, days: int) -> DataFrame:
    """(segment_id, day, members) for every segment and day of ``membership_history``, zeros included."""
    spark = history.sparkSession
    every = spark.createDataFrame([(s.segment_id,) for s in segments], "segment_id string").select(
        "segment_id", F.explode(F.sequence(F.lit(first_day), F.lit(first_day + dt.timedelta(days - 1)))).alias("day"))
    counts = history.groupBy("segment_id", "day").agg(F.count("*").alias("members"))
    return every.join(counts, ["segment_id", "day"], "left").fillna(0, ["members"])
