"""Trigger rules over events: match, constraint trees, history conditions,
frequency, action fan-out, payload rendering and profile actions.

Rules are a small spec table per tenant. Matching is an equality join of
events to the (size-checked) rules on project_id with the timeframe and
event-name tests as a residual; constraint trees and payload templates are
compiled once on the driver into Column expressions selected by rule_id,
so the whole evaluation is a handful of projections and one join per step.
"""

from __future__ import annotations

import functools
import json
import operator
import re
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions import json as J
from eventlens.functions import predicates as PR
from eventlens.functions.sql import lenient_sql, quiet_analyzer
from eventlens.model import HISTORY_MAX_EVENTS, KEY
from eventlens.operators import sequence as S
from eventlens.operators.specs import collect_spec

ENVELOPE = ("event_id", "project_id", "event_name", "cts", "sts", "profile_id")
#: Parts that each profile's events are joined in. Joined by profile alone, a busy profile's
#: events would all meet in one task, and stay there for any ordering by profile and time that follows.
SPREAD = 8


@dataclass(frozen=True)
class Rule:
    rule_id: str
    project_id: str
    frequency: str
    constraints: object  # parsed tree, None, or the sentinel "invalid"
    condition: str | None
    templates: tuple  # payload template per action position


def load_rules(rules: DataFrame) -> list[Rule]:
    out = []
    for r in collect_spec(rules.select("rule_id", "project_id", "status", "frequency", "constraints", "condition",
                                       "actions")):
        try:
            tree = json.loads(r.constraints) if r.constraints else None
        except ValueError:
            tree = "invalid"
        templates = tuple((a.payload_template if a is not None else None) for a in (r.actions or []))
        out.append(Rule(r.rule_id, r.project_id, r.frequency or "every_time", tree, r.condition, templates))
    return sorted(out, key=lambda x: x.rule_id)


def match_rules(events: DataFrame, rules: DataFrame) -> DataFrame:
    """(event columns..., rule_id) for every active rule of the event's tenant whose
    timeframe and event names fit.

    Timeframes: null (always), absolute [start, end] with open null bounds,
    or relative [sts - duration, sts] against the event time.
    """
    active = rules.where(F.col("status") == "active").select(
        F.col("project_id").alias("_rp"), "rule_id", "timeframe", "selected_event_names")
    tf = F.col("timeframe")
    ms = F.col("event_ms")
    absolute = tf["absolute"] == F.lit(True)
    fits_tf = (tf.isNull()
               | (absolute & (tf["start"].isNull() | (ms >= tf["start"])) & (tf["end"].isNull() | (ms <= tf["end"])))
               | (~absolute & (ms >= F.col("sts") - tf["relative_duration_ms"]) & (ms <= F.col("sts"))))
    names = F.col("selected_event_names")
    fits_name = (F.size(names) == 0) | F.array_contains(names, F.col("event_name"))
    joined = events.join(active, (events["project_id"] == active["_rp"]) & fits_tf & fits_name, "inner")
    return joined.drop("_rp", "timeframe", "selected_event_names")


def _path_value(path: str):
    """(text, number, boolean) Columns for a rule path over event and profile columns."""
    parts = path.split(".")
    if len(parts) == 2 and parts[0] == "event" and parts[1] in ENVELOPE:
        c = F.col(parts[1])
        text = c.cast("string")
        return text, F.coalesce(text.try_cast("double"), F.when(c.isNotNull(), F.lit(float("nan")))), \
            F.lit(None).cast("boolean")
    bags = {("event", "props"): ("_ep", "props"), ("event", "ctx"): ("_ec", "ctx"),
            ("profile", "props"): ("_pp", "_pp_text")}
    if len(parts) >= 3 and tuple(parts[:2]) in bags:
        parsed, raw = bags[tuple(parts[:2])]
        bag = F.col(parsed)
        var = F.try_variant_get(bag, "$" + "".join(J.key_path(k)[1:] for k in parts[2:]), "variant")
        text = J.written_plain_text(F.col(raw), parts[2:], var)
        k = J.kind(var)
        number = F.when(text.isNull(), F.lit(None).cast("double")).when(
            k == "number", var.cast("double")).otherwise(
            F.coalesce(F.when(k == "string", var.cast("string")).try_cast("double"), F.lit(float("nan"))))
        return text, number, J.as_boolean(var)
    null = F.lit(None)
    return null.cast("string"), null.cast("double"), null.cast("boolean")


def _leaf(path: str, op: str, value) -> Column:
    text, number, boolean = _path_value(path)
    try:
        return PR.rule_leaf(text, number, boolean, op, value)
    except ValueError:
        return F.lit(False)


def uses_profile(rules: list[Rule]) -> bool:
    return any("profile." in json.dumps(r.constraints) for r in rules if r.constraints not in (None, "invalid"))


def part_of_event() -> Column:
    return F.pmod(F.xxhash64("event_id"), F.lit(SPREAD)).cast("int")


def in_every_part(profiles: DataFrame) -> DataFrame:
    """The profiles once for each part of their events, numbered in ``_part``."""
    return profiles.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))


def with_bags(pairs: DataFrame, profiles: DataFrame | None) -> DataFrame:
    """Parse the event bags and attach the profile props: the pairs' own ``profile_props``, or the stored ones."""
    out = pairs.withColumn("_ep", J.parse("props")).withColumn("_ec", J.parse("ctx"))
    if "profile_props" in pairs.columns:
        out = out.withColumn("_pp", J.parse("profile_props")).withColumn("_pp_text", F.col("profile_props"))
    elif profiles is not None:
        prof = profiles.dropDuplicates(list(KEY)).select(*KEY, J.parse("props").alias("_pp"),
                                                          F.col("props").alias("_pp_text"))
        out = out.withColumn("_part", part_of_event()).join(in_every_part(prof), [*KEY, "_part"], "left").drop("_part")
    else:
        out = out.withColumn("_pp", F.lit(None).cast("variant")).withColumn("_pp_text", F.lit(None).cast("string"))
    return out


def constraint_filter(pairs: DataFrame, rules: list[Rule], profiles: DataFrame | None) -> DataFrame:
    """Keep (event, rule) pairs whose rule's constraint tree holds.

    Tenants often share the same tree, so one predicate is compiled per
    distinct tree and selected by rule id; it is evaluated in a projection
    (where common sub-expressions are shared) and then filtered on.
    """
    groups: dict[str, list[str]] = {}
    trees: dict[str, object] = {}
    for r in rules:
        if r.constraints is None:
            continue
        key = "invalid" if r.constraints == "invalid" else json.dumps(r.constraints, sort_keys=True)
        groups.setdefault(key, []).append(r.rule_id)
        trees[key] = r.constraints
    if not groups:
        return pairs
    cases = None
    for key, ids in groups.items():
        pred = F.lit(False) if key == "invalid" else PR.constraint_tree(trees[key], _leaf)
        cond = F.col("rule_id").isin(*ids)
        cases = F.when(cond, pred) if cases is None else cases.when(cond, pred)
    b = with_bags(pairs, profiles if uses_profile(rules) else None)
    # As a plain column, the predicate would move below the parsed bags, which each leaf would then parse again.
    return (b.select("*", F.explode_outer(F.array(cases.otherwise(F.lit(True)))).alias("_ok")).where(F.col("_ok"))
            .drop("_ok", "_ep", "_ec", "_pp", "_pp_text"))


def condition_names(spark: SparkSession, condition: str, fixed: T.StructType) -> dict[str, str] | None:
    """Property names a condition reads, each with ``number``, ``string`` or, if it is only
    counted, ``any``; None when the condition does not analyze.

    Spark's analyzer reports unresolved columns one at a time. A name is text if
    the condition then needs fewer casts than with a number, as in ``coupon = 'NEW'``.
    """
    with quiet_analyzer():
        return _discover(spark, condition, fixed)


_NAME_TYPES = {"number": T.DoubleType(), "string": T.StringType(), "any": T.StringType(), "uncountable": T.VariantType()}
#: How a name of each kind is read. What is only counted may be a number or a text.
NAME_READERS = {"number": J.number, "string": J.string, "any": J.typed_text}


def _casts(spark: SparkSession, condition: str, fixed: T.StructType, names: dict[str, str]) -> int:
    """The number of casts in the analyzed condition."""
    schema = T.StructType(fixed.fields + [T.StructField(n, _NAME_TYPES[t]) for n, t in names.items()])
    with lenient_sql(spark):
        out = spark.createDataFrame([], schema).agg(F.expr(condition).alias("v"))
        return out._jdf.queryExecution().analyzed().toString().count("cast(")


def _discover(spark: SparkSession, condition: str, fixed: T.StructType) -> dict[str, str] | None:
    names: dict[str, str] = {}
    while True:
        try:
            least = _casts(spark, condition, fixed, names)
            break
        except AnalysisException as e:
            params = e.getMessageParameters() or {}
            name = params.get("objectName")
            if not name or name.strip("`") in names or not (e.getCondition() or "").startswith("UNRESOLVED_COLUMN"):
                return None
            names[name.strip("`")] = "number"
    for name in list(names):
        for kind in ("string", "any"):
            try:
                # A variant can be counted, but it has no order and fits no operator.
                casts = _casts(spark, condition, fixed, names | {name: "uncountable" if kind == "any" else kind})
            except AnalysisException:
                continue
            if casts < least or (casts == least and kind == "any"):
                names[name], least = kind, casts
    return names


def events_of(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """The events of the profiles that occur in ``profiles``."""
    asked = in_every_part(profiles.select(*KEY).distinct())
    return (events.where(F.col("profile_id").isNotNull()).withColumn("_part", part_of_event())
            .join(asked, [*KEY, "_part"], "left_semi").drop("_part"))


def condition_filter(pairs: DataFrame, history_events: DataFrame, rules: list[Rule],
                     n: int = HISTORY_MAX_EVENTS) -> DataFrame:
    """Keep pairs whose rule has no condition, or whose condition is true over the
    profile's history: its last ``n`` events up to and including this one.

    The history window of each candidate is gathered by an equi-join on
    (key, position bucket) with buckets of ``n`` positions, so each candidate
    meets at most 2n history rows whatever the profile's size; the
    condition (an SQL aggregate) is then evaluated per candidate in one
    grouped pass, one column per distinct condition. Conditions that read one
    property as a number and as text take a pass each.
    """
    spark = pairs.sparkSession
    with_cond = [r for r in rules if r.condition]
    if not with_cond:
        return pairs
    fixed = T.StructType([T.StructField("event_name", T.StringType()), T.StructField("sts", T.LongType()),
                          T.StructField("cts", T.LongType())])
    conds: dict[str, tuple[int, dict[str, str] | None]] = {}
    for r in with_cond:
        if r.condition not in conds:
            conds[r.condition] = (len(conds), condition_names(spark, r.condition, fixed))
    reads = sorted({x for _, ns in conds.values() if ns for x in ns.items()})
    held = {x: f"_{i}" for i, x in enumerate(reads)}

    rule_ids = [r.rule_id for r in with_cond]
    # The pairs feed three branches below; write them once to the shared
    # checkpoint folder instead of recomputing match and constraints.
    from eventlens.session import checkpoint_root
    checkpoint_root(spark)
    pairs = pairs.checkpoint(eager=True)
    cand = pairs.where(F.col("rule_id").isin(*rule_ids) & F.col("profile_id").isNotNull()).select(
        *KEY, "event_id", "rule_id")
    # Only profiles with a candidate need a history, and only the values the
    # conditions read travel through the window join.
    hist = events_of(history_events, cand).withColumn("_pv", J.parse("props"))
    hist = hist.select(*KEY, "event_id", "event_name", "sts", "cts",
                       *[NAME_READERS[kind](F.col("_pv"), name).alias(held[name, kind])
                         for name, kind in reads])
    ranked = S.ranked(hist, list(KEY), [F.col("sts").asc(), F.col("event_id").asc()], S.time_chunk("sts"),
                      rank_col="_seq")
    cand = cand.join(ranked.select(*KEY, "event_id", F.col("_seq").alias("_cseq")), [*KEY, "event_id"], "inner")
    cand = cand.withColumn("_b", F.floor(F.col("_cseq") / n))
    bucket = F.floor(F.col("_seq") / n)
    window_rows = ranked.select(*KEY, "_seq", "event_name", "sts", "cts", *held.values(),
                                F.explode(F.array(bucket, bucket + 1)).alias("_b"))
    joined = cand.join(window_rows, [*KEY, "_b"], "inner").where(
        (F.col("_seq") <= F.col("_cseq")) & (F.col("_seq") > F.col("_cseq") - n))
    passes: list[tuple[dict[str, str], list[str]]] = []
    for cond, (_, ns) in conds.items():
        ns = ns or {}
        fits = next((p for p in passes if all(p[0].get(n, t) == t for n, t in ns.items())), None)
        if fits is None:
            passes.append(fits := ({}, []))
        fits[0].update(ns)
        fits[1].append(cond)
    passed = functools.reduce(DataFrame.unionByName, [
        _passing(joined, types, held, {c: conds[c] for c in chosen}, [r for r in with_cond if r.condition in chosen])
        for types, chosen in passes])
    plain = pairs.where(~F.col("rule_id").isin(*rule_ids))
    return plain.unionByName(pairs.join(passed, [*KEY, "event_id", "rule_id"], "left_semi"))


def _passing(joined: DataFrame, types: dict[str, str], held: dict[tuple[str, str], str],
             conds: dict[str, tuple[int, dict[str, str] | None]], rules: list[Rule]) -> DataFrame:
    """The candidates whose rule's condition is true over their window rows."""
    rows = joined.where(F.col("rule_id").isin(*[r.rule_id for r in rules])).select(
        *KEY, "event_id", "rule_id", "event_name", "sts", "cts", *[F.col(held[x]).alias(x[0]) for x in types.items()])
    with lenient_sql(joined.sparkSession):
        evaluated = rows.groupBy(*KEY, "event_id", "rule_id").agg(*[
            (F.expr(cond) if ns is not None else F.lit(None)).cast("boolean").alias(f"_c{idx}")
            for cond, (idx, ns) in conds.items()])
    pick = None
    for r in rules:
        c = F.col(f"_c{conds[r.condition][0]}")
        pick = F.when(F.col("rule_id") == r.rule_id, c) if pick is None else pick.when(F.col("rule_id") == r.rule_id, c)
    return evaluated.where(F.coalesce(pick, F.lit(False))).select(*KEY, "event_id", "rule_id")


def true_of_no_events(spark: SparkSession, rules: list[Rule]) -> list[str]:
    """The rules whose condition holds for an empty history, as an event without a profile has."""
    fixed = T.StructType([T.StructField("event_name", T.StringType()), T.StructField("sts", T.LongType()),
                          T.StructField("cts", T.LongType())])
    holds: dict[str, bool] = {}
    for condition in {r.condition for r in rules if r.condition}:
        names = condition_names(spark, condition, fixed)
        if names is None:
            continue
        schema = T.StructType(fixed.fields + [T.StructField(n, _NAME_TYPES[t]) for n, t in names.items()])
        with lenient_sql(spark):
            row = spark.createDataFrame([], schema).agg(F.expr(condition).cast("boolean").alias("v")).first()
        holds[condition] = bool(row.v)
    return [r.rule_id for r in rules if holds.get(r.condition)]


def apply_frequency(passing: DataFrame, rules: list[Rule], fired: DataFrame | None = None) -> DataFrame:
    """Every-time rules fire on every pair; once-per-profile rules only on the
    earliest pair by (sts, event_id) per (rule, profile), skipping keys in
    ``fired`` (earlier runs). Anonymous events never fire once-per-profile rules."""
    once = [r.rule_id for r in rules if r.frequency == "once_per_profile"]
    every = passing.where(~F.col("rule_id").isin(*once)) if once else passing
    if not once:
        return every
    cand = passing.where(F.col("rule_id").isin(*once) & F.col("profile_id").isNotNull())
    if fired is not None:
        cand = cand.join(fired.select("rule_id", *KEY), ["rule_id", *KEY], "left_anti")
    first = cand.groupBy("rule_id", *KEY).agg(F.min_by("event_id", F.struct("sts", "event_id")).alias("event_id"))
    return every.unionByName(cand.join(first, ["rule_id", *KEY, "event_id"], "left_semi"))


def expand_actions(firings: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per enabled action of each firing, with its 0-based position and type."""
    acts = rules.select("rule_id", F.posexplode("actions").alias("action_index", "a")).where(
        F.col("a.enabled") == F.lit(True)).select(
        "rule_id", F.col("action_index").cast("int"), F.col("a.type").alias("action_type"))
    return firings.join(acts, "rule_id", "inner")


_PLACEHOLDER = re.compile(r"\{\{\s*(.*?)\s*\}\}")
_ENVELOPE_PATHS = ("rule_id", "event_id", "project_id", "profile_id", "event_name")


def _escaped(text: Column) -> Column:
    inner = F.regexp_extract(F.to_json(F.array(text)), r'(?s)\A\["(.*)"\]\z', 1)
    return F.coalesce(F.when(text.isNotNull(), inner), F.lit(""))


def _placeholder_value(path: str) -> Column:
    if path in _ENVELOPE_PATHS:
        return _escaped(F.col(path).cast("string"))
    parts = path.split(".")
    if len(parts) == 3 and parts[0] == "event" and parts[1] in ("props", "ctx"):
        v = J.member(F.col("_ep" if parts[1] == "props" else "_ec"), parts[2])
        return _escaped(J.written_plain_text(F.col(parts[1]), [parts[2]], v))
    return F.lit("")


def render_template(template: str | None) -> Column:
    """A payload template as a Column: literal text with placeholders filled."""
    if not template:
        return F.lit("{}")
    pieces, pos = [], 0
    for m in _PLACEHOLDER.finditer(template):
        if m.start() > pos:
            pieces.append(F.lit(template[pos:m.start()]))
        pieces.append(_placeholder_value(m.group(1)))
        pos = m.end()
    if pos < len(template):
        pieces.append(F.lit(template[pos:]))
    return F.concat(*pieces) if pieces else F.lit("")


def render_payloads(outputs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``rendered_payload`` to trigger outputs (needs event props and ctx columns).

    One Column is compiled per distinct template and selected by
    (rule_id, action_index).
    """
    by_template: dict[str | None, list[tuple[str, int]]] = {}
    for r in rules:
        for i, t in enumerate(r.templates):
            by_template.setdefault(t or None, []).append((r.rule_id, i))
    cases = None
    for t, slots in by_template.items():
        cond = functools.reduce(operator.or_, [(F.col("rule_id") == rid) & (F.col("action_index") == i)
                                               for rid, i in slots])
        expr = render_template(t)
        cases = F.when(cond, expr) if cases is None else cases.when(cond, expr)
    b = outputs.withColumn("_ep", J.parse("props")).withColumn("_ec", J.parse("ctx"))
    return b.withColumn("rendered_payload", cases if cases is not None else F.lit("{}")).drop("_ep", "_ec")


def trigger_log_id(df: DataFrame) -> Column:
    """Deterministic id of one trigger output, stable across re-runs."""
    return F.sha2(F.concat_ws("\u0001", "project_id", "rule_id", "event_id", F.col("action_index").cast("string")), 256)
