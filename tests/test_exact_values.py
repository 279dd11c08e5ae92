"""Values keep their written form, and scans and merges do no more than they must."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T
from eventlens.functions import json as J
from eventlens.operators.triggers import Rule, _escaped, condition_filter, condition_names
from eventlens.plans import reports
from tests.conftest import data_dir

EVENT = "event_id string, project_id string, event_name string, cts bigint, sts bigint, profile_id string, props string, ctx string"
DAY = 86_400_000


def test_a_condition_may_read_many_names(spark):
    names = [f"n{i}" for i in range(65)]
    found = condition_names(spark, " + ".join(f"sum({n})" for n in names) + " > 1", T.StructType([T.StructField("sts", T.LongType())]))
    assert sorted(found) == sorted(names)


def test_conditions_read_text_and_numbers(spark):
    """Made-up purchases of one profile; each rule's condition is checked at the third."""
    bags = ['{"coupon": "NEW", "amount": 5}', '{"coupon": 7, "amount": "60"}', '{"coupon": "OLD", "amount": 20.5}']
    history = spark.createDataFrame([(f"e{i}", "p", "a", "purchase", i, None, bag) for i, bag in enumerate(bags)],
                                    "event_id string, project_id string, profile_id string, event_name string, sts long, cts long, props string")
    conditions = {
        "count_if(coupon = 'NEW') = 1": True,
        "count_if(coupon = 'GONE') > 0": False,
        "sum(amount) = 25.5": True,
        "count_if(coupon like 'O%' and amount > 20) = 1": True,
        "sum(coupon) = 7": True,
        "max(amount) > 20": True,
        "nonsense(": False,
    }
    rules = [Rule(f"r{i}", "p", "every_time", None, c, ()) for i, c in enumerate(conditions)]
    pairs = history.where("event_id = 'e2'").crossJoin(spark.createDataFrame([(r.rule_id,) for r in rules], "rule_id string"))
    passed = {r.rule_id for r in condition_filter(pairs, history, rules).collect()}
    assert passed == {r.rule_id for r in rules if conditions[r.condition]}


def test_counts_do_not_read_the_json_columns(spark):
    plan = reports.report_event_counts(spark, data_dir())._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scans and not any("props" in line or "ctx" in line for line in scans)


def test_numbers_and_texts_keep_their_written_form(spark):
    df = spark.createDataFrame([('{"a": 12.50, "o": {"a": 3.10}, "b":1e5, "s": "x\u0085\\"a\\": 7.0,", "i": 7}',)], "props string")
    bag = J.parse("props")
    texts = [J.written_plain_text(F.col("props"), keys, F.try_variant_get(bag, "$." + ".".join(keys), "variant")).alias(str(i))
             for i, keys in enumerate([["a"], ["o", "a"], ["b"], ["i"], ["s"]])]
    assert list(df.select(*texts).first()) == ["12.50", "3.10", "1e5", "7", 'x\u0085"a": 7.0,']
    assert df.select(_escaped(J.string(bag, "s")).alias("v")).first().v == 'x\u0085\\"a\\": 7.0,'
