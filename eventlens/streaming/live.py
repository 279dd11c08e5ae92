"""The live system as one stream: raw requests in; events, profile updates, rejects and firings out.

Requests are decoded and validated as in the ingest job. Two keyed states
follow. One remembers event ids, so a client's retry fires nothing. The other
holds each profile's properties and its last events; it gives every event the
profile as it stood then, and hands on the events that rule conditions may look
back at. No micro-batch reads stored events again.

Rules are read anew for every micro-batch. Its outputs go to folders of its
own, which a repeated batch overwrites, so a restart neither loses nor repeats
any of them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions import json as J
from eventlens.model import KEY
from eventlens.operators import triggers as TR
from eventlens.operators.profiles import BAG
from eventlens.session import checkpoint_root
from eventlens.sources import ingest, sinks
from eventlens.streaming import state
from eventlens.streaming.pipeline import current_rules, earlier_batches, folder
from eventlens.streaming.sources import use_rocksdb_state
from eventlens.streaming.state import ProfileProcessor, RetryProcessor

# Python workers need no installed copy of this library for the state processors.
cloudpickle.register_pickle_by_value(state)

#: Keys that the rows of one tenant without a profile, and its event ids, are spread over.
SPREAD = 64

_REQUEST = ("request_id long, sts long, outcome string, errors string, project_id string, event_name string, "
            "event_id string, profile_id string, cts string, props string, ctx string")
_SEEN = _REQUEST + ", retry boolean"
_PLACED = _SEEN + ", profile_props string"


@dataclass
class LiveConfig:
    store: str       # folder for all outputs
    rules_path: str  # trigger rules table, read anew for every micro-batch
    cached_rules: list = field(default_factory=list)


def json_texts(bag: str) -> F.Column:
    """A property bag as a JSON object that holds each value's JSON text."""
    return F.to_json(F.transform_values(F.from_json(bag, BAG), lambda k, v: F.to_json(v)))


def placed_requests(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """The request stream with outcomes, retries and profiles, and the past events of the profiles at hand.

    ``profiles`` is what the profiles held before the stream began.
    """
    classified = ingest.classify(requests)
    update = F.col("outcome") == "profile_update"
    rows = classified.select(
        "request_id", "sts", "outcome", F.to_json("errors").alias("errors"), "project_id", "event_name", "event_id", "profile_id",
        F.col("cts").cast("string").alias("cts"),
        F.coalesce("profile_props", "props", F.lit("{}")).alias("_update"), F.coalesce("props", F.lit("{}")).alias("_props"),
        F.coalesce("ctx", F.lit("{}")).alias("ctx"))
    rows = rows.withColumn("props", F.when(update, json_texts("_update")).otherwise(F.col("_props"))).drop("_update", "_props")
    names = [c.split()[0] for c in _REQUEST.split(", ")]
    # Spark remembers the ids; each one that is new comes along as a row of its own. Other rows count as one without
    # an id: a filter would decode every request several times over.
    ids = rows.select("project_id", F.when(F.col("outcome") == "event", F.col("event_id")).alias("event_id")).dropDuplicates().select(
        "*", F.lit("new_id").alias("outcome"), F.lit(0).cast("long").alias("request_id"), F.lit(0).cast("long").alias("sts"))
    marked = rows.select(*names).unionByName(ids, allowMissingColumns=True)
    seen = (marked.withColumn("part", F.pmod(F.xxhash64(F.coalesce("event_id", F.col("request_id").cast("string"))), F.lit(SPREAD)))
            .groupBy("project_id", "part").transformWithStateInPandas(RetryProcessor(), _SEEN, "Append", "None"))
    part = F.when(F.coalesce("profile_id", F.lit("")) == "", F.pmod("request_id", F.lit(SPREAD))).otherwise(F.lit(0)).cast("long")
    known = profiles.dropDuplicates(list(KEY)).select(*KEY, F.lit(0).cast("long").alias("part"), json_texts("props").alias("props"), "updated_at")
    return seen.withColumn("part", part).groupBy(*KEY, "part").transformWithState(
        ProfileProcessor(), _PLACED, "Append", "None", initialState=known.groupBy(*KEY, "part"))


def evaluate_rules(cfg: LiveConfig, events: DataFrame, past: DataFrame, batch_id: int) -> DataFrame:
    """Fire the rules on new events and write trigger outputs and fired keys; request_id and rule_id of each firing."""
    spark = events.sparkSession
    rules_df, rules = current_rules(spark, cfg)
    pairs = TR.constraint_filter(TR.match_rules(events, rules_df), rules, None)
    # Conditions and frequencies go by arrival: there the request's number stands for the event.
    place = F.lpad(F.col("request_id").cast("string"), 20, "0")
    history = events.select(*KEY, "request_id", "event_name", "sts", "cts", "props").unionByName(
        past.select(*KEY, "request_id", "event_name", "sts", "cts", "props"))
    pairs = pairs.withColumn("sent_id", F.col("event_id")).withColumn("event_id", place)
    pairs = TR.condition_filter(pairs, history.withColumn("event_id", place), rules)
    firings = TR.apply_frequency(pairs, rules, earlier_batches(spark, cfg, "fired", batch_id)).withColumn(
        "event_id", F.col("sent_id")).checkpoint(eager=True)
    once = [r.rule_id for r in rules if r.frequency == "once_per_profile"]
    firings.where(F.col("rule_id").isin(*once)).select("rule_id", *KEY).distinct().write.mode("overwrite").parquet(
        folder(cfg, "fired", batch_id))
    outputs = TR.render_payloads(TR.expand_actions(firings, rules_df), rules).withColumn("triggered_at", F.col("sts"))
    sinks.keyed_json(outputs, sinks.profile_key(), [
        "rule_id", "event_id", "profile_id", "project_id", "action_index", "action_type", "rendered_payload", "triggered_at"]) \
        .write.mode("overwrite").parquet(folder(cfg, "triggers", batch_id))
    return firings.select("request_id", "rule_id")


def process_batch(cfg: LiveConfig, batch: DataFrame, batch_id: int) -> None:
    """Write one micro-batch's messages, rejects, firings and outcomes."""
    checkpoint_root(batch.sparkSession)
    rows = batch.withColumn("cts", F.col("cts").cast("bigint")).checkpoint(eager=True)
    accepted = rows.where("outcome = 'event'")
    write = lambda df, name: df.write.mode("overwrite").parquet(folder(cfg, name, batch_id))
    write(sinks.keyed_json(accepted, F.col("project_id"), list(ingest.ENVELOPE_KEYS)), "events")
    updates = rows.where("outcome = 'profile_update'").select(
        "project_id", "profile_id", F.col("sts").alias("updated_at"),
        F.transform_values(F.from_json("props", "map<string,string>"), lambda k, v: F.parse_json(v)).alias("props"))
    write(sinks.keyed_json(updates, F.col("project_id"), updates.columns), "profile_updates")
    write(rows.where("outcome = 'rejected'").select(
        "request_id", F.from_json("errors", "array<string>").alias("errors"), "project_id", "event_name"), "rejects")
    events = accepted.where("not retry").withColumn("event_ms", F.coalesce("cts", "sts"))
    fired = (evaluate_rules(cfg, events, rows.where("outcome = 'past'"), batch_id).groupBy("request_id")
             .agg(F.array_sort(F.collect_set("rule_id")).alias("fired")))
    write(rows.where("outcome != 'past'").join(fired, "request_id", "left").select(
        "request_id", "outcome", F.coalesce("fired", F.array().cast("array<string>")).alias("fired")), "outcomes")


def start(requests: DataFrame, profiles: DataFrame, cfg: LiveConfig, checkpoint: str, available_now: bool = True,
          processing_time: str = "10 seconds") -> StreamingQuery:
    """Start the live system over a stream of raw requests; start it again with the same checkpoint to go on."""
    use_rocksdb_state(requests.sparkSession)
    writer = placed_requests(requests, profiles).writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: process_batch(cfg, batch, batch_id))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def outcomes(spark: SparkSession, cfg: LiveConfig) -> DataFrame:
    """request_id, outcome and fired rules of every request so far."""
    return spark.read.parquet(folder(cfg, "outcomes")).select("request_id", "outcome", "fired")
