"""Shared data model: keys, clock constants and table schemas."""

from __future__ import annotations

from pyspark.sql import types as T

# A profile is identified by its tenant and its id; the same profile_id in two
# tenants names two different people.
KEY = ("project_id", "profile_id")

# Milliseconds in a day, and the "now" that reports evaluate relative
# timeframes against unless a caller passes its own clock.
DAY_MS = 86_400_000
NOW_MS = 1_780_272_000_000

# History retention per profile: at most this many events, and at most this
# many bytes of serialized history.
HISTORY_MAX_EVENTS = 1000
HISTORY_MAX_BYTES = 10 * 1024 * 1024

EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("project_id", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("cts", T.LongType()),
    T.StructField("sts", T.LongType()),
    T.StructField("profile_id", T.StringType()),
    T.StructField("props", T.StringType()),
    T.StructField("ctx", T.StringType()),
])

PROFILE_SCHEMA = T.StructType([
    T.StructField("profile_id", T.StringType()),
    T.StructField("project_id", T.StringType()),
    T.StructField("created_at", T.LongType()),
    T.StructField("updated_at", T.LongType()),
    T.StructField("props", T.StringType()),
])

PROFILE_UPDATE_SCHEMA = T.StructType([
    T.StructField("profile_id", T.StringType()),
    T.StructField("project_id", T.StringType()),
    T.StructField("props", T.StringType()),
    T.StructField("updated_at", T.LongType()),
    T.StructField("ip", T.StringType()),
])

INGEST_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_ms", T.LongType()),
    T.StructField("method", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("peer_addr", T.StringType()),
    T.StructField("forwarded_for", T.StringType()),
    T.StructField("user_agent", T.StringType()),
])

TRIGGER_RULE_SCHEMA = (
    "rule_id string, project_id string, name string, status string, frequency string, "
    "timeframe struct<absolute: boolean, start: bigint, end: bigint, relative_duration_ms: bigint>, "
    "selected_event_names array<string>, constraints string, condition string, "
    "actions array<struct<type: string, enabled: boolean, url: string, topic: string, headers: string, payload_template: string>>")
