"""Keyed state over the event stream, one state per (project_id, profile_id).

All processors keep their state in RocksDB. Those with a state per profile
take plain rows (``transformWithState``): most profiles have few events in a
micro-batch, and a pandas frame for each would cost more than the work on it. They read and write their state once per key and micro-batch, and anonymous
events never reach them (they have no profile). Results are order-independent
where the definition allows (profile state), and equal the batch history when
batches arrive in server time order (history).
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventlens.model import HISTORY_MAX_EVENTS

PROFILE_STATE_OUTPUT = ("project_id string, profile_id string, event_id string, sts long, "
                        "created_at long, updated_at long, events long")
HISTORY_OUTPUT = "project_id string, profile_id string, event_id string, sts long, pos int, version long"
PROFILE_STATE_ROW, HISTORY_ROW = (Row(*[c.split()[0] for c in names.split(", ")]) for names in (PROFILE_STATE_OUTPUT, HISTORY_OUTPUT))


class ProfileStateProcessor(StatefulProcessor):
    """Create a profile on first sight and update it on every event.

    State: first and last server time, and the number of distinct events. Rows
    with ``first`` each count an event that never came before; the others are
    the events as they arrived, repeats included, and are emitted with the
    profile state after their micro-batch.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.profile = handle.getValueState("profile", "created_at long, updated_at long, events long")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        created, updated, count = self.profile.get() or (None, None, 0)
        arrived = []
        for event_id, sts, first in (row[-3:] for row in rows):
            if first:
                count += 1
            else:
                arrived.append((event_id, sts))
        if arrived:
            first_sts, last_sts = min(sts for _, sts in arrived), max(sts for _, sts in arrived)
            created = first_sts if created is None else min(created, first_sts)
            updated = last_sts if updated is None else max(updated, last_sts)
        self.profile.update((created, updated, count))
        for event_id, sts in arrived:
            yield PROFILE_STATE_ROW(key[0], key[1], event_id, sts, created, updated, count)

    def close(self) -> None:
        pass


class HistoryProcessor(StatefulProcessor):
    """Keep each profile's last ``max_events`` distinct events in arrival order.

    State: the retained (event_id, sts) list, capped and kept as one JSON text,
    which is much faster to read and write than a row for each event, plus a
    version counter.
    After each micro-batch the key's retained history is emitted with
    ``pos`` (1 = newest) and the version, so the latest version is the
    current state.
    """

    def __init__(self, max_events: int = HISTORY_MAX_EVENTS):
        self.max_events = max_events

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.retained = handle.getValueState("retained", "version long, events string")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        version, events = self.retained.get() or (0, "[]")
        version += 1
        kept = {event_id: sts for sts, event_id in json.loads(events)}
        for event_id, sts in (row[-2:] for row in rows):
            if event_id not in kept or sts < kept[event_id]:
                kept[event_id] = sts
        newest = heapq.nlargest(self.max_events, ((sts, event_id) for event_id, sts in kept.items()))
        self.retained.update((version, json.dumps(newest)))
        for pos, (sts, event_id) in enumerate(newest, 1):
            yield HISTORY_ROW(key[0], key[1], event_id, sts, pos, version)

    def close(self) -> None:
        pass


class RetryProcessor(StatefulProcessor):
    """Mark events whose id came before.

    Rows with the outcome ``new_id`` each name an id that came in no earlier
    micro-batch; its first event by (sts, request_id) is no retry. Which ids are
    new is found by Spark's own deduplication, so there is no state here.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        pass

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).sort_values(["sts", "request_id"], ignore_index=True)
        new = batch.loc[batch["outcome"] == "new_id", "event_id"]
        batch = batch[batch["outcome"] != "new_id"]
        events = batch.loc[batch["outcome"] == "event", "event_id"]
        firsts = events[events.isin(new) & ~events.duplicated()].index
        yield batch.assign(retry=(batch["outcome"] == "event") & ~batch.index.isin(firsts))

    def close(self) -> None:
        pass


class ProfileProcessor(StatefulProcessor):
    """Give each event its profile as it stood, and hand on the events before it.

    State: for every property the latest write (time, whether an update made
    it, JSON text), and the last ``max_events`` events, each kept as one JSON
    text. Events that were there before the micro-batch come out with the
    outcome ``past``.
    """

    def __init__(self, max_events: int = HISTORY_MAX_EVENTS):
        self.max_events = max_events

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.profile = handle.getValueState("profile", "writes string, past string")

    def _write(self, held: dict, bag: str | None, time: int, source: int) -> None:
        for name, text in json.loads(bag or "{}").items():
            if name not in held or [time, source, text] > held[name]:
                held[name] = [time, source, text]

    def handleInitialState(self, key, row: Row, timerValues) -> None:
        held: dict = {}
        self._write(held, row.props, row.updated_at, 0)
        self.profile.update((json.dumps(held), "[]"))

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        if key[1] is None or key[1] == "":  # nobody's rows need no state
            for row in rows:
                yield Row(**row.asDict(), profile_props=None)
            return
        writes, events = self.profile.get() or ("{}", "[]")
        held, past = json.loads(writes), json.loads(events)
        text, new = None, []
        for row in sorted(rows, key=lambda r: (r.sts, r.request_id)):
            if row.outcome == "profile_update":
                self._write(held, row.props, row.sts, 1)
                text = None
            elif row.outcome == "event" and not row.retry:
                new.append([row.request_id, row.sts, row.event_name, row.cts, row.props])
            if text is None:
                text = "{" + ",".join(f"{json.dumps(k)}:{held[k][2]}" for k in sorted(held)) + "}"
            yield Row(**row.asDict(), profile_props=text)
        if new:
            for request_id, sts, name, cts, props in past:
                yield Row(request_id=request_id, sts=sts, outcome="past", project_id=key[0], event_name=name,
                          profile_id=key[1], cts=cts, props=props, retry=False)
            past = sorted(past + new, key=lambda e: (e[1], e[0]))[-self.max_events:]
        self.profile.update((json.dumps(held), json.dumps(past)))

    def close(self) -> None:
        pass
