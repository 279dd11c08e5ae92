"""Keyed profile state and histories over a few made-up events, stopped and started again."""

from __future__ import annotations

from pyspark.sql import Row
from eventlens.streaming.state import HistoryProcessor, ProfileProcessor, ProfileStateProcessor


class CountedState:
    """A state store that counts how often it is asked; each call crosses from Python to Spark."""

    def __init__(self):
        self.calls, self.value = 0, None

    def __getattr__(self, name):
        if name.startswith("get") and name.endswith("State"):
            return lambda *args: self
        raise AttributeError(name)

    def get(self):
        self.calls += 1
        return self.value

    def update(self, value):
        self.calls += 1
        self.value = value


def calls(processor, rows) -> int:
    state = CountedState()
    processor.init(state)
    list(processor.handleInputRows(("t", "u"), iter(rows), None))
    return state.calls


def test_profile_state_is_read_and_written_once():
    assert calls(ProfileStateProcessor(), [Row(f"e{i}", i, False) for i in range(500)]) == 2


def test_history_is_read_and_written_once():
    assert calls(HistoryProcessor(), [Row(f"e{i}", i) for i in range(500)]) == 2


def test_live_profile_is_read_and_written_once():
    # Made-up events of one profile.
    event = lambda i: Row(request_id=i, sts=i, outcome="event", event_name="view", cts=None, props="{}", retry=False)
    assert calls(ProfileProcessor(), [event(i) for i in range(500)]) == 2
