"""Repair of conversations against a search that tries all edits. All turns are made up for the tests."""

from __future__ import annotations

import heapq
import itertools
import random
from hashlib import sha256

import pytest

from eventlens.llm import conversations
from eventlens.llm.conversations import audit_conversations, cheapest_edits, conversation_digests, repair_conversations


def cheapest(kinds: str) -> tuple[int, str]:
    """Take the cheapest, then alphabetically first edits off a heap until the rows are used up in a sound state."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, letters, i, last = heapq.heappop(heap)
        if i == len(kinds) and last in ("", "a"):
            return cost, letters
        if (i, last) in seen:
            continue
        seen.add((i, last))
        put = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 5, letters + "I", i, put))
        if i < len(kinds):
            heapq.heappush(heap, (cost + 2, letters + "D", i + 1, last))
            if kinds[i] != "x":
                cut = 5 * (kinds[i] in "SUA_")
                heapq.heappush(heap, (cost + 1 + cut, letters + "R", i + 1, put))
                if kinds[i].lower() in {"": "su", "s": "u", "u": "a", "a": "u"}[last]:
                    heapq.heappush(heap, (cost + cut, letters + "K", i + 1, kinds[i].lower()))


@pytest.mark.parametrize("stretch", [3, 256])
def test_edits_are_cheapest_and_first(monkeypatch, stretch):
    monkeypatch.setattr(conversations, "STRETCH", stretch)
    cheapest_edits.cache_clear()
    rng = random.Random(5)
    cases = ["".join(k) for n in range(4) for k in itertools.product("suaUx-", repeat=n)]
    cases += ["".join(rng.choice("suauauaUAx-_S") for _ in range(rng.randint(4, 25))) for _ in range(1000)]
    for kinds in cases:
        assert cheapest_edits(kinds) == cheapest(kinds), kinds
    cheapest_edits.cache_clear()


def test_a_long_conversation_takes_linear_time():
    kinds = "uauuaxuA" * 5000
    cost, letters = cheapest_edits(kinds)
    assert len(letters) - letters.count("I") == len(kinds) and cost >= 5000


def test_faults_and_repairs(spark):
    talks = {
        1: ([(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Hello.")], (0, 0, 0, 0, 0, 0, "KKK")),
        2: ([(0, "user", "Hi!"), (0, "user", "Hi!"), (3, "user", "So. "), (None, None, None)], (2, 1, 1, 0, 3, 5, "DKDR")),
        3: ([(5, "user", "Cut")], (0, 0, 0, 1, 0, 2, "D")),
        4: ([(None, "user", ""), (None, "tool", "Done.")], (0, 1, 0, 0, 1, 4, "DD")),
        None: ([(1, "user", "Who?"), (2, "assistant", "Me.")], (0, 0, 0, 0, 0, 0, "KK")),
    }
    rows = [(c, *r, "extra", 1) for c, (turns, _) in talks.items() for r in turns]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, audit string, place int").repartition(3)
    audits = audit_conversations(table).cache()
    assert {r[0]: tuple(r)[1:] for r in audits.collect()} == {c: wanted for c, (_, wanted) in talks.items()}
    repaired = repair_conversations(table, audits)
    lines = {}
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines == {1: ["system:Be kind.", "user:Hi!", "assistant:Hello."], 2: ["user:Hi!", "assistant:So. "],
                     None: ["user:Who?", "assistant:Me."]}
    assert {r[0]: r[1] for r in conversation_digests(repaired).collect()} == {
        c: sha256("\n".join(x).encode()).hexdigest() for c, x in lines.items()}
    assert audit_conversations(table.where("false")).count() == repair_conversations(table.where("false"), audits.where("false")).count() == 0
