"""Repair of conversations whose turns are missing, empty, repeated, cut off or out of role.

A sound conversation is an optional system turn, then pairs of a user's and an
assistant's turn. Each row may be kept, given another role or deleted, and
empty turns may be put in; every edit has a cost. The edits form a lattice: a
node says how many rows are done and what may follow. The cheapest way through
it is found with the auction algorithm for shortest paths. A path grows from
the start along arcs that its nodes' prices call tight; where none is tight the
last node's price rises and the path steps back. In the end the prices tell
exactly which arcs lie on cheapest ways, and of those the alphabetically first
is walked.

Rows are ordered by turn (null first), role and a digest of the text. A null role
or text counts as one space. Rows without ``conv_id`` form one conversation,
and columns other than conv_id, turn, role and text are not looked at.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
#: Costs of the edits, and of a cut-off turn that stays.
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
CUT_OFF = 5
#: Rows whose lattice is priced at once.
STRETCH = 256

WHITE = " \t\n\v\f\r"
#: What has been kept so far: nothing, a system turn, a user's turn last, an assistant's turn last.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a turn with a role's initial leads from each of them.
_NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: Row kinds: the role's initial (``-`` if it is another), in capitals if the turn is cut off, or ``x`` if it must go.
MUST_GO = "x"


def _arcs(kind: str | None) -> list[list[tuple[str, int, int, int]]]:
    """For each state: edit, rows used, next state and cost. After the last row (None) turns can only be put in."""
    out = []
    for state in range(4):
        put = ASSISTANT if state == USER else USER
        arcs = [(INSERT, 0, put, COSTS[INSERT])]
        if kind is not None:
            arcs.append((DELETE, 1, state, COSTS[DELETE]))
            if kind != MUST_GO:
                extra = CUT_OFF if kind.isupper() or kind == "_" else 0
                arcs.append((REROLE, 1, put, COSTS[REROLE] + extra))
                to = _NEXT.get(kind.lower(), {}).get(state)
                if to is not None:
                    arcs.append((KEEP, 1, to, COSTS[KEEP] + extra))
        out.append(sorted(arcs))
    return out


_ARCS = {kind: _arcs(kind) for kind in ["s", "u", "a", "-", "S", "U", "A", "_", MUST_GO, None]}
_LEAST = {kind: min(cost for arcs in by_state for _, used, _, cost in arcs if used) if kind else 0
          for kind, by_state in _ARCS.items()}


def _auction(kinds: str, after: list[int], last: bool) -> list[list[int]]:
    """Prices of the lattice over one stretch of rows, given the cost ``after`` it from each state.

    The price of a node never exceeds the cost from it to the end. It is equal
    to that for the four entry nodes, and so for all nodes on cheapest ways.
    """
    n = len(kinds)
    prices = [[0] * 4 for _ in range(n + 1)]
    # Start from what the rows cost in any case: no arc may promise more than it saves.
    floor = min(after)
    for i in range(n, -1, -1):
        floor += _LEAST[kinds[i]] if i < n else 0
        prices[i] = [floor] * 4
    table = [_ARCS[k] for k in kinds] + [_ARCS[None] if last else [[] for _ in range(4)]]
    for entry in range(4):
        path = [(0, entry)]
        while True:
            i, state = path[-1]
            # The way out of the stretch is an arc to its end, whose price is 0.
            best, to = (after[state], None) if i == n else (1 << 60, None)
            for _, used, follow, cost in table[i][state]:
                value = cost + prices[i + used][follow]
                if value < best:
                    best, to = value, (i + used, follow)
            if prices[i][state] < best:  # contract
                prices[i][state] = best
                if len(path) > 1:
                    path.pop()
            elif to is None:
                break
            else:  # extend
                path.append(to)
    return prices


@lru_cache(1 << 14)
def cheapest_edits(kinds: str) -> tuple[int, str]:
    """Cost of the cheapest edits for rows of these kinds, and their letters; of equal ones the alphabetically first."""
    done = [0, 1 << 40, 1 << 40, 0]  # only after a full pair, or with nothing kept, may a conversation end
    starts = list(range(0, max(len(kinds), 1), STRETCH))
    prices: list = [None] * len(starts)
    after = done
    for k in reversed(range(len(starts))):
        prices[k] = _auction(kinds[starts[k]:starts[k] + STRETCH], after, k == len(starts) - 1)
        after = prices[k][0]
    cost, letters, state = after[START], [], START
    for start, price in zip(starts, prices):
        rows, last = kinds[start:start + STRETCH], start == starts[-1]
        ends = done if last else prices[start // STRETCH + 1][0]
        tight = _tight(rows, price, ends, last)
        i = 0
        while (i, state) in tight:
            letter, i, state = tight[i, state]
            letters.append(letter)
    return cost, "".join(letters)


def _tight(rows: str, price: list[list[int]], ends: list[int], last: bool) -> dict:
    """For each node from which tight arcs reach the end: the alphabetically first such arc. End nodes have none."""
    n, out, reach = len(rows), {}, set()
    for i in range(n, -1, -1):
        table = _ARCS[rows[i]] if i < n else _ARCS[None] if last else [[]] * 4
        if i == n:
            reach = {(n, s) for s in range(4) if price[n][s] == ends[s]}
        # Arcs that put turns in stay in this column, so look until nothing new reaches the end.
        found = True
        while found:
            found = False
            for state in range(4):
                if i == n and price[n][state] == ends[state]:
                    continue
                for letter, used, follow, cost in table[state]:
                    to = (i + used, follow)
                    if to in reach and price[i][state] == cost + price[to[0]][follow]:
                        if out.get((i, state)) != (letter, *to):
                            out[i, state] = (letter, *to)
                            reach.add((i, state))
                            found = True
                        break
    return out


def _text(name: str) -> Column:
    return F.coalesce(name, F.lit(" "))


def _ordered(rows: DataFrame, *first: str) -> DataFrame:
    """Each conversation's rows in one partition and in order."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", "digest")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, pa.RecordBatch]]:
    """Cut ordered batches where a new conversation begins; the flag says that one does."""
    before = ()
    for batch in batches:
        ids = batch.column("conv_id").to_pylist()
        cuts = [0, *(i for i in range(1, len(ids)) if ids[i] != ids[i - 1]), len(ids)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield (ids[a],) != before, batch.slice(a, b - a)
                before = (ids[a],)


_FAULTS = {"gaps": "bigint", "blank": "bigint", "duplicate": "bigint", "truncated": "bigint", "illegal": "bigint",
           "cost": "bigint", "audit": "string"}


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation.

    ``gaps`` counts turn numbers missing between the first and the last,
    ``blank``, ``duplicate`` and ``truncated`` rows by their first such fault,
    and ``illegal`` neighbours whose roles can't follow each other. ``audit``
    has a letter per edit: D(elete), I(nsert), K(eep) or R(erole).

    Texts stay where they are; only digests and a few flags are shuffled, and a
    task remembers one letter per row of the conversation at hand.
    """
    last = F.right(F.rtrim(_text("text"), F.lit(WHITE)), F.lit(1))
    rows = conversations.select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"), F.left(_text("role"), F.lit(1)).alias("initial"),
        _text("role").alias("role"), F.sha2(_text("text").cast("binary"), 256).alias("digest"),
        F.when(last == "", "b").when(last.isin(".", "!", "?"), "g").otherwise("t").alias("end"))
    rows = rows.repartition("conv_id").withColumn("earlier", F.row_number().over(
        Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1)
    rows = rows.sortWithinPartitions("conv_id", "turn", "role", "digest")

    def audit(batches):
        at = None

        def result():
            n = at["faults"]
            cost, letters = cheapest_edits(at["kinds"].decode())
            turns = 0 if at["first"] is None else at["last"] - at["first"] + 1 - at["turns"]
            return at["id"], turns, n["b"], n["d"], n["t"], at["illegal"], cost, letters

        def batch_of(done):
            kinds = (id_type, *([pa.int64()] * 6), pa.string())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), kinds)], ["conv_id", *_FAULTS])

        done, id_type = [], None
        for new, part in _groups(batches):
            id_type = part.column("conv_id").type
            if new:
                if at is not None:
                    done.append(result())
                    if len(done) == 4096:
                        yield batch_of(done)
                        done = []
                at = {"id": part.column("conv_id")[0].as_py(), "first": None, "last": None, "turns": 0, "role": None,
                      "illegal": 0, "faults": Counter(), "kinds": bytearray()}
            faults, kinds = [], []
            for turn, role, end, earlier in zip(*(part.column(c).to_pylist() for c in ("turn", "initial", "end", "earlier"))):
                fault = "b" if end == "b" else "d" if earlier else end
                faults.append(fault)
                kind = role if role in ("s", "u", "a") else "-"
                kinds.append(MUST_GO if fault in "bd" else ("_" if kind == "-" else kind.upper()) if fault == "t" else kind)
                if at["role"] is not None:
                    at["illegal"] += at["role"] + role not in ("su", "ua", "au")
                at["role"] = role
                if turn is not None:
                    if at["first"] is None:
                        at["first"] = turn
                    at["turns"] += turn != at["last"]
                    at["last"] = turn
            at["faults"].update(faults)
            at["kinds"] += "".join(kinds).encode()
        if at is not None:
            yield batch_of([*done, result()])

    fields = ", ".join(f"{name} {kind}" for name, kind in _FAULTS.items())
    return rows.select("conv_id", "turn", "initial", "end", "earlier").mapInArrow(
        audit, f"conv_id {conversations.schema['conv_id'].dataType.simpleString()}, {fields}")


def repair_conversations(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, place (from 0), role, text and edit, in order within each partition.

    Each conversation's letters travel ahead of its rows, so the rows pass by
    one batch at a time, however long the conversation is.
    """
    turns = conversations.select(
        "conv_id", F.lit(1).alias("kind"), F.col("turn").cast("bigint").alias("turn"), _text("role").alias("role"),
        _text("text").alias("text"), F.sha2(_text("text").cast("binary"), 256).alias("digest"))
    ahead = audits.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("turn"),
                          F.lit("").alias("role"), F.col("audit").alias("text"), F.lit("").alias("digest"))

    def repair(batches):
        letters, at, place, before = "", 0, 0, None
        for new, part in _groups(batches):
            roles, texts = part.column("role").to_pylist(), part.column("text").to_pylist()
            if new:
                letters, at, place, before = texts[0], 0, 0, None
                roles, texts = roles[1:], texts[1:]
            out = []
            rows = iter(zip(roles, texts))
            left = len(roles)
            while at < len(letters) and (left or letters[at] == INSERT):
                letter = letters[at]
                at += 1
                role, text = ("", "")
                if letter != INSERT:
                    role, text = next(rows)
                    left -= 1
                if letter == DELETE:
                    continue
                if letter != KEEP:
                    role = "assistant" if before == "u" else "user"
                before = role[:1]
                out.append((place, role, text, letter))
                place += 1
            if out:
                ids = part.column("conv_id").take(pa.array(np.zeros(len(out), np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.string(), pa.string(), pa.string())))],
                    ["conv_id", "place", "role", "text", "edit"])

    return _ordered(ahead.unionByName(turns), "kind").select("conv_id", "role", "text").mapInArrow(
        repair, f"conv_id {conversations.schema['conv_id'].dataType.simpleString()}, "
                "place bigint, role string, text string, edit string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 over the ``role:text`` lines of every repaired conversation, as ``repair_conversations`` orders them."""

    def digest(batches):
        last, state = (), None
        for new, part in _groups(batches):
            if new:
                if last:
                    yield pa.RecordBatch.from_arrays([last[0], pa.array([state.hexdigest()])], ["conv_id", "repaired_sha256"])
                last, state = (part.column("conv_id").slice(0, 1),), sha256()
            else:
                state.update(b"\n")
            lines = (f"{r}:{t}" for r, t in zip(part.column("role").to_pylist(), part.column("text").to_pylist()))
            state.update("\n".join(lines).encode())
        if last:
            yield pa.RecordBatch.from_arrays([last[0], pa.array([state.hexdigest()])], ["conv_id", "repaired_sha256"])

    return repaired.select("conv_id", "role", "text").mapInArrow(
        digest, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")
