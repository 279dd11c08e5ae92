"""Near duplicates and repeated passages against brute-force versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventlens.llm.components import components
from eventlens.llm.near_duplicates import drop_near_duplicates, near_duplicates
from eventlens.llm.repeated_passages import _with_spans, _cut, remove_repeats


def shingle_set(text: str | None, size: int) -> frozenset:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


@pytest.mark.parametrize("size", [4, 5])
def test_groups_equal_brute_force(documents, texts, size):
    sets = {r[0]: shingle_set(r[1], size) for r in texts if r[0] is not None}
    least = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 80 * len(sets[a] | sets[b]) and least[b] < least[a]:
                    least[a], changed = least[b], True
    rows = near_duplicates(documents, size).collect()
    assert len(rows) == len(texts)
    for r in rows:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), least[r.doc_id], least[r.doc_id] == r.doc_id)


def test_one_document_of_each_group_stays(documents, texts):
    kept = drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    ids = [r.doc_id for r in kept.collect()]
    known = [i for i in ids if i is not None]
    assert len(known) == len(set(known)) and ids.count(None) == 2


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 60).select(F.col("id").alias("u"), (F.col("id") - 1).alias("v")).union(
        spark.createDataFrame([(100, 101), (101, 101)], "u bigint, v bigint"))
    found = {r.id: r.component for r in components(edges).collect()}
    assert found == {**{i: 0 for i in range(60)}, 100: 100, 101: 100}


def test_passages_equal_brute_force(documents, texts):
    raw = [(t or "").encode() for _, t, *_ in texts]
    seen = Counter(b[i:i + 200] for b in raw for i in range(len(b) - 199))
    wanted = []
    for b in raw:
        gone = bytearray(len(b))
        for i in range(len(b) - 199):
            if seen[b[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        wanted.append((hashlib.md5(b).hexdigest(), bytes(c for c, g in zip(b, gone) if not g), len([x for x in bytes(gone).split(b"\0") if x])))
    clear, rest = _with_spans(documents.select("text"))
    found = [((r.text or "").encode(), []) for r in clear.collect()] + [(r.text.encode(), r.spans) for r in rest.collect()]
    got = []
    for text, spans in found:
        kept, gaps = _cut(text, spans)
        got.append((hashlib.md5(text).hexdigest(), b"".join(kept), gaps))
    assert sorted(got) == sorted(wanted)


def test_no_documents(no_documents):
    assert near_duplicates(no_documents).count() == 0
    assert remove_repeats(no_documents).count() == 0


def test_columns_may_have_any_name(spark):
    passage = "the same long passage " * 20
    rows = spark.createDataFrame([(1, passage + "one", 5, "a"), (2, passage + "two", 6, "b"), (3, "else", 7, None)],
                                 "print long, text string, spans long, head string")
    found = remove_repeats(rows)
    assert found.columns == rows.columns
    assert {(r["print"], r.spans, r.head) for r in found.collect()} == {(1, 5, "a"), (2, 6, "b"), (3, 7, None)}
