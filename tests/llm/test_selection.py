"""Filters, scores, search, mixing and shards on small documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventlens.llm import mixing, quality, sharding, toxicity, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fill(sizes: list[int], weights: list[float], cap: float) -> list[float]:
    """Water-filling by repeated sharing out."""
    out, free = [0.0] * len(sizes), {i for i, s in enumerate(sizes) if s}
    while free:
        level = (sum(sizes) - sum(out)) / sum(weights[i] for i in free)
        full = {i for i in free if level * weights[i] > cap * sizes[i] + 1e-9}
        for i in full or free:
            out[i] = cap * sizes[i] if full else level * weights[i]
        free = free - full if full else set()
    return out


@pytest.mark.parametrize("sizes", [[100, 100, 100], [1, 1000, 5, 5, 900, 20], [0, 10, 0], [7]])
def test_targets(spark, sizes):
    table = spark.createDataFrame([(f"s{i}", s) for i, s in enumerate(sizes)], "source string, source_size bigint")
    found = {r.source: r.target for r in mixing.source_targets(table).collect()}
    wanted = fill(sizes, [mixing.PATTERN[i % 3] for i in range(len(sizes))], 3)
    assert [found[f"s{i}"] for i in range(len(sizes))] == pytest.approx(wanted)


def test_mix_repeats_documents(documents, no_documents):
    mixed = mixing.mix(documents)
    assert mixed.columns == documents.columns
    first = sorted(map(str, mixed.collect()))
    assert first == sorted(map(str, mixing.mix(documents).collect()))
    assert max(Counter(first).values()) <= 3 * max(Counter(map(str, documents.collect())).values())
    assert mixing.mix(no_documents).count() == 0


def test_small_sources_meet_their_targets(spark):
    """Ten documents a source, of very different lengths."""
    rng = random.Random(3)
    sizes = {(s, i): int(10 ** rng.uniform(1, 3.3)) for s in range(12) for i in range(10)}
    rows = [(10 * s + i, "w " * n, f"s{s:02}") for (s, i), n in sizes.items()]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    total = [sum(sizes[s, i] for i in range(10)) for s in range(12)]
    targets = fill(total, [mixing.PATTERN[s % 3] for s in range(12)], 3)
    taken = Counter()
    for r in mixing.mix(table).collect():
        taken[int(r.source[1:])] += len(r.text) // 2
    for s, target in enumerate(targets):
        assert abs(taken[s] - target) <= max(sizes[s, i] for i in range(10)) / 2, s


def test_shards_are_even_and_gapless(documents, no_documents, texts):
    rows = sharding.shard_documents(documents).collect()
    counts = Counter(r["shard"] for r in rows)
    assert len(rows) == len(texts) and max(counts.values()) - min(counts.values()) <= 1
    assert sorted((r["shard"], r["slot"]) for r in rows) == [(s, i) for s in sorted(counts) for i in range(counts[s])]
    assert sharding.shard_documents(no_documents).count() == 0


def test_a_shard_covers_few_names(spark):
    """A reader that filters by source or language can skip most of 16 shards by their least and greatest names."""
    rows = spark.range(4000).selectExpr("id as doc_id", "repeat('a', int(pow(2, hash(id) % 6 + 6))) as text",
                                        "concat('s', 10 + abs(hash(id, 1)) % 20) as source", "concat('l', abs(hash(id, 2)) % 4) as lang")
    found = sharding.shard_documents(rows).join(rows, "doc_id")
    for name in ("source", "lang"):
        ranges = found.groupBy("shard").agg(F.min(name), F.max(name)).collect()
        names = [r[0] for r in rows.select(name).distinct().collect()]
        assert sum(low <= n <= high for _, low, high in ranges for n in names) / len(names) <= 8, name


def test_curve_visits_every_cell_without_jumps(spark):
    side = 1 << sharding.LEVEL_BITS
    cells = spark.range(side**2).select((F.col("id") % side).cast("int").alias("x"), (F.col("id") / side).cast("int").alias("y"))
    rows = sharding.with_curve(cells, [F.col("x"), F.col("y")]).orderBy("curve").collect()
    assert [r.curve for r in rows] == list(range(side**2))
    assert all(abs(a.x - b.x) + abs(a.y - b.y) == 1 for a, b in zip(rows, rows[1:]))


def test_url_verdicts(spark):
    urls = ["http://A.Example.ORG/en/12?x", "https://m.example.org/es/", "ftp://b.com/de/1#top", "http://b.com/fr/", "http://c.net/1",
            "http://c.net/2?q=1", "http://c.net/2", None, "no scheme", "http://xorg/", "http://c.net?x=http://org/", "x://org/a"]
    junk = "%%% " * 30
    pages = spark.createDataFrame([(i, u, junk if i % 3 == 1 else "") for i, u in enumerate(urls)], "page_id int, url string, html string")
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, url_filter.junk_addresses(pages)).collect()}
    assert [(rows[i].rule, rows[i].verdict) for i in range(4)] == [
        ("example.org/en/1", "block"), ("example.org/es/", "block"), ("com/de/", "block"), ("com/fr/", "allow")]
    key = {i: rows[i].host + rows[i].path for i in rows}
    listed = {key[i] for i in rows if i % 3 == 1} - {""}  # pages without an address have nothing in common
    assert all(r.listed == (key[i] in listed) for i, r in rows.items())
    in_parts = url_filter.judge_urls(pages, url_filter.junk_addresses(pages), max_filter_bytes=4)
    assert sorted(in_parts.collect()) == sorted(rows.values())
    assert rows[7].host == rows[7].path == rows[8].host == "" and rows[10].host == "c.net" and rows[11].rule == "org/"


def test_quality_counts(spark, documents, texts):
    labels = spark.createDataFrame([(r[0], int(i % 2)) for i, r in enumerate(texts)], "doc_id bigint, quality int")
    model = quality.fit_quality(documents, labels)
    got = Counter(tuple(r)[:6] for r in quality.judge_quality(documents, model).collect())
    wanted = Counter()
    for doc_id, text, *_ in texts:
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often, covered = Counter(windows), set()
        for i, w in enumerate(windows):
            if often[w] > 1:
                covered |= set(range(i, i + 5))
        wanted[doc_id, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)] += 1
    assert got == wanted
    assert quality.keep_good(documents, model).columns == documents.columns


def test_toxicity_learns_a_pair_of_words(spark):
    """Neither word alone is toxic here; only both together are."""
    filler = ["sun", "tree", "road", "milk", "stone"]
    rows = [(i, " ".join([filler[i % 5], filler[i // 5 % 5], *["brag"] * (i % 2), *["folk"] * (i // 2 % 2)]), int(i % 4 == 3)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit_toxicity(table.where("doc_id >= 100"), table)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(table.where("doc_id < 100"), model).collect()}
    assert all((s >= 0.5) == (i % 4 == 3) for i, s in scores.items())
