"""Manifest proofs against trees that are built one hash at a time."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from eventlens.llm.manifest import FIELDS, make_manifest, prove


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: dict) -> str:
    return digest(*("-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in FIELDS))


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i:i + 2]) for i in range(0, len(out[-1]), 2)])
    return out


def proofs(rows: list[dict]) -> list[tuple]:
    langs = sorted({r["lang"] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    order = lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r))
    trees = [levels([leaf(r) for r in sorted((r for r in rows if r["lang"] == x), key=order)]) for x in langs]
    top = levels([t[-1][0] for t in trees]) if trees else [[]]
    out = []
    for k, tree in enumerate(trees):
        for i, node in enumerate(tree[0]):
            beside = []
            for part, p in ((tree, i), (top, k)):
                for nodes in part[:-1]:
                    beside += nodes[p ^ 1:(p ^ 1) + 1]
                    p >>= 1
            out.append((node, tree[-1][0], top[-1][0], tuple(beside)))
    return sorted(out)


def test_proofs(spark, documents, no_documents, texts):
    names = documents.columns
    rows = [dict(zip(names, t)) for t in texts]
    found = prove(make_manifest(documents, tile_bits=2), documents).collect()
    assert sorted((r.leaf, r.subroot, r.root, tuple(r.proof)) for r in found) == proofs(rows)
    assert all(r.verified and r.folded_root == r.root for r in found)
    assert prove(make_manifest(no_documents), documents).count() == 0


def test_changed_and_lost_documents_fail(spark, documents):
    known = documents.where("doc_id is not null").dropDuplicates(["doc_id"]).cache()
    received = known.where("doc_id % 5 != 1").withColumn("text", F.when(F.col("doc_id") % 5 == 0, "other").otherwise(F.col("text")))
    for r in prove(make_manifest(known), received).collect():
        assert r.verified == (r.doc_id % 5 > 1) and (r.folded_root is None) == (r.doc_id % 5 == 1)
