"""A Merkle manifest of a document table, and proofs that received documents are the listed ones.

Every document is a leaf. The leaves of one language form a tree, and the
languages' subroots form the tree above them, so one root vouches for the whole
table. Proofs are made by the partition: leaves that lie near each other share
most of the nodes that their proofs need (an octopus multiproof). Each
partition lists the nodes that it can't derive from its own leaves, fetches
each of them once, derives the rest and writes out the single proofs.

Repeated rows are leaves of their own. Null fields, null ids and empty tables
are allowed, and columns other than ``FIELDS`` are not looked at.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.sharding import with_rank
from eventlens.llm.store import saved

#: What a leaf vouches for, in the order in which it is hashed.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Leaves of one partition, as a power of two; each partition is a subtree of its own.
TILE_BITS = 12
#: The tree over the languages' subroots.
TOP = -1

_NODE = "tree bigint, level int, at bigint, node string, width bigint"


@dataclass
class Manifest:
    """``leaves`` has doc_id, tree, at, leaf and width (leaves of the tree); ``nodes`` has every node of every tree.

    A node's ``width`` is the number of nodes on its level, so a tree's root is where it is 1.
    """

    leaves: DataFrame
    nodes: DataFrame
    trees: int
    tile_bits: int = TILE_BITS


def leaf_hash() -> Column:
    """SHA-256 over the fields, each as its length in bytes, a colon and its value, or as a dash if null."""
    parts = []
    for name in FIELDS:
        value = F.col(name).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _join(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def _grow(rows: pa.Table, tile_bits: int) -> pa.Table:
    """All nodes above one tile's, up to ``tile_bits`` levels or the tree's root."""
    rows = rows.sort_by("at")
    nodes, width = rows["node"].to_pylist(), rows["width"][0].as_py()
    tree, level, at = rows["tree"][0].as_py(), rows["level"][0].as_py(), rows["at"][0].as_py()
    found = []
    for _ in range(tile_bits):
        if width == 1:
            break
        nodes = [_join(nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        level, at, width = level + 1, at // 2, (width + 1) // 2
        found += [(tree, level, at + i, node, width) for i, node in enumerate(nodes)]
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(
        zip(*found), (pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.int64()))],
        ["tree", "level", "at", "node", "width"])


def _trees(leaves: DataFrame, widest: int, tile_bits: int) -> DataFrame:
    """The nodes of every tree above its leaves; each pass climbs ``tile_bits`` levels."""
    nodes, ground, level = leaves, leaves, 0
    while widest > 1:
        grown = saved(ground.where("width > 1").withColumn("tile", F.shiftright("at", tile_bits))
                      .groupBy("tree", "tile").applyInArrow(lambda rows: _grow(rows, tile_bits), _NODE), "manifest-nodes")
        level += tile_bits
        widest = -(-widest // (1 << tile_bits))
        nodes, ground = nodes.union(grown), grown.where(F.col("level") == level)
    return nodes


def make_manifest(documents: DataFrame, tile_bits: int = TILE_BITS) -> Manifest:
    """Hash all documents into one tree per language, in the order of doc_id, and a tree over the languages.

    Languages are ordered by their bytes, null first. Leaves with equal ids are ordered by hash.
    """
    ranked = with_rank(documents.select("doc_id", "lang", leaf_hash().alias("leaf")), ["lang", "doc_id", "leaf"], "place")
    sizes = with_rank(ranked.groupBy("lang").agg(F.min("place").alias("start"), F.count("*").alias("width")), ["lang"], "tree")
    sizes = saved(sizes, "manifest-trees")
    trees, widest = sizes.agg(F.count("*"), F.max("width")).first()
    leaves = saved(ranked.alias("r").join(sizes.alias("s"), F.col("r.lang").eqNullSafe(F.col("s.lang"))).select(
        "doc_id", "tree", (F.col("place") - F.col("start")).alias("at"), "leaf", "width"), "manifest-leaves")
    node = lambda df, name: df.select("tree", F.lit(0).alias("level"), "at", F.col(name).alias("node"), "width")
    nodes = _trees(node(leaves, "leaf"), widest or 0, tile_bits)
    subroots = nodes.where("width = 1").select(
        F.lit(TOP).cast("bigint").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("at"), "node",
        F.lit(trees).cast("bigint").alias("width"))
    return Manifest(leaves, nodes.union(_trees(subroots, trees, tile_bits)), trees, tile_bits)


def _siblings(places: set[int], width: int):
    """Level by level, the nodes that proofs of ``places`` need and that can't be derived from the places below."""
    level = 0
    while width > 1:
        yield level, sorted(p for p in {p ^ 1 for p in places} - places if p < width)
        places, width, level = {p >> 1 for p in places}, (width + 1) // 2, level + 1


def prove(manifest: Manifest, received: DataFrame) -> DataFrame:
    """Check received documents against the manifest, one row for each of its leaves.

    ``proof`` lists the siblings from the leaf to the root, ``folded_root`` is
    what they give together with the received document, and ``verified`` says
    whether that is the root. A listed document that wasn't received has a null
    ``folded_root``. Of several received rows with one id, the one that equals
    the listed document counts, if there is one.
    """
    trees = manifest.trees
    came = saved(received.select("doc_id", leaf_hash().alias("leaf")), "received-leaves")
    other = came.groupBy("doc_id").agg(F.min("leaf").alias("other"))
    m, o, e = (F.col(f"{x}.doc_id") for x in "moe")
    leaves = (manifest.leaves.alias("m").join(other.alias("o"), m.eqNullSafe(o), "left")
              .join(came.distinct().alias("e"), m.eqNullSafe(e) & (F.col("m.leaf") == F.col("e.leaf")), "left")
              .select("m.*", F.coalesce("e.leaf", "o.other").alias("received")))
    leaves = leaves.withColumn("tile", F.shiftright("at", manifest.tile_bits))

    def missing(rows: pa.Table) -> pa.Table:
        tree, tile, width = (rows[c][0].as_py() for c in ("tree", "tile", "width"))
        found = [(tree, tile, of, level, at)
                 for of, start, n in ((tree, set(rows["at"].to_pylist()), width), (TOP, {tree}, trees))
                 for level, places in _siblings(start, n) for at in places]
        found += [(tree, tile, TOP, (trees - 1).bit_length(), 0), (tree, tile, tree, (width - 1).bit_length(), 0)]
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["tree", "tile", "of", "level", "at"])

    def expand(rows: pa.Table, fetched: pa.Table) -> pa.Table:
        tree, width = rows["tree"][0].as_py(), rows["width"][0].as_py()
        node = dict(zip(zip(*(fetched[c].to_pylist() for c in ("of", "level", "at"))), fetched["node"].to_pylist()))
        places = rows["at"].to_pylist()
        node.update(((tree, 0, at), leaf) for at, leaf in zip(places, rows["leaf"].to_pylist()))
        inner, level, n = set(places), 0, width
        while n > 1:  # derive what the partition's own leaves and the fetched nodes give
            inner = {p >> 1 for p in inner}
            for p in inner:
                if (tree, level + 1, p) not in node:
                    node[tree, level + 1, p] = _join([node[tree, level, q] for q in (2 * p, 2 * p + 1) if q < n])
            level, n = level + 1, (n + 1) // 2
        subroot, root = node[tree, level, 0], node[TOP, (trees - 1).bit_length(), 0]
        proofs, folded = [], []
        for at, mine in zip(places, rows["received"].to_pylist()):
            proof = []
            for of, p, n in ((tree, at, width), (TOP, tree, trees)):
                level = 0
                while n > 1:
                    beside = node[of, level, p ^ 1] if p ^ 1 < n else ""
                    if beside:
                        proof.append(beside)
                    if mine:
                        mine = sha256((beside + mine if p & 1 else mine + beside).encode()).hexdigest()
                    p, n, level = p >> 1, (n + 1) // 2, level + 1
            proofs.append(proof)
            folded.append(mine)
        same = lambda value: pa.array([value] * len(places), pa.string())
        return pa.Table.from_arrays(
            [rows["doc_id"], rows["leaf"], same(subroot), same(root), pa.array(proofs, pa.list_(pa.string())),
             pa.array(folded, pa.string())], ["doc_id", "leaf", "subroot", "root", "proof", "folded_root"])

    wanted = leaves.select("tree", "tile", "at", "width").groupBy("tree", "tile").applyInArrow(
        missing, "tree bigint, tile bigint, of bigint, level bigint, at bigint").alias("w")
    n = manifest.nodes.alias("n")
    fetched = wanted.join(n, (F.col("w.of") == F.col("n.tree")) & (F.col("w.level") == F.col("n.level"))
                          & (F.col("w.at") == F.col("n.at"))).select("w.*", "node")
    id_type = manifest.leaves.schema["doc_id"].dataType.simpleString()
    proved = leaves.groupBy("tree", "tile").cogroup(fetched.groupBy("tree", "tile")).applyInArrow(
        expand, f"doc_id {id_type}, leaf string, subroot string, root string, proof array<string>, folded_root string")
    return proved.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
