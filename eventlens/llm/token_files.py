"""Token ids in binary files with constant-time access by document.

A shard file holds the ids of consecutive documents, two bytes each (four for a
vocabulary of 65,536 or more), after an index. The index is a minimal perfect
hash: it gives each of the n documents its own number from 0 to n - 1 without
storing the keys. Under that number stand the document's place in the payload
and a fingerprint of its key, which tells foreign keys apart.

File layout, little-endian: the header (magic, bytes per id, number of
documents, number of levels, bytes of the hash's bits), the levels' sizes, the
bits, the fingerprints, the places (n + 1 numbers), and the payload.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.store import saved, table
from eventlens.llm.tokens import PartStore
from eventlens.llm.words import mix, pieces
from eventlens.session import scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
MAGIC = b"TOKIDX01"
_HEADER = struct.Struct("<8sIIII")
_U = np.uint64


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    salt = _U((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    return (mix(keys + salt) % _U(size)).astype(np.int64)


class PerfectHash:
    """Numbers n distinct 64-bit keys from 0 to n - 1.

    Each level has a bit array. Keys that hit a bit alone set it; the others go
    to the next level. A key's number is the count of bits set before its own.
    """

    def __init__(self, sizes: list[int], bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.before = np.concatenate([[0], np.cumsum(bits)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(keys):
            size = 2 * len(keys) + 1
            at = _slots(keys, len(sizes), size)
            hits = np.bincount(at, minlength=size)
            levels.append(hits == 1)
            sizes.append(size)
            keys = keys[hits[at] != 1]
        return cls(sizes, np.concatenate(levels) if levels else np.zeros(0, bool))

    def number(self, keys: np.ndarray) -> np.ndarray:
        """-1 for keys that no level holds; other foreign keys get some document's number."""
        out, base = np.full(len(keys), -1, np.int64), 0
        for level, size in enumerate(self.sizes):
            at = base + _slots(keys, level, size)
            hit = (out < 0) & self.bits[at]
            out[hit] = self.before[at[hit]]
            base += size
        return out


def _prints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ _U(0xD6E8FEB86659FD93)) >> _U(32)).astype(np.uint32)


def shard_bytes(keys: np.ndarray, ids: list[np.ndarray], width: int) -> bytes:
    """The file of one shard, for distinct keys and their ids in order."""
    hashed = PerfectHash.build(keys)
    number = hashed.number(keys)
    prints, order = np.zeros(len(keys), np.uint32), np.zeros(len(keys), np.int64)
    prints[number], order[number] = _prints(keys), np.arange(len(keys))
    places = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int64)
    bits = np.packbits(hashed.bits, bitorder="little")
    return b"".join([_HEADER.pack(MAGIC, width, len(keys), len(hashed.sizes), len(bits)),
                     np.array(hashed.sizes, "<u8").tobytes(), bits.tobytes(), prints.astype("<u4").tobytes(),
                     order.astype("<u4").tobytes(), places.astype("<u8").tobytes(),
                     *(x.astype(f"<u{width}").tobytes() for x in ids)])


class Shard:
    """Keyed access to the ids in one shard file."""

    def __init__(self, data: bytes):
        magic, self.width, n, levels, n_bits = _HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token file")
        at = _HEADER.size

        def take(kind: str, count: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(data, kind, count, at)
            at += found.nbytes
            return found

        sizes = take("<u8", levels).tolist()
        bits = np.unpackbits(take("u1", n_bits), bitorder="little")[:sum(sizes)].astype(bool)
        self.hash, self.prints, self.order = PerfectHash(sizes, bits), take("<u4", n), take("<u4", n)
        self.places = take("<u8", n + 1).astype(np.int64)
        self.ids = np.frombuffer(data, f"<u{self.width}", offset=at)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's document, by its place in the file; -1 for keys that the file doesn't hold."""
        number = self.hash.number(keys)
        known = number >= 0
        known[known] = self.prints[number[known]] == _prints(keys[known])
        found = np.full(len(keys), -1, np.int64)
        found[known] = self.order[number[known]]
        return found

    def __getitem__(self, document: int) -> np.ndarray:
        return self.ids[self.places[document]:self.places[document + 1]]


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


@lru_cache(2)
def _ids(path: str, width: int) -> PartStore:
    return PartStore(path, lambda ids: np.array(ids, f"<u{width}").tobytes())


def write_token_files(documents: DataFrame, path: str, tokenizer: str, width: int = 2, end_id: int = END_ID) -> DataFrame:
    """Write the ids of all documents to shard files under ``path``, in ascending doc_id order.

    Each document's ids end with ``end_id``. Rows with equal doc_id stand side
    by side, a null doc_id comes first, and a null text counts as empty.
    Returns the catalogue: shard, file, doc_id, key and n_tokens of each row in
    the files. A task that is run again writes a new file, and the catalogue
    names the file of the attempt that counted.
    """
    spark = documents.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tie = F.xxhash64("text").alias("tie")
    ordered = (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", tie)
               .repartitionByRange(partitions, "doc_id", "tie").sortWithinPartitions("doc_id", "tie")
               .select("doc_id", "text", F.spark_partition_id().alias("shard")))

    def write(batches):
        doc_ids, ids, shard = [], [], 0
        for batch in pieces(batches):
            shard = batch.column("shard")[0].as_py()
            doc_ids += batch.column("doc_id").to_pylist()
            ids += [np.frombuffer(b"".join(p), f"<u{width}") for p in _ids(tokenizer, width).look_up(batch.column("text").to_pylist())]
        if not doc_ids:
            return
        end = np.array([end_id], f"<u{width}")
        ids = [np.concatenate([x, end]) for x in ids]
        # Rows with equal doc_id get keys of their own by their number among them.
        number, seen = np.zeros(len(doc_ids), _U), {}
        for i, doc_id in enumerate(doc_ids):
            number[i] = seen[doc_id] = seen.get(doc_id, -1) + 1
        known = np.array([x if x is not None else -1 for x in doc_ids], np.int64).astype(_U)
        keys = mix(known + mix(number * _U(2) + np.array([x is None for x in doc_ids]).astype(_U)))
        where, folder = _open(path)
        name = f"{folder}/ids-{shard:05d}-{uuid.uuid4().hex}.bin"
        where.create_dir(folder, recursive=True)
        with where.open_output_stream(name) as out:
            out.write(shard_bytes(keys, ids, width))
        yield pa.RecordBatch.from_arrays(
            [pa.array([shard] * len(keys), pa.int32()), pa.array([os.path.basename(name)] * len(keys)),
             pa.array(doc_ids, pa.int64()), pa.array(keys.astype(np.int64)), pa.array([len(x) for x in ids], pa.int64())],
            ["shard", "file", "doc_id", "key", "n_tokens"])

    return saved(ordered.mapInArrow(write, "shard int, file string, doc_id bigint, key bigint, n_tokens bigint"), "token-catalogue")


def read_documents(keys: DataFrame, path: str) -> DataFrame:
    """Place, length and checksum of each document's ids, read from the files by key.

    ``keys`` has file, doc_id and key. The place counts the ids before the
    document in its file.
    """

    def read(batches):
        name, shard = None, None
        for batch in batches:
            files = np.array(batch.column("file").to_pylist(), object)
            cuts = [0, *(np.flatnonzero(files[1:] != files[:-1]) + 1).tolist(), len(files)] if len(files) else [0]
            for a, b in zip(cuts, cuts[1:]):
                if files[a] != name:
                    name = files[a]
                    where, folder = _open(path)
                    with where.open_input_stream(f"{folder}/{name}") as source:
                        shard = Shard(source.read())
                part = batch.slice(a, b - a)
                found = shard.find(part.column("key").to_numpy().astype(_U))
                ids = [shard[i] for i in found]
                yield pa.RecordBatch.from_arrays(
                    [part.column("file"), part.column("doc_id"), pa.array(shard.places[found]),
                     pa.array([len(x) for x in ids], pa.int64()),
                     pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in ids], pa.int64())],
                    ["file", "doc_id", "place", "n_tokens", "ids_crc32"])

    return keys.select("file", "doc_id", "key").repartition("file").sortWithinPartitions("file").mapInArrow(
        read, "file string, doc_id bigint, place bigint, n_tokens bigint, ids_crc32 bigint")


def token_file_contents(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Write all documents' ids to token files and return what the files say about each document."""
    path = scratch_path(spark, "token-files")
    tokenizer = os.path.join(folder or os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)
    catalogue = write_token_files(table(spark, base, "documents"), path, tokenizer)
    files = catalogue.groupBy("shard", "file").agg(F.sum("n_tokens").alias("ids"))
    before = files.select("file", (F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")).alias("before"))
    return read_documents(catalogue, path).join(before, "file").select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
