"""Token ids in binary shards, with constant-time access by document key.

A store is a folder of shards in ascending key order. A shard has two files:

* ``<name>.ids``: the ids of its documents one after another, as little-endian
  integers of two bytes, or four for a vocabulary beyond 65,536.
* ``<name>.idx``: a minimal perfect hash of its keys. The slot of a key holds a
  fingerprint, which tells whether the key is there at all, the number of the
  key's first document, and how many documents share the key; ``offsets`` has
  where each document starts.

The table ``shards`` lists the files that count. A task that is repeated after a
failure writes new files, and only those of the attempt that Spark accepts are
listed. Files are written and read through pyarrow's file systems, so a folder
can lie on any storage those reach from every executor.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from splitbook.llm.tokens import encoded_texts, worker_encoder

NO_KEY = -(1 << 63)
SHARDS = "shard string, first_key long, last_key long, documents long, tokens long, id_bytes int"


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it; Spark's ``s3a`` is plain ``s3`` here."""
    local = re.match(r"file:/+", folder)
    return fs.FileSystem.from_uri("/" + folder[local.end() :] if local else re.sub(r"^s3[an]:", "s3:", folder))


def mixed(keys: np.ndarray, turn: int) -> np.ndarray:
    """Well-spread 64-bit hash, another for each ``turn``; different keys have different hashes."""
    z = keys.astype(np.uint64) + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        z = (z ^ (z >> np.uint64(shift))) * np.uint64(factor)
    return z ^ (z >> np.uint64(31))


@dataclass
class PerfectHash:
    """Numbers n different keys from 0 to n-1 in about four bits per key.

    Keys are hashed into a bit table; those alone on their bit are settled, the
    others go on to the next, smaller table. A key's number is the count of set
    bits before its own.
    """

    sizes: np.ndarray
    bits: np.ndarray
    before: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, room: float = 1.5) -> PerfectHash:
        sizes, tables = [], []
        while len(keys):
            size = -(-int(room * len(keys) + 1) // 64) * 64
            place = (mixed(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(place, minlength=size) == 1
            sizes.append(size)
            tables.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[place]]
        bits = np.concatenate(tables) if tables else np.zeros(0, "<u8")
        return cls(np.array(sizes, np.int64), bits, np.cumsum(np.bitwise_count(bits), dtype=np.int64) - np.bitwise_count(bits))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; -1, or another key's number, for a key that is not in the set."""
        out = np.full(len(keys), -1, np.int64)
        left, base = np.arange(len(keys)), 0
        for turn, size in enumerate(self.sizes.tolist()):
            place = base + (mixed(keys[left], turn) % np.uint64(size)).astype(np.int64)
            word, bit = self.bits[place >> 6], (place & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) > 0
            below = word & ((np.uint64(1) << bit) - np.uint64(1))
            out[left[hit]] = (self.before[place >> 6] + np.bitwise_count(below))[hit]
            left, base = left[~hit], base + size
        return out


def index_file(keys: np.ndarray, sizes: np.ndarray) -> bytes:
    """Index of documents with these ascending keys and numbers of tokens."""
    distinct, first, copies = np.unique(keys, return_index=True, return_counts=True)
    table = PerfectHash.of(distinct)
    slot = table.numbers(distinct)
    found = {"fingerprint": mixed(distinct, -2) >> np.uint64(32), "first": first, "copies": copies}
    for name, values in found.items():
        placed = np.empty(len(distinct), np.uint32)
        placed[slot] = values
        found[name] = placed
    out = io.BytesIO()
    np.savez(out, sizes=table.sizes, bits=table.bits, before=table.before, offsets=np.concatenate([[0], np.cumsum(sizes)]), **found)
    return out.getvalue()


class Shard:
    """An open shard."""

    def __init__(self, folder: str, name: str, id_bytes: int):
        files, path = file_system(folder)
        self.ids = files.open_input_file(f"{path}/{name}.ids")
        self.dtype = np.dtype(f"<u{id_bytes}")
        with files.open_input_file(f"{path}/{name}.idx") as f:
            self.index = dict(np.load(io.BytesIO(f.read())))
        self.table = PerfectHash(*(self.index[k] for k in ("sizes", "bits", "before")))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each key the number of its first document and how many there are; 0 for an unknown key."""
        slot = self.table.numbers(keys)
        known = (slot >= 0) & (self.index["fingerprint"][slot] == mixed(keys, -2) >> np.uint64(32))
        return self.index["first"][slot].astype(np.int64), self.index["copies"][slot].astype(np.int64) * known

    def read(self, document: int) -> tuple[int, np.ndarray]:
        """Where a document's ids start in the shard, and the ids."""
        start, end = self.index["offsets"][document : document + 2].tolist()
        size = self.dtype.itemsize
        return start, np.frombuffer(self.ids.read_at((end - start) * size, start * size), self.dtype)


def _key() -> Column:
    """Documents without an id have the lowest key."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_KEY)).alias("key")


def write_store(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Write the ids of every row of ``docs`` (``doc_id, text``) to ``folder``, a new one, in ascending doc_id order.

    ``end_id`` closes each document; a null or empty text is that id alone.
    Documents without a doc_id come first, repeated doc_ids follow each other.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, keys, sizes = uuid.uuid4().hex, [], []
        files, path = file_system(folder)
        encoder = worker_encoder(tokenizer_file)
        out = None
        for batch in batches:
            if out is None and batch.num_rows:
                files.create_dir(path, recursive=True)
                out = files.open_output_stream(f"{path}/{name}.ids")
            keys += batch.column("key").to_pylist()
            for _, ids in encoded_texts(batch, "text", tokenizer_file, end_id):
                out.write(ids)
                sizes.append(len(ids) // encoder.dtype.itemsize)
        if out is not None:
            out.close()
            with files.open_output_stream(f"{path}/{name}.idx") as index:
                index.write(index_file(np.array(keys, np.int64), np.array(sizes, np.int64)))
            row = (name, keys[0], keys[-1], len(keys), sum(sizes), encoder.dtype.itemsize)
            yield pa.RecordBatch.from_pylist([dict(zip(("shard", "first_key", "last_key", "documents", "tokens", "id_bytes"), row))], kinds)

    kinds = pa.schema([("shard", pa.string()), *((c, pa.int64()) for c in ("first_key", "last_key", "documents", "tokens")), ("id_bytes", pa.int32())])
    ordered = docs.select(_key(), F.col("text").cast("string").alias("text")).repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInArrow(write, SHARDS).write.parquet(f"{folder}/shards")


def read_store(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of the documents with the given ``doc_id``, looked up in the shards' indexes.

    ``start`` counts the ids of all documents before it in the store and ``ids`` holds
    little-endian 32-bit integers. A key that is asked for repeatedly is read once, one
    that the store lacks gives no row, and one that several documents share gives a row for each.
    """
    shards = sorted(spark.read.schema(SHARDS).parquet(f"{folder}/shards").collect(), key=lambda r: r["first_key"])
    starts = np.cumsum([0, *(r["tokens"] for r in shards)])
    lowest = np.array([r["first_key"] for r in shards], np.int64)
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, opened = None, -1
        for batch in batches:
            asked = batch.column("key").to_numpy()
            place = np.searchsorted(lowest, asked, "right") - 1
            for number in np.unique(place[place >= 0]).tolist():
                if number != opened:
                    shard, opened = Shard(folder, shards[number]["shard"], shards[number]["id_bytes"]), number
                own = asked[place == number]
                rows, size = [], 0
                for key, first, copies in zip(own.tolist(), *(x.tolist() for x in shard.find(own))):
                    for document in range(first, first + copies):
                        start, ids = shard.read(document)
                        rows.append((None if key == NO_KEY else key, int(starts[number]) + start, len(ids), ids.astype("<u4").tobytes()))
                        size += len(ids)
                        if size > 1 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    names = ["doc_id", "start", "n_tokens", "ids"]
    wanted = keys.select(_key()).distinct().repartitionByRange("key").sortWithinPartitions("key")
    return wanted.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
