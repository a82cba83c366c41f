"""Near-duplicate groups by SimHash.

A document's fingerprint has a bit set where more than half of the hashes of
its word shingles have it set. Documents whose fingerprints differ in few bits
are linked, and linked documents form groups.

Fingerprints are compared exactly, in tiles: an exclusive-or of a tile of rows
with a tile of columns and a count of the bits that remain. Tiles are cut from
fingerprints sorted by their own number of set bits, and a pair of tiles whose
numbers differ by more than the radius is skipped.

Two fingerprints that differ in at most ``radius`` bits agree in at least one
of ``radius + 1`` bands of bits, so only fingerprints that share a band are
laid into the same tiles. This loses no link. A band value that many
fingerprints share is split into blocks, and each pair of blocks is compared in
a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitbook.functions.graph import connected_components
from splitbook.llm.frames import map_batches, stored, without_rows
from splitbook.llm.tokens import documents_with_text

SHINGLE_WORDS = 4
RADIUS = 4
TILE = 1024
#: Fingerprints of one band value that a single task compares.
BLOCK = 20_000


def fingerprint(text: str | None, words_each: int = SHINGLE_WORDS) -> int:
    """SimHash of a text; 0 without a word. Words are parted by ASCII white space, A-Z lower-cased."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(words_each))) if len(words) > words_each else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, 42) for s in map(b" ".join, shingles)], "<u8")
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):  # long texts a part at a time
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_each: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fp`` (the fingerprint's bits as a long) of every document; a null text has no words."""

    def work(batch: pa.RecordBatch) -> dict:
        found = [fingerprint(t.as_py(), words_each) for t in batch.column("text")]
        return {"doc_id": batch.column("doc_id"), "fp": pa.array(np.array(found, np.uint64).view(np.int64))}

    return map_batches(documents_with_text(docs), work, "doc_id long, fp long")


def tile_links(fps: np.ndarray, radius: int = RADIUS, tile: int = TILE) -> np.ndarray:
    """For each of the distinct ``fps``, the smallest member of its linked group among them."""
    order = np.argsort(np.bitwise_count(fps), kind="stable")
    rows = fps[order]
    ones = np.bitwise_count(rows).astype(np.int64)
    parent = np.arange(len(rows))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for a in range(0, len(rows), tile):
        last = ones[min(a + tile, len(rows)) - 1]
        for b in range(a, len(rows), tile):
            if ones[b] - last > radius:
                break  # later tiles have more set bits still
            near = np.bitwise_count(rows[a : a + tile, None] ^ rows[None, b : b + tile]) <= radius
            i, j = np.nonzero(near)
            i, j = i + a, j + b
            open_links = (i < j) & (parent[i] != parent[j])
            for x, y in zip(i[open_links].tolist(), j[open_links].tolist()):
                x, y = root(x), root(y)
                if x != y:
                    parent[max(x, y)] = min(x, y)
            while not np.array_equal(parent, up := parent[parent]):  # so that most later links are seen to be closed
                parent[:] = up
    smallest = np.full(len(rows), np.iinfo(np.int64).max)
    np.minimum.at(smallest, parent, rows.view(np.int64))
    out = np.empty(len(rows), np.int64)
    out[order] = smallest[parent]
    return out


def _band(fp, k: int, bands: int):
    """Bits of band ``k``, marked with its number."""
    low, high = 64 * k // bands, 64 * (k + 1) // bands
    return F.shiftrightunsigned(fp, low).bitwiseAND(F.lit((1 << (high - low)) - 1)) * bands + k


def fingerprint_links(distinct: DataFrame, radius: int = RADIUS, block: int = BLOCK) -> DataFrame:
    """Edges ``src, dst`` between the distinct ``fp``, enough to connect every two within ``radius`` bits."""
    bands = radius + 1
    keyed = distinct.select("fp", F.explode(F.array(*[_band(F.col("fp"), k, bands) for k in range(bands)])).alias("band"))
    # Band values above one block are few; the others need no entry here.
    large = (
        keyed.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > block)
        .select("band", F.ceil(F.col("n") / block).cast("int").alias("blocks"))
    )
    placed = (
        keyed.join(large, "band", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("own", F.pmod(F.xxhash64("fp"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("fp", "band", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compared(fps: np.ndarray, cuts: np.ndarray) -> pa.RecordBatch:
            src, dst = [], []
            for group in np.split(fps, cuts):
                if len(group) > 1:
                    low = tile_links(group.view(np.uint64), radius)
                    linked = low != group
                    src.append(low[linked])
                    dst.append(group[linked])
            none = [np.empty(0, np.int64)]
            return pa.RecordBatch.from_pydict({"src": np.concatenate(src or none), "dst": np.concatenate(dst or none)})

        held = np.empty((4, 0), np.int64)
        for batch in batches:
            held = np.hstack([held, np.array([batch.column(c).to_numpy() for c in ("fp", "band", "a", "b")])])
            cuts = np.flatnonzero((held[1:, 1:] != held[1:, :-1]).any(axis=0)) + 1
            if len(cuts):  # the last group may go on in the next batch
                yield compared(held[0, : cuts[-1]], cuts[:-1])
                held = held[:, cuts[-1] :]
        yield compared(held[0], np.empty(0, np.int64))

    grouped = placed.repartition("band", "a", "b").sortWithinPartitions("band", "a", "b")
    return grouped.mapInArrow(run, "src long, dst long")


def near_duplicate_groups(docs: DataFrame, words_each: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs`` (``doc_id, text``).

    ``fingerprint`` has 16 hexadecimal digits and ``component_id`` is the smallest
    doc_id of the group. Null, empty and blank texts have fingerprint zero and
    are linked like any other. Rows that repeat a doc_id stay rows of the result;
    a null doc_id names a group only if no other member has an id.
    """
    prints = stored(fingerprints(docs, words_each), "fingerprints")
    named = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(named.select("fp"), radius))
    labelled = named.join(groups, named["fp"] == groups["node"], "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component")
    )
    # Written first, so that the join on the component can split a large one.
    names = stored(labelled.groupBy("component").agg(F.min("first_id").alias("component_id")), "component-names")
    by_print = labelled.join(names, "component").select("fp", "component_id")
    return prints.join(by_print, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, words_each: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one row left of each group, whatever the rows' ids."""

    def copies(rows: DataFrame) -> DataFrame:
        return near_duplicate_groups(rows, words_each, radius).filter(F.col("doc_id") != F.col("component_id"))

    return without_rows(docs, copies)
