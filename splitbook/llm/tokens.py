"""Token ids of whole texts, with a word cache in front of the tokenizer.

Byte-pair encoding never merges across the start of a single space or line
feed between two other characters, so a text's ids are those of its pieces
(`` word`` or ``\\nword``) one after another. Natural text repeats its words, so
most pieces come from the cache. A text with a run of white space has no such
cut inside the run and is encoded whole.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitbook.llm.frames import process_state

SPACE_RUN = re.compile(r"\s\s")
#: Stands between pieces that are encoded as one text; a piece that holds it or ends in white space is encoded alone.
MARK = " \x01"
#: Pieces kept at once, about 400 MB; when they are reached the cache starts anew.
CACHED_PIECES = 2_000_000


class CachedEncoder:
    """Ids of texts as little-endian bytes, two per id where the vocabulary allows it."""

    def __init__(self, path: str, cached: int = CACHED_PIECES):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # special tokens spelled out in a text are ordinary text
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.cached = cached
        self.pieces: dict[str, bytes] = {}
        self.mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids

    def plain(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array(self.dtype.char, e.ids).tobytes() for e in found]

    def plain_pieces(self, pieces: list[str], joined: int = 64) -> dict[str, bytes]:
        """The ids of each piece. Most are encoded as parts of one text, which spares the cost of a call for each."""
        single, rest = [], []
        for piece in pieces:
            (single if piece[-1].isspace() or MARK[-1] in piece else rest).append(piece)
        groups = [rest[i : i + joined] for i in range(0, len(rest), joined)]
        found, size = {}, self.dtype.itemsize
        for group, ids in zip(groups, self.plain([MARK.join([*g, ""]) for g in groups])):
            marks = np.flatnonzero(np.frombuffer(ids, self.dtype) == self.mark[-1]).tolist()
            if len(marks) != len(group):  # a vocabulary without the mark
                single += group
                continue
            start = 0
            for piece, mark in zip(group, marks):
                found[piece] = ids[start : (mark + 1 - len(self.mark)) * size]
                start = (mark + 1) * size
        found.update(zip(single, self.plain(single)))
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        if len(self.pieces) > self.cached:
            self.pieces.clear()
        out: list = [None] * len(texts)
        whole = [i for i, t in enumerate(texts) if SPACE_RUN.search(t)]
        for i, ids in zip(whole, self.plain([texts[i] for i in whole])):
            out[i] = ids
        heads, missing, open_texts = [], {}, []
        for i, text in enumerate(texts):
            if out[i] is not None:
                continue
            parts = text.replace("\n", " \n").split(" ")
            heads.append(parts[0])
            ids = list(map(self.pieces.get, parts))
            ids[0] = b""
            gaps, at = [], 0
            try:
                while True:
                    at = ids.index(None, at)
                    gaps.append((at, parts[at]))
                    missing[parts[at]] = None
                    at += 1
            except ValueError:
                open_texts.append((i, ids, gaps))
        new = {p if p[:1] == "\n" else " " + p: p for p in missing}
        self.pieces.update((new[p], ids) for p, ids in self.plain_pieces(list(new)).items())
        for (i, ids, gaps), head in zip(open_texts, self.plain(heads)):
            ids[0] = head
            for at, piece in gaps:
                ids[at] = self.pieces[piece]
            out[i] = b"".join(ids)
        return out


def worker_encoder(path: str) -> CachedEncoder:
    """This worker process's encoder for the tokenizer file ``path``."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    kept = process_state()
    if path not in kept:
        kept[path] = CachedEncoder(path)
    return kept[path]


def encoded_texts(batch: pa.RecordBatch, column: str, path: str, end_id: int, group: int = 256) -> Iterator[tuple[int, bytes]]:
    """Row number and ids (closed by ``end_id``) of each text of a batch; a null text is empty."""
    encoder = worker_encoder(path)
    end = np.array([end_id], encoder.dtype).tobytes()
    for start in range(0, batch.num_rows, group):
        texts = [t or "" for t in batch.column(column).slice(start, group).to_pylist()]
        for i, ids in enumerate(encoder.encode(texts)):
            yield start + i, ids + end


def documents_with_text(docs: DataFrame, *more: str) -> DataFrame:
    """The columns an operator works on, whatever else the table holds."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *more)
