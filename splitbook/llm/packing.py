"""Packing documents into training sequences of a fixed length.

Documents keep their order. Each run of them is cut into windows of at most
``length`` tokens at the end of a document or sentence where possible. Dynamic
programming finds the cuts with the least padding plus penalties for cutting a
document, or worse, a sentence; the best earlier cut for each place comes from a
monotone queue, so the work is linear in the number of places.

What is left at the end of a run becomes sequences whose length is a power of
two, which need no padding.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from splitbook.llm.tokens import documents_with_text, encoded_texts, worker_encoder

LENGTH = 4096
#: Padding tokens that a cut after a sentence, and one within a sentence, is worth.
SENTENCE_CUT, WORD_CUT = 4, 48
#: The longest stretch without a place to cut at.
STRIDE = 128
#: Tokens that are planned at once.
RUN = 1 << 20

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def best_cuts(places: list[int], penalties: list[int], length: int = LENGTH) -> tuple[list[int], list[int]]:
    """For each place the least cost of windows that end there, and the place where its last window starts.

    ``places`` ascend from 0 in steps of at most ``length``. A window costs its
    padding and the penalty of its end.
    """
    cost, back = [0], [0]
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # cost plus place, ascending, and the place's number
    for j in range(1, len(places)):
        place = places[j]
        while places[queue[0][1]] < place - length:
            queue.popleft()
        key, i = queue[0]
        key += length + penalties[j]
        cost.append(key - place)
        back.append(i)
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    return cost, back


def windows(ends: np.ndarray, sentences: np.ndarray, length: int = LENGTH) -> list[int]:
    """Where to cut a run of tokens; ``ends`` are the ends of its documents, ``sentences`` those of sentences."""
    total = int(ends[-1])
    places = np.unique(np.concatenate([[0], ends, sentences]))
    gaps = np.flatnonzero(np.diff(places) > STRIDE)
    filled = [np.arange(places[g] + STRIDE, places[g + 1], STRIDE) for g in gaps]
    places = np.unique(np.concatenate([places, *filled]))
    penalties = np.full(len(places), WORD_CUT)
    penalties[np.isin(places, sentences)] = SENTENCE_CUT
    penalties[np.isin(places, ends)] = 0
    cost, back = best_cuts(places.tolist(), penalties.tolist(), length)
    # The rest after the last window is cut into powers of two; a full rest is a window itself.
    first = int(np.searchsorted(places, total - length, "right"))
    rest = [(cost[j] + WORD_CUT * (total - int(places[j])).bit_count(), j) for j in range(first, len(places))]
    j = min(rest)[1] if rest else len(places) - 1
    cuts, at = [], j
    while at:
        cuts.append(int(places[at]))
        at = back[at]
    cuts.reverse()
    done = cuts[-1] if cuts else 0
    for bit in reversed(range((total - done).bit_length())):
        if (total - done) >> bit & 1:
            done += 1 << bit
            cuts.append(done)
    return cuts


def sentence_ends(tokenizer) -> list[int]:
    """Ids of the tokens that close a sentence."""
    return [i for token, i in tokenizer.get_vocab().items() if re.fullmatch(r"[.!?]+(</w>)?", token)]


def packed(docs: DataFrame, tokenizer_file: str, end_id: int, length: int = LENGTH, run_tokens: int = RUN) -> DataFrame:
    """One row for each piece of a document: its token ids and its place in a sequence.

    ``start`` and ``length`` place the piece in its document, ``offset`` in its
    sequence, and ``ids`` holds it as little-endian 32-bit integers. Every document
    ends with ``end_id``; a null or empty text is that id alone. Documents are packed
    in the order they are stored in, and repeated rows are packed again.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_file)
        closing = np.zeros(encoder.tokenizer.get_vocab_size() + 1, bool)
        closing[sentence_ends(encoder.tokenizer)] = True
        sequence = TaskContext.get().partitionId() << 32

        def planned(doc_ids: list, texts: list[bytes]) -> pa.RecordBatch:
            nonlocal sequence
            ids = np.frombuffer(b"".join(texts), encoder.dtype)
            ends = np.cumsum([len(t) for t in texts]) // encoder.dtype.itemsize
            data = ids.astype("<u4").tobytes()
            rows, doc, at = [], 0, 0
            for cut in windows(ends, np.flatnonzero(closing[ids]) + 1, length):
                opened = at
                while at < cut:
                    begin = int(ends[doc - 1]) if doc else 0
                    end = min(cut, int(ends[doc]))
                    rows.append((doc_ids[doc], at - begin, end - at, data[4 * at : 4 * end], int(ends[doc]) - begin, sequence, at - opened))
                    at = end
                    doc += end == ends[doc]
                sequence += 1
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        doc_ids, texts, size = [], [], 0
        for batch in batches:
            keys = batch.column("doc_id").to_pylist()
            for i, ids in encoded_texts(batch, "text", tokenizer_file, end_id):
                doc_ids.append(keys[i])
                texts.append(ids)
                size += len(ids)
                if size >= run_tokens * encoder.dtype.itemsize:
                    yield planned(doc_ids, texts)
                    doc_ids, texts, size = [], [], 0
        if doc_ids:
            yield planned(doc_ids, texts)

    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [pa.binary() if n == "ids" else pa.int64() for n in names]
    return documents_with_text(docs).mapInArrow(pack, SCHEMA)
