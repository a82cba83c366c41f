"""Fill-in-the-middle training texts, from texts kept as seekable compressed frames.

A text is stored as independent zstandard frames with the number of code points
before each. A span is read by decompressing only the frames that it touches, and
a whole text is hashed frame by frame, so no step after framing holds a long text
at once. Two cuts, drawn from the document's id, split a text into prefix, middle
and suffix, which are written in the order a model learns to fill the middle in::

    psm    <P>prefix<S>suffix<M>middle
    spm    <S>suffix<P>prefix<M>middle
    plain  the text unchanged

Texts that are empty or contain one of the marks stay plain, so every output can
be turned back into its text. A null text counts as empty and a null id as no
digits; repeated rows give repeated results; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from splitbook.llm.frames import map_batches, stored
from splitbook.llm.tokens import documents_with_text

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
FRAME_CHARS = 1 << 16
FRAMED = "doc_id long, n long, marked boolean, starts array<long>, frames array<binary>"
FILLED = (
    "doc_id long, n long, form string, prefix_chars long, middle_chars long, "
    "output_starts array<long>, output_frames array<binary>"
)


@dataclass
class FramedText:
    """A text as compressed frames; ``starts`` has the code points before each frame and, last, in all."""

    starts: list[int]
    frames: list[bytes]

    @classmethod
    def of(cls, pieces: Iterable[str], frame_chars: int = FRAME_CHARS) -> FramedText:
        """Frames of at most ``frame_chars`` code points from a text that comes in pieces."""
        compress = zstandard.ZstdCompressor(level=1).compress
        starts, frames, held, size = [0], [], [], 0

        def close() -> None:
            frames.append(compress("".join(held).encode()))
            starts.append(starts[-1] + size)
            held.clear()

        for piece in pieces:
            at = 0
            while at < len(piece):
                part = piece[at : at + frame_chars - size]
                held.append(part)
                at, size = at + len(part), size + len(part)
                if size == frame_chars:
                    close()
                    size = 0
        if size:
            close()
        return cls(starts, frames)

    def __len__(self) -> int:
        return self.starts[-1]

    def read(self, start: int = 0, stop: int | None = None) -> Iterator[str]:
        """Code points ``start`` to ``stop`` in pieces; other frames stay compressed."""
        stop = len(self) if stop is None else stop
        decompress = zstandard.ZstdDecompressor().decompress
        frame = bisect_right(self.starts, start) - 1
        while start < stop:
            first, end = self.starts[frame], min(self.starts[frame + 1], stop)
            yield decompress(self.frames[frame]).decode()[start - first : end - first]
            start, frame = end, frame + 1

    def find(self, mark: str, start: int = 0) -> int:
        """Where ``mark`` first stands at or after ``start``; -1 if nowhere. A mark may lie across frames."""
        tail, before = "", start
        for piece in self.read(start):
            piece = tail + piece
            at = piece.find(mark)
            if at >= 0:
                return before + at
            tail = piece[len(piece) - len(mark) + 1 :] if len(piece) >= len(mark) else piece
            before += len(piece) - len(tail)
        return -1

    def sha256(self) -> str:
        return _sha256(self.read())


def _sha256(pieces: Iterable[str]) -> str:
    digest = hashlib.sha256()
    for piece in pieces:
        digest.update(piece.encode())
    return digest.hexdigest()


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers below 2**32 that depend on the id and the seed only."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def rearranged(text: FramedText, form: str, start: int, stop: int) -> Iterator[str]:
    """The output text in pieces; ``start`` and ``stop`` bound the middle."""
    if form == "plain":
        yield from text.read()
        return
    prefix, suffix = (PREFIX, 0, start), (SUFFIX, stop, len(text))
    for mark, a, b in (*((prefix, suffix) if form == "psm" else (suffix, prefix)), (MIDDLE, start, stop)):
        yield mark
        yield from text.read(a, b)


def restored(output: FramedText, form: str) -> Iterator[str]:
    """The original text in pieces, from an output and its form alone."""
    if form == "plain":
        yield from output.read()
        return
    size = len(PREFIX)
    second = output.find(SUFFIX if form == "psm" else PREFIX, size)
    middle = output.find(MIDDLE, second + size)
    first_part, second_part = (size, second), (second + size, middle)
    prefix, suffix = (first_part, second_part) if form == "psm" else (second_part, first_part)
    for a, b in (prefix, (middle + size, len(output)), suffix):
        yield from output.read(a, b)


def framed(docs: DataFrame, frame_chars: int = FRAME_CHARS) -> DataFrame:
    """Each text as compressed frames with their cumulative code points (``n`` in all)."""

    def work(batch: pa.RecordBatch) -> dict:
        out = {name: [] for name in ("n", "marked", "starts", "frames")}
        for value in batch.column("text"):
            text = value.as_py() or ""
            frames = FramedText.of([text], frame_chars)
            out["n"].append(len(text))
            out["marked"].append(any(mark in text for mark in MARKS))
            out["starts"].append(frames.starts)
            out["frames"].append(frames.frames)
        return {
            "doc_id": batch.column("doc_id"),
            "n": pa.array(out["n"], pa.int64()),
            "marked": pa.array(out["marked"], pa.bool_()),
            "starts": pa.array(out["starts"], pa.list_(pa.int64())),
            "frames": pa.array(out["frames"], pa.list_(pa.binary())),
        }

    return map_batches(documents_with_text(docs), work, FRAMED)


def filled(frames: DataFrame, plain_percent: int = 10, spm_percent: int = 20, seed: int = 1) -> DataFrame:
    """Framed texts rearranged for filling the middle; the output texts are framed again.

    ``plain_percent`` of the texts stay as they are, and ``spm_percent`` of the others
    have the suffix first. Counts of prefix and middle are null for plain texts.
    """

    def work(batch: pa.RecordBatch) -> dict:
        rows = []
        for row in batch.to_pylist():
            text = FramedText(row["starts"], row["frames"])
            n = len(text)
            cut_a, cut_b, plain, order = draws(row["doc_id"], seed)
            start, stop = sorted((cut_a % (n + 1), cut_b % (n + 1)))
            if not n or row["marked"] or plain % 100 >= 100 - plain_percent:
                form = "plain"
            else:
                form = "spm" if order % 100 < spm_percent else "psm"
            output = FramedText.of(rearranged(text, form, start, stop))
            counts = (None, None) if form == "plain" else (start, stop - start)
            rows.append((form, *counts, output.starts, output.frames))
        form, prefix, middle, starts, out = zip(*rows)
        return {
            "doc_id": batch.column("doc_id"),
            "n": batch.column("n"),
            "form": pa.array(form, pa.string()),
            "prefix_chars": pa.array(prefix, pa.int64()),
            "middle_chars": pa.array(middle, pa.int64()),
            "output_starts": pa.array(starts, pa.list_(pa.int64())),
            "output_frames": pa.array(out, pa.list_(pa.binary())),
        }

    return map_batches(frames, work, FILLED)


def digests(outputs: DataFrame) -> DataFrame:
    """SHA-256 of each output and of the text restored from it, streamed frame by frame."""
    kept = ["doc_id", "n", "form", "prefix_chars", "middle_chars"]

    def work(batch: pa.RecordBatch) -> dict:
        made, back = [], []
        for form, starts, frames in zip(*(batch.column(c).to_pylist() for c in ("form", "output_starts", "output_frames"))):
            output = FramedText(starts, frames)
            made.append(output.sha256())
            back.append(_sha256(restored(output, form)))
        return {c: batch.column(c) for c in kept} | {"output_sha256": pa.array(made), "restored_sha256": pa.array(back)}

    columns = "doc_id long, n long, form string, prefix_chars long, middle_chars long"
    return map_batches(outputs, work, f"{columns}, output_sha256 string, restored_sha256 string")


def fill_in_middle(docs: DataFrame, **options) -> DataFrame:
    """Texts of ``docs`` rearranged for filling the middle, by way of a stored table of frames."""
    return filled(stored(framed(docs), "text-frames"), **options)
