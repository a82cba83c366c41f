"""Documents that contain benchmark passages, found by latent semantic retrieval.

Every text is cut into overlapping passages, weighted by TF-IDF over the
benchmark's own vocabulary, and long benchmark items into parts of a passage's
length. A randomised singular value decomposition of all passages, with the
benchmark's parts as heavier rows, gives a latent space of fewer dimensions than
there are parts, in which terms that occur together lie close. Passages near a part
in that space are candidates. A candidate counts when the longest common
subsequence of words covers most of the whole item, and most of its answer, within a
stretch of about the item's length, so reworded copies with changed, missing or added
words are found and texts on the same subject are not.

The texts are read once. Afterwards a text is the sequence of its words' numbers
in the benchmark's vocabulary, which holds all that the later steps compare.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from splitbook.llm.frames import map_batches, stored, without_rows
from splitbook.llm.tokens import documents_with_text

WORD = re.compile(r"\w+")
#: Words in a passage; the next one starts halfway.
PASSAGE = 64
#: Least weight of a term against the rarest one's. However often a benchmark passage is copied, its words still
#: count beside rare ones.
LEAST_WEIGHT = 0.25
#: Terms in more than this share of a block's passages are scored by one dense matrix product.
DENSE = 0.02
#: Each benchmark part keeps this share of its squared length in the latent space.
KEPT = 0.75
#: Weight of the benchmark's rows against all others together, so that the latent space keeps each of them.
BENCHMARK_WEIGHT = 10.0
#: Least similarity of a candidate. What a passage holds beside a short item counts up to this many times the item's
#: length, so a few words are found among any others.
NEAR, BESIDE = 0.45, 1.5
MATCHED, MATCHED_ANSWER = 0.8, 0.6
#: Benchmark words searched for at once; tasks hold a square matrix over their vocabulary, 256 MB at most. More are
#: searched for in turns.
ITEM_WORDS = 1 << 15
VOCABULARY = 1 << 13


RESULT = "doc_id long, item_id long, similarity double, matched double, matched_answer double"


@dataclass
class Item:
    item_id: int
    words: list[int]
    answer: list[int]

    def parts(self) -> list[list[int]]:
        """The words in equal parts of a passage's length at most."""
        n = -(-len(self.words) // PASSAGE)
        return [self.words[i * len(self.words) // n : (i + 1) * len(self.words) // n] for i in range(n)]


def turns(rows: list[Row]) -> Iterator[list[Row]]:
    """The benchmark in groups whose vocabulary fits; a longer item is a group of its own."""
    group, words, size = [], set(), 0
    for row in rows:
        own = WORD.findall((row["text"] or "").lower())
        if group and (len(words.union(own)) > VOCABULARY or size + len(own) > ITEM_WORDS):
            yield group
            group, words, size = [], set(), 0
        group.append(row)
        words.update(own)
        size += len(own)
    if group:
        yield group


def benchmark_items(rows: list[Row]) -> tuple[list[Item], dict[str, int]]:
    """The benchmark's passages as numbers of their vocabulary, from 1 on, and that vocabulary.

    The answer is the column ``answer`` if there is one, else what follows the
    last question mark, else the last sentence. Items without a word are left out.
    """
    number: dict[str, int] = defaultdict(lambda: len(number) + 1)
    items = []
    for row in rows:
        text = (row["text"] or "").lower()
        given = row.asDict().get("answer")
        closing = text.rpartition("?")[2] if "?" in text else re.split(r"(?<=[.!])\s", text.strip())[-1]
        words = [number[w] for w in WORD.findall(text)]
        if words:
            items.append(Item(row["item_id"], words, [number[w] for w in WORD.findall((given or closing).lower())]))
    return items, dict(number)


def word_numbers(docs: DataFrame, vocabulary: dict[str, int]) -> DataFrame:
    """``doc_id, words``: every word of every text by its number, 0 outside the vocabulary, as packed integers."""
    kind = _kind(vocabulary)

    def work(batch: pa.RecordBatch) -> dict:
        get = vocabulary.get
        found = []
        for text in batch.column("text"):
            words = WORD.findall((text.as_py() or "").lower())
            found.append(np.fromiter((get(w, 0) for w in words), kind, len(words)).tobytes())
        return {"doc_id": batch.column("doc_id"), "words": pa.array(found, pa.binary())}

    return map_batches(documents_with_text(docs), work, "doc_id long, words binary")


def _kind(vocabulary: dict) -> np.dtype:
    return np.dtype("<u2" if len(vocabulary) < 1 << 16 else "<u4")


def passage_terms(texts: list[np.ndarray], useful: np.ndarray) -> tuple[np.ndarray, ...]:
    """Passage number, term and count of the ``useful`` terms, by passage; then each passage's text and first word."""
    half = PASSAGE // 2
    keys, owner, first = [], [], []
    for i, words in enumerate(texts):
        at = np.flatnonzero(useful[words])
        n = max(1, -(-len(words) // half) - 1)
        own = at // half
        for passage in (own, own - 1):  # each word lies in two passages, but for the first and last half
            inside = (passage >= 0) & (passage < n)
            keys.append((passage[inside] + len(owner)) * len(useful) + words[at[inside]])
        owner += [i] * n
        first += range(0, n * half, half)
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return keys // len(useful), keys % len(useful), counts, np.array(owner), np.array(first)


def _summed(values: np.ndarray, groups: np.ndarray, n: int) -> np.ndarray:
    """Row sums of ``values`` by ascending group number."""
    out = np.zeros((n, *values.shape[1:]), values.dtype)
    if len(groups):
        starts = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
        out[groups[starts]] = np.add.reduceat(values, starts, axis=0)
    return out


def _scores(passage: np.ndarray, term: np.ndarray, value: np.ndarray, near: np.ndarray, n: int) -> np.ndarray:
    """Product of ``n`` sparse rows, given by ascending passage, with ``near``; frequent terms as dense columns."""
    often = np.flatnonzero(np.bincount(term, minlength=len(near)) > DENSE * n)
    column = np.full(len(near), -1)
    column[often] = np.arange(len(often))
    at = column[term]
    dense, rest = at >= 0, at < 0
    rows = np.zeros((n, len(often)), np.float32)
    rows[passage[dense], at[dense]] = value[dense]
    return rows @ near[often] + _summed(value[rest, None] * near[term[rest]], passage[rest], n)


def _weighted(terms: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return ((1 + np.log(counts)) * idf[terms]).astype(np.float32)


def _texts(batches: Iterator[pa.RecordBatch], kind: np.dtype, words: int = 200_000) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and texts, in groups of some hundred thousand words."""
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, data in zip(batch.column("doc_id").to_pylist(), batch.column("words").to_pylist()):
            ids.append(doc_id)
            texts.append(np.frombuffer(data, kind).astype(np.int64))
            size += len(texts[-1])
            if size > words:
                yield ids, texts
                ids, texts, size = [], [], 0
        if ids:
            yield ids, texts


def term_weights(numbers: DataFrame, kind: np.dtype, terms: int) -> np.ndarray:
    """Inverse passage frequency of every term over all texts, never below a share of the largest possible."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(terms + 1, np.int64)  # at 0, where no term is, the number of passages
        for _, texts in _texts(batches, kind):
            _, term, _, owner, _ = passage_terms(texts, np.arange(terms + 1) > 0)
            found += np.bincount(term, minlength=terms + 1)
            found[0] += len(owner)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"term": used, "n": found[used]})

    seen = np.zeros(terms + 1)
    for row in numbers.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        seen[row["term"]] = row["n"]
    passages = max(seen[0], 1.0)
    idf = np.maximum(np.log1p(passages / np.maximum(seen, 1.0)), LEAST_WEIGHT * np.log1p(passages))
    idf[0] = 0
    return idf


def latent_space(numbers: DataFrame, kind: np.dtype, idf: np.ndarray, items: np.ndarray, seed: int = 7) -> np.ndarray:
    """Leading right singular vectors (terms by rank) of all passages and the heavier ``items`` (items by terms).

    With X the matrix of all rows and R a random one, tasks add up their share of
    X'XR, which is all that the randomised decomposition needs from the passages.
    Every second passage is a row; together these hold each word of the corpus once.
    A row has few terms, so a task first sums the products of its pairs of terms, X'X.
    The space has as many dimensions as it takes for each item to keep ``KEPT`` of its
    squared length.
    """
    terms = len(idf)
    width = min(terms, len(items) + 8)

    def test_matrix() -> np.ndarray:
        return np.random.default_rng(seed).standard_normal((terms, width)).astype(np.float32)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random, square = test_matrix(), terms <= VOCABULARY + 1
        products, energy = np.zeros(terms * terms if square else 0, np.float32), 0.0
        total = np.zeros((terms, width), np.float32)
        for _, texts in _texts(batches, kind):
            passage, term, counts, owner, first = passage_terms(texts, idf > 0)
            value = _weighted(term, counts, idf)
            size = np.sqrt(np.bincount(passage, value**2, len(owner))).astype(np.float32)
            once = first[passage] % PASSAGE == 0
            passage, term, value = passage[once], term[once], (value / size[passage])[once]
            energy += float((size > 0).sum())
            if not square:  # a single item with more words than fit
                projected = _scores(passage, term, value, random, len(owner))
                for at in range(0, len(term), 1 << 16):
                    part = slice(at, at + (1 << 16))
                    np.add.at(total, term[part], value[part, None] * projected[passage[part]])
                continue
            np.add.at(products, term * (terms + 1), value**2 / 2)
            apart = 1
            while (same := np.flatnonzero(passage[apart:] == passage[:-apart])).size:  # terms that stand so far apart in a row
                np.add.at(products, term[same] * terms + term[same + apart], value[same] * value[same + apart])
                apart += 1
        if square:
            products = products.reshape(terms, terms)
            total = products @ random + products.T @ random
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_pydict(
            {"term": np.append(used, -1), "image": pa.array([*map(np.ndarray.tobytes, total[used]), np.float32([energy]).tobytes()], pa.binary())}
        )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for term, image in zip(batch.column("term").to_pylist(), batch.column("image").to_pylist()):
                total[term] = total.get(term, 0) + np.frombuffer(image, np.float32).astype(np.float64)
        yield pa.RecordBatch.from_pydict(
            {"term": pa.array(total, pa.int64()), "image": pa.array([v.astype(np.float32).tobytes() for v in total.values()], pa.binary())}
        )

    kinds = "term long, image binary"
    random = test_matrix().astype(np.float64)
    image, energy = np.zeros((terms, width)), 0.0
    for row in numbers.mapInArrow(sketch, kinds).repartition("term").mapInArrow(add, kinds).collect():
        value = np.frombuffer(row["image"], np.float32)
        if row["term"] < 0:
            energy = float(value[0])
        else:
            image[row["term"]] = value
    weight = BENCHMARK_WEIGHT * max(energy, 1.0) / len(items)
    image += weight * (items.T @ (items @ random))
    shift = 1e-6 * np.linalg.norm(image)
    image += shift * random  # keeps the factor below well conditioned
    core = random.T @ image
    factor = np.linalg.cholesky((core + core.T) / 2 + 1e-9 * np.trace(core) * np.eye(width))
    space = np.linalg.svd(np.linalg.solve(factor, image.T).T, full_matrices=False)[0]
    kept = np.cumsum((items @ space) ** 2, axis=1).min(axis=0)
    return space[:, : int(np.searchsorted(kept, KEPT)) + 1]


def common_subsequence(item: list[int], words: list[int]) -> int:
    """Length of the longest common subsequence, a machine word of the item at a time."""
    places: dict[int, int] = defaultdict(int)
    for i, w in enumerate(item):
        places[w] |= 1 << i
    full = (1 << len(item)) - 1
    row = full
    for w in words:
        if w in places:
            hit = row & places[w]
            row = ((row + hit) | (row - hit)) & full
    return len(item) - row.bit_count()


def best_stretch(item: Item, words: list[int]) -> tuple[float, float]:
    """Largest covered share of the item within a stretch of one and a half times its length, and of its answer there."""
    need = MATCHED * len(item.words)
    if common_subsequence(item.words, words) < need:
        return 0.0, 0.0
    length, step = math.ceil(1.5 * len(item.words)), max(1, len(item.words) // 4)
    stretches = [words[i : i + length] for i in range(0, max(1, len(words) - length + step), step)]
    found, stretch = max(((common_subsequence(item.words, s), s) for s in stretches), key=lambda x: x[0])
    answer = common_subsequence(item.answer, stretch) / len(item.answer) if item.answer else 1.0
    return found / len(item.words), answer


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, similarity, matched, matched_answer``: each document and benchmark item found in it.

    ``docs`` needs ``doc_id, text``, ``benchmark`` needs ``item_id, text``. Null and
    empty texts match nothing, an empty benchmark gives an empty result. Rows that
    repeat a doc_id, null included, give one row per item.
    """
    rows = benchmark.select("item_id", "text", *(c for c in ("answer",) if c in benchmark.columns)).collect()
    found = docs.sparkSession.createDataFrame([], RESULT)
    for group in turns(rows):
        items, vocabulary = benchmark_items(group)
        if items:
            found = found.unionByName(_searched(docs, items, vocabulary))
    return found


def _searched(docs: DataFrame, items: list[Item], vocabulary: dict[str, int]) -> DataFrame:
    kind, terms = _kind(vocabulary), len(vocabulary)
    numbers = stored(word_numbers(docs, vocabulary), "benchmark-words")
    idf = term_weights(numbers, kind, terms)
    parts = [(i, part) for i, item in enumerate(items) for part in item.parts()]
    item_of = np.array([i for i, _ in parts])
    rows = np.zeros((len(parts), terms + 1))
    for row, (_, part) in zip(rows, parts):
        term, counts = np.unique(part, return_counts=True)
        row[term] = _weighted(term, counts, idf)
    lengths = np.linalg.norm(rows, axis=1)
    rows /= lengths[:, None]
    space = latent_space(numbers, kind, idf, rows)
    latent = rows @ space
    # Scaled so that a copy of a part has similarity 1, whatever the part lost in the latent space.
    images = (space @ (latent / np.square(latent).sum(axis=1, keepdims=True)).T).astype(np.float32)
    shared = docs.sparkSession.sparkContext.broadcast(images)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near = shared.value
        for ids, texts in _texts(batches, kind):
            passage, term, counts, owner, first = passage_terms(texts, idf > 0)
            value = _weighted(term, counts, idf)
            size = np.sqrt(np.bincount(passage, value**2, len(owner)))
            found: dict[tuple, tuple] = {}
            searched: dict[tuple, int] = {}
            for start in range(0, len(owner), 4096):
                a, b = np.searchsorted(passage, [start, start + 4096])
                score = _scores(passage[a:b] - start, term[a:b], value[a:b], near, min(4096, len(owner) - start))
                score /= np.maximum(np.minimum(size[start : start + 4096, None], BESIDE * lengths), 1e-9)
                for p, part in zip(*np.nonzero(score >= NEAR)):
                    text, at, i = owner[start + p], first[start + p], item_of[part]
                    if at <= searched.get((text, i), -1):
                        continue
                    # One search also covers the copies that reach into the passages of the next item's length.
                    length = len(items[i].words)
                    searched[text, i] = at + length
                    stretch = texts[text][max(0, at - length) : at + PASSAGE + 2 * length].tolist()
                    matched, answer = best_stretch(items[i], stretch)
                    if matched >= MATCHED and answer >= MATCHED_ANSWER:
                        key = (ids[text], items[i].item_id)
                        found[key] = max(found.get(key, (0.0,)), (float(score[p, part]), matched, answer))
            columns = zip(*(k + v for k, v in found.items())) if found else [()] * 5
            names = ("doc_id", "item_id", "similarity", "matched", "matched_answer")
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_pydict({n: pa.array(c, k) for n, c, k in zip(names, columns, kinds)})

    best = F.max(F.struct("similarity", "matched", "matched_answer")).alias("best")
    return numbers.mapInArrow(search, RESULT).groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage."""
    return without_rows(docs, lambda rows: contaminated(rows, benchmark))
