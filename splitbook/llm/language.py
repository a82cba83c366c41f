"""Language of a text by character language models.

Each language has an interpolated Kneser-Ney model of the characters of its
words; a word starts and ends with a space, and no history reaches beyond its
start. A text gets the language whose model needs the fewest bits per character.

Counting covers every labelled text: tasks count words, break the distinct ones
into character sequences, and Spark sums those. The sequences of all languages
are stored in one sorted array of hashes beside a matrix with a column per
language, so one binary search serves all models. Its size follows the
alphabets, not the corpus.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitbook.llm.frames import stored

WORD = re.compile(r"[^\W\d_]+")
ORDER = 5
UNKNOWN = "und"
#: A text is doubtful beyond the bits per character that this share of its language's labelled texts stay within.
USUAL = 0.999
#: The share is met to one part in this many.
USUAL_ACCURACY = 100_000
#: Candidates for the sharpness of the confidence.
SHARPNESS = [2.0**k for k in range(-2, 7)]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(codes: np.ndarray) -> np.ndarray:
    z = (codes.astype(np.uint64) + np.uint64(1)) * _STEP
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return z ^ (z >> np.uint64(27))


def rolling_hashes(text: str, order: int = ORDER) -> np.ndarray:
    """Row k-1: for each character, the hash of the k characters that end there."""
    own = _mixed(np.frombuffer(text.encode("utf-32-le"), "<u4"))
    out = np.zeros((order, len(own)), np.uint64)
    out[0] = own
    for k in range(1, order):
        out[k, k:] = own[k:] + out[k - 1, k - 1 : -1] * _STEP
    return out


def sequence_hashes(sequences: list[str]) -> np.ndarray:
    """Hash of each whole sequence, equal to the rolling one."""
    out = np.zeros(len(sequences), np.uint64)
    by_length = defaultdict(list)
    for i, s in enumerate(sequences):
        by_length[len(s)].append(i)
    for n, at in by_length.items():
        codes = _mixed(np.frombuffer("".join(sequences[i] for i in at).encode("utf-32-le"), "<u4")).reshape(-1, n)
        total = np.zeros(len(at), np.uint64)
        for k in range(n):
            total = total * _STEP + codes[:, k]
        out[at] = total
    return out


def sequence_counts(texts: DataFrame, order: int = ORDER) -> DataFrame:
    """``lang, sequence, n``: for each character of each word, the sequence of up to ``order`` characters ending there."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = defaultdict(Counter)

        def flushed() -> Iterator[pa.RecordBatch]:
            for lang, counts in words.items():
                found: Counter = Counter()
                for word, n in counts.items():
                    padded = f" {word} "
                    for i in range(2, len(padded) + 1):
                        found[padded[max(0, i - order) : i]] += n
                yield pa.RecordBatch.from_pydict(
                    {"lang": [lang] * len(found), "sequence": list(found), "n": list(found.values())}
                )
            words.clear()

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                words[lang].update(WORD.findall((text or "").lower()))
            if sum(map(len, words.values())) > 500_000:
                yield from flushed()
        yield from flushed()

    counts = texts.select("lang", "text").mapInArrow(count, "lang string, sequence string, n long")
    return counts.groupBy("lang", "sequence").agg(F.sum("n").alias("n"))


def kneser_ney(counts: dict[str, int], order: int = ORDER) -> tuple[dict[str, float], dict[str, float], float]:
    """Log-probability of each sequence's last character after the others, log-weight of the shorter history after
    each history, and log-probability of an unknown character. ``counts`` as ``sequence_counts`` makes them."""
    levels = {k: {} for k in range(1, order + 1)}
    for s, n in counts.items():
        levels[len(s)][s] = n
    for k in range(order, 1, -1):  # a shorter sequence counts the different characters found before it
        for s in levels[k]:
            levels[k - 1][s[1:]] = levels[k - 1].get(s[1:], 0) + 1
    p: dict[str, float] = {}
    shorter: dict[str, float] = {}
    for k in range(1, order + 1):
        level = levels[k]
        ones, twos = (sum(n == v for n in level.values()) for v in (1, 2))
        discount = ones / (ones + 2 * twos) if ones and twos else 0.5
        total: Counter = Counter()
        kinds: Counter = Counter()
        for s, n in level.items():
            total[s[:-1]] += n
            kinds[s[:-1]] += 1
        for h, n in total.items():
            shorter[h] = discount * kinds[h] / n
        if k == 1:
            unknown = shorter[""] / (len(level) + 1)
        for s, n in level.items():
            p[s] = (n - discount) / total[s[:-1]] + shorter[s[:-1]] * (p[s[1:]] if k > 1 else 1 / (len(level) + 1))
    return {s: math.log(v) for s, v in p.items()}, {h: math.log(v) for h, v in shorter.items()}, math.log(unknown)


@dataclass
class Models:
    """All languages' models: hashes in ascending order, and a row of values per hash with a column per language."""

    langs: list[str]
    sequences: np.ndarray
    log_p: np.ndarray
    histories: np.ndarray
    log_shorter: np.ndarray
    unknown: np.ndarray
    order: int = ORDER
    #: Sharpness of the confidence, and per language the bits per character of all but its oddest texts.
    sharpness: float = 1.0
    usual: np.ndarray | None = None

    def word_costs(self, words: list[str]) -> np.ndarray:
        """Per word: its cost in bits in each language, then its characters with the closing space; zeros without a letter."""
        text = f" {' '.join(words)} "
        hashes = rolling_hashes(text, self.order)
        spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), "<u4") == 32)
        at = np.arange(1, len(text))
        word = np.searchsorted(spaces, at, "left") - 1
        depth = np.minimum(at - spaces[word] + 1, self.order)
        cost = np.zeros((len(at), len(self.langs)))
        left = np.arange(len(at))
        while len(left):
            k = depth[left]
            own = hashes[k - 1, at[left]]
            place = np.minimum(np.searchsorted(self.sequences, own), len(self.sequences) - 1)
            known = self.sequences[place] == own
            cost[left[known]] += self.log_p[place[known]]
            left = left[~known]
            cost[left[depth[left] == 1]] += self.unknown
            left = left[depth[left] > 1]
            history = hashes[depth[left] - 2, at[left] - 1]
            place = np.minimum(np.searchsorted(self.histories, history), len(self.histories) - 1)
            known = self.histories[place] == history
            cost[left[known]] += self.log_shorter[place[known]]
            depth[left] -= 1
        bits = np.add.reduceat(cost, spaces[:-1], axis=0) / -math.log(2)
        lettered = np.array([any(map(str.isalpha, w)) for w in words])
        return np.column_stack([bits, np.diff(spaces)]) * lettered[:, None]


def _joined(found: dict[str, tuple], order: int) -> Models:
    """One table from each language's own; a sequence that a language lacks gets the value its model would give."""
    langs = sorted(found)
    sequences = sorted(set().union(*(found[lang][0] for lang in langs)), key=len)
    histories = sorted(set().union(*(found[lang][1] for lang in langs)) - {""})
    log_p, log_shorter = (np.zeros((len(x), len(langs)), np.float32) for x in (sequences, histories))
    for j, lang in enumerate(langs):
        p, shorter, unknown = found[lang]
        value = {"": unknown}
        for i, s in enumerate(sequences):  # shorter ones first
            own = p.get(s)
            value[s] = own if own is not None else unknown if len(s) == 1 else shorter.get(s[:-1], 0.0) + value.get(s[1:], unknown)
            log_p[i, j] = value[s]
        log_shorter[:, j] = [shorter.get(h, 0.0) for h in histories]
    keys, above = sequence_hashes(sequences), sequence_hashes(histories)
    a, b = np.argsort(keys), np.argsort(above)
    unknown = np.array([found[lang][2] for lang in langs])
    return Models(langs, keys[a], log_p[a], above[b], log_shorter[b], unknown, order)


def train(docs: DataFrame, order: int = ORDER) -> Models:
    """Models of every non-null ``lang`` of ``docs`` (``text, lang``), counted over all its rows.

    Without a labelled text that has a letter there is no language, and every text is ``und``.
    """
    texts = docs.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).dropna()
    counts: dict[str, dict[str, int]] = defaultdict(dict)
    summed = stored(sequence_counts(texts, order), "character-sequences")
    langs = [r["lang"] for r in summed.select("lang").distinct().collect()]
    for lang in langs:
        rows = summed.filter(F.col("lang") == lang).select("sequence", "n").toArrow()
        counts[lang] = dict(zip(rows["sequence"].to_pylist(), rows["n"].to_pylist()))
    if not langs:
        none = np.empty(0)
        return Models([], none, none, none, none, none, order)
    models = _joined({lang: kneser_ney(c, order) for lang, c in counts.items()}, order)
    _calibrate(models, texts)
    return models


def _calibrate(models: Models, texts: DataFrame) -> None:
    """Set the sharpness and the usual bits per character from all labelled texts, in one aggregation."""
    place = F.array_position(F.array(*map(F.lit, models.langs)), F.col("lang")).cast("int")
    costs = _costs(texts, models, "lang").filter("n > 0").withColumn("own", F.element_at("bits", place))

    def loss(sharpness: float) -> Column:
        weights = F.transform("bits", lambda b: F.pow(F.lit(2.0), sharpness * (F.col("own") - b)))
        return F.sum(F.log(F.aggregate(weights, F.lit(0.0), lambda a, b: a + b)))

    usual = F.percentile_approx("own", USUAL, USUAL_ACCURACY).alias("usual")
    found = costs.groupBy("lang").agg(usual, F.array(*map(loss, SHARPNESS)).alias("losses")).collect()
    if found:
        losses = np.sum([r["losses"] for r in found], axis=0) + 1e-3 * np.array(SHARPNESS)
        models.sharpness = SHARPNESS[int(np.argmin(losses))]
        limits = {r["lang"]: r["usual"] for r in found}
        models.usual = np.array([limits.get(lang, np.inf) for lang in models.langs])


def _costs(texts: DataFrame, models: Models, *keep: str) -> DataFrame:
    """``keep``, the bits per character of each language, and the characters counted."""
    shared = texts.sparkSession.sparkContext.broadcast(vars(models))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Models(**shared.value)
        rows: dict[str, int] = {}
        costs = np.zeros((1 << 16, len(known.langs) + 1))
        for batch in batches:
            bits, size = [], []
            for start in range(0, batch.num_rows, 256):
                part = [WORD.findall((t or "").lower()) for t in batch.column("text").slice(start, 256).to_pylist()]
                if len(rows) > 1_000_000:
                    rows.clear()
                new = list(set().union(*part).difference(rows))
                if new:
                    while len(rows) + len(new) > len(costs):
                        costs = np.concatenate([costs, np.zeros_like(costs)])
                    costs[len(rows) : len(rows) + len(new)] = known.word_costs(new)
                    rows.update(zip(new, range(len(rows), len(rows) + len(new))))
                for words in part:
                    total = costs[np.fromiter(map(rows.__getitem__, words), np.int64, len(words))].sum(axis=0)
                    bits.append((total[:-1] / max(total[-1], 1)).tolist())
                    size.append(int(total[-1]))
            columns = {c: batch.column(c) for c in keep}
            yield pa.RecordBatch.from_pydict(columns | {"bits": pa.array(bits, pa.list_(pa.float64())), "n": pa.array(size, pa.int64())})

    kinds = dict(texts.dtypes)
    schema = ", ".join([*(f"{c} {kinds[c]}" for c in keep), "bits array<double>", "n long"])
    return texts.select(*keep, "text").mapInArrow(run, schema)


def identified(docs: DataFrame, models: Models) -> DataFrame:
    """``doc_id, lang_pred, score, bits_per_char, doubtful`` of every row of ``docs``.

    ``score`` is the calibrated confidence in ``lang_pred``. ``doubtful`` marks texts
    that the language's own texts rarely resemble: another language, or noise.
    A text that is null or has no letter gets ``und``, score 0, and is doubtful.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    if not models.langs:
        nothing = F.lit(None).cast("double").alias("bits_per_char")
        return texts.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), nothing, F.lit(True).alias("doubtful"))
    costs = _costs(texts, models, "doc_id")
    best = F.array_min("bits")
    place = F.array_position("bits", best).cast("int")
    weights = F.transform("bits", lambda b: F.pow(F.lit(2.0), models.sharpness * (best - b)))
    total = F.aggregate(weights, F.lit(0.0), lambda a, b: a + b)
    usual = models.usual if models.usual is not None else np.full(len(models.langs), np.inf)
    limit = F.element_at(F.array(*[F.lit(float(x)) for x in usual]), place)
    lettered = F.col("n") > 0
    return costs.select(
        "doc_id",
        F.when(lettered, F.element_at(F.array(*map(F.lit, models.langs)), place)).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(lettered, 1 / total).otherwise(0.0).alias("score"),
        F.when(lettered, best).alias("bits_per_char"),
        F.when(lettered, best > limit).otherwise(True).alias("doubtful"),
    )
