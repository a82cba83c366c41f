"""Toxic spans and documents by a linear-chain conditional random field.

Labels come per document, tags per word. Training therefore first finds the
words and word beginnings that are typical of toxic documents (their share of
toxic documents is many times that of clean ones), tags them in the toxic
documents of the sample, and fits a two-state chain (clean, toxic) to these
tagged words. Word beginnings cover inflected forms that the sample lacks.

Scoring runs the forward-backward recursions over every word of the text. Most
words have no feature, and over a stretch of such words the recursions settle
after a few steps, so a stretch costs no more than those steps. The marginals of
the words give the document's score and the character offsets of toxic spans.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitbook.llm.frames import map_batches, stored, without_rows
from splitbook.llm.tokens import documents_with_text

WORD = re.compile(r"[^\W\d_]+")
PREFIXES = (3, 4, 5, 6)
#: Labelled documents that the model is fitted to, at most.
SAMPLE = 10_000
#: A feature counts as toxic from so many toxic documents and so many times the clean documents' share.
MIN_DOCUMENTS, MIN_RATIO = 6, 20
WINDOW = 16


def word_features(word: str) -> list[str]:
    """The lower-case word itself and its beginnings."""
    return [f"{word}$", *(word[:k] for k in PREFIXES if len(word) > k)]


@dataclass
class Chain:
    """Weights of the toxic state against the clean one, and of the four steps between them."""

    weights: dict[str, float]
    bias: float
    steps: np.ndarray
    #: Share of toxic documents among those without any feature.
    rest: float
    #: Offset and slope from the log-odds of a toxic word to those of a toxic document.
    scale: tuple[float, float] = (0.0, 1.0)

    def word_weight(self, word: str) -> float | None:
        """None for a word without features."""
        known = [self.weights[f] for f in word_features(word) if f in self.weights]
        return self.bias + sum(known) if known else None

    def marginals(self, at: list[int], weights: list[float], n: int) -> list[float]:
        """Probability that each of the words ``at`` these places among ``n`` is toxic; the others have no feature."""
        (cc, ct), (tc, tt) = np.exp(self.steps).tolist()
        plain = math.exp(self.bias)

        def ahead(r: float, e: float) -> float:
            return e * (ct + tt * r) / (cc + tc * r)

        def back(s: float, e: float) -> float:
            return (tc + tt * e * s) / (cc + ct * e * s)

        def settle(step, r: float, length: int) -> float:
            for _ in range(length):
                last, r = r, step(r, plain)
                if abs(r - last) <= 1e-12 * r:
                    break
            return r

        odds = [math.exp(min(w, 50.0)) for w in weights]
        forward, r, last = [], None, -1
        for place, e in zip(at, odds):
            gap = place - last - 1
            if r is None:
                r = e if gap == 0 else ahead(settle(ahead, plain, gap - 1), e)
            else:
                r = ahead(settle(ahead, r, gap), e)
            forward.append(r)
            last = place
        out, s, last = [], 1.0, n
        for k in range(len(at) - 1, -1, -1):
            s = settle(back, s, last - at[k] - 1)
            both = forward[k] * s
            out.append(both / (1 + both))
            s, last = back(s, odds[k]), at[k]
        return out[::-1]


def lower(text: str) -> str:
    """Lower case with every character in its place."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def _labelled_texts(docs: DataFrame, labels: DataFrame, sample: int) -> DataFrame:
    """``text, toxic`` of at most ``sample`` labelled documents, drawn by a hash of their id."""
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    known = known.dropna().orderBy(F.xxhash64("doc_id"), "toxic").limit(sample)
    return documents_with_text(docs).join(F.broadcast(known), "doc_id").select("text", "toxic")


def _typical_features(texts: DataFrame, toxic: int, clean: int, min_documents: int) -> list[str]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, is_toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = set(WORD.findall(lower(text or "")))
                seen[bool(is_toxic)].update({f for w in words for f in word_features(w)})
        features = list(seen[0].keys() | seen[1].keys())
        for start in range(0, len(features), 50_000):
            part = features[start : start + 50_000]
            yield pa.RecordBatch.from_pydict(
                {"feature": part, "toxic": [seen[1][f] for f in part], "clean": [seen[0][f] for f in part]}
            )

    counts = texts.mapInArrow(count, "feature string, toxic long, clean long")
    totals = counts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    typical = totals.filter(F.col("toxic") >= min_documents).filter(
        F.col("toxic") * clean >= MIN_RATIO * toxic * (F.col("clean") + 0.5)
    )
    return sorted(r["feature"] for r in typical.select("feature").collect())


def _windows(texts: DataFrame, features: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers (0: none) and tags of stretches of ``WINDOW`` words: those with a feature, and each text's first."""
    number = {f: i + 1 for i, f in enumerate(features)}
    width = 1 + len(PREFIXES)

    def cut(batch: pa.RecordBatch) -> dict:
        xs, ys = [], []
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            words = WORD.findall(lower(text or ""))
            x = np.zeros((-(-max(len(words), 1) // WINDOW) * WINDOW, width), np.int32)
            for i, w in enumerate(words):
                for k, f in enumerate(word_features(w)):
                    x[i, k] = number.get(f, 0)
            x = x.reshape(-1, WINDOW, width)
            used = x.any(axis=(1, 2))
            used[0] = True
            xs += [w.tobytes() for w in x[used]]
            ys += [(w.any(axis=1) * bool(toxic)).astype(np.int8).tobytes() for w in x[used]]
        return {"x": pa.array(xs, pa.binary()), "y": pa.array(ys, pa.binary())}

    rows = map_batches(texts, cut, "x binary, y binary").toArrow()
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.int32).reshape(-1, WINDOW, width)
    return x, np.frombuffer(b"".join(rows["y"].to_pylist()), np.int8).reshape(-1, WINDOW)


def fit_chain(x: np.ndarray, y: np.ndarray, n_features: int, rounds: int = 150, decay: float = 1e-4) -> tuple:
    """Weights (the first is the bias) and steps of greatest likelihood, by gradient steps with momentum."""
    theta = np.concatenate([[-4.0], np.zeros(n_features), np.zeros(4)])
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    n, length = y.shape
    tagged = np.bincount(np.where(y[:, :, None] > 0, x, 0).ravel(), minlength=n_features + 1).astype(float)
    tagged[0] = y.sum()
    moves = np.bincount((2 * y[:, :-1] + y[:, 1:]).ravel(), minlength=4)
    for turn in range(1, rounds + 1):
        weights = theta[: n_features + 1].copy()
        bias, weights[0] = weights[0], 0.0
        toxic = np.exp(np.clip(weights[x].sum(axis=2) + bias, -30, 30))
        steps = np.exp(theta[-4:].reshape(2, 2))
        ahead, back = np.empty((length, n, 2)), np.ones((length, n, 2))
        emit = np.stack([np.ones_like(toxic), toxic], axis=2).transpose(1, 0, 2)
        ahead[0] = emit[0] / emit[0].sum(axis=1, keepdims=True)
        for t in range(1, length):
            ahead[t] = (ahead[t - 1] @ steps) * emit[t]
            ahead[t] /= ahead[t].sum(axis=1, keepdims=True)
        expected = np.zeros((2, 2))
        for t in range(length - 2, -1, -1):
            later = back[t + 1] * emit[t + 1]
            pair = ahead[t][:, :, None] * steps * later[:, None, :]
            expected += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            back[t] = later @ steps.T
            back[t] /= back[t].sum(axis=1, keepdims=True)
        both = ahead * back
        p = (both[:, :, 1] / both.sum(axis=2)).T
        found = np.bincount(x.ravel(), np.repeat(p.ravel(), x.shape[2]), minlength=n_features + 1)
        found[0] = p.sum()
        slope = np.concatenate([tagged - found, moves - expected.ravel()]) / n - decay * theta
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        theta += 0.3 * (mean / (1 - 0.9**turn)) / (np.sqrt(spread / (1 - 0.99**turn)) + 1e-8)
    return theta[: n_features + 1], theta[-4:].reshape(2, 2)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Chain:
    """Fit the chain to ``labels`` (``doc_id, toxic``); without a toxic document nothing counts as toxic."""
    texts = stored(_labelled_texts(docs, labels, sample), "labelled-texts")
    totals = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    features = _typical_features(texts, toxic, clean, MIN_DOCUMENTS) if toxic else []
    if not features:
        return Chain({}, -10.0, np.zeros((2, 2)), toxic / max(toxic + clean, 1))
    x, y = _windows(texts, features)
    weights, steps = fit_chain(x, y, len(features))
    chain = Chain(dict(zip(features, weights[1:].tolist())), float(weights[0]), steps, 0.0)
    found = scored(texts, chain, "toxic").select("toxic", "score", "words").toPandas()
    unseen = found[found["words"] == 0]["toxic"]
    chain.rest = float((unseen.sum() + 0.5) / (len(unseen) + 1))
    seen = found[found["words"] > 0]
    chain.scale = document_scale(seen["score"].to_numpy(), seen["toxic"].to_numpy())
    return chain


def _log_odds(p):
    p = np.clip(p, 1e-9, 1 - 1e-9)
    return np.log(p / (1 - p))


def document_scale(p: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Offset and slope of a logistic regression of ``toxic`` on the log-odds of ``p``.

    A pull towards (0, 1) keeps both finite where the two kinds of documents are apart.
    """
    x, start = np.stack([np.ones(len(p)), _log_odds(p)]), np.array([0.0, 1.0])

    def loss(beta: np.ndarray) -> float:
        z = beta @ x
        return float(np.logaddexp(0, z).sum() - z @ toxic + ((beta - start) ** 2).sum() / 2)

    beta = start
    for _ in range(50):
        q = 1 / (1 + np.exp(-np.clip(beta @ x, -500, 500)))
        step = np.linalg.solve((x * q * (1 - q)) @ x.T + np.eye(2), x @ (toxic - q) - (beta - start))
        while loss(beta + step) > loss(beta) and abs(step).max() > 1e-9:
            step = step / 2
        beta = beta + step
    return float(beta[0]), max(float(beta[1]), 1e-3)


def scored(docs: DataFrame, chain: Chain, key: str = "doc_id") -> DataFrame:
    """``key``, ``score`` (0 to 1), ``words`` with a feature, and ``spans`` (start, end, probability) of toxic words.

    The score follows from the probability that at least one word is toxic, each
    distinct word counting once, however often a text repeats it. Texts without any known
    feature, null and empty ones included, get the share of toxic documents
    among such texts in the sample.
    """

    def judge(text: str, cache: dict) -> tuple[float, int, list[dict]]:
        low = lower(text)
        words = WORD.findall(low)
        for w in set(words).difference(cache):
            cache[w] = chain.word_weight(w)
        weights = list(map(cache.__getitem__, words))
        at = [i for i, w in enumerate(weights) if w is not None]
        if not at:
            return chain.rest, 0, []
        p = chain.marginals(at, [weights[i] for i in at], len(words))
        best: dict[str, float] = {}
        for i, q in zip(at, p):
            best[words[i]] = max(q, best.get(words[i], 0.0))
        toxic = {i: q for i, q in zip(at, p) if q >= 0.5}
        spans = []
        if toxic:
            places = list(WORD.finditer(low))
            spans = [{"start": places[i].start(), "end": places[i].end(), "p": q} for i, q in toxic.items()]
        any_toxic = 1 - math.prod(1 - q for q in best.values())
        offset, slope = chain.scale
        return float(1 / (1 + np.exp(-(offset + slope * _log_odds(any_toxic))))), len(at), spans

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict[str, float | None] = {}
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("p", pa.float64())]))
        for batch in batches:
            found = []
            for text in batch.column("text"):
                if len(cache) > 1_000_000:
                    cache.clear()
                found.append(judge(text.as_py() or "", cache))
            score, words, spans = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_pydict(
                {key: batch.column(key), "score": pa.array(score, pa.float64()), "words": pa.array(words, pa.int64()), "spans": pa.array(spans, kind)}
            )

    kept = docs.select(F.col(key).cast("long").alias(key), F.col("text").cast("string").alias("text"))
    return kept.mapInArrow(run, f"{key} long, score double, words long, spans array<struct<start: long, end: long, p: double>>")


def harmless_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows scored toxic."""
    chain = train(docs, labels)
    return without_rows(docs, lambda rows: scored(rows, chain).filter(F.col("score") >= threshold))
