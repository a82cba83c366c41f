"""Quality rules whose limits follow the corpus.

Fixed base rules reject texts that are too short or mostly repeat themselves.
For the rest, every language and source has its own limits: quantile sketches
of a few text measures are built per (lang, source), and a document is rejected
when a measure lies far above what is usual in its group. Sketches merge, so a
source with few documents takes the limits of its whole language, made by
merging the sketches of that language, without another pass over texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitbook.llm.frames import map_batches, stored, without_rows
from splitbook.llm.tokens import documents_with_text

MIN_WORDS = 50
#: Percent of a text's words that may lie in repeated three-word windows.
MAX_REPEATED = 50
#: A limit is the upper quartile plus ``SPREADS`` times its distance from the median ...
SPREADS = 15
#: ... where that distance counts as at least this much, for groups whose texts hardly differ.
MEASURES = {"symbols_per_word": 0.02, "marks_per_word": 0.04, "chars_per_word": 0.05, "repeated_lines": 0.032}
#: Documents from which a group has limits of its own.
MIN_GROUP = 200

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_lines")
SYMBOLS, MARKS, SPACES = "#*$%&|<>", "!?", " \t\n\v\f\r"


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words that lie in a window of three words found twice or more in the text."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    runs = ids[: len(ids) - window + 1]
    for k in range(1, window):
        runs = runs * len(numbers) + ids[k : len(ids) - window + 1 + k]
        if k < window - 1 and len(numbers) ** (k + 2) >= 1 << 63:  # number the pairs anew where triples would not fit
            runs = np.unique(runs, return_inverse=True)[1]
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    starts = np.concatenate([order[1:][same], order[:-1][same]])
    covered = np.zeros(len(words), bool)
    for k in range(window):
        covered[starts + k] = True
    return int(covered.sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of a text; all zero for null."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        sum(map(text.count, MARKS)),
        len(lines),
    )


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source``, the counts of each text, and whether the base rules reject it."""

    def work(batch: pa.RecordBatch) -> dict:
        counts = np.array([text_counts(t.as_py()) for t in batch.column("text")], np.int64)
        return {c: batch.column(c) for c in ("doc_id", "lang", "source")} | dict(zip(COUNTS, map(pa.array, counts.T)))

    schema = "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS)
    source = documents_with_text(docs, F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return map_batches(source, work, schema).withColumn("base_failed", failed)


def _measures() -> dict:
    words, lines = F.nullif("n_words", F.lit(0)), F.nullif("n_lines", F.lit(0))
    top = {"symbols_per_word": ("n_symbols", words), "marks_per_word": ("n_marks", words), "chars_per_word": ("word_chars", words), "repeated_lines": ("n_dup_lines", lines)}
    return {name: F.col(n) / d for name, (n, d) in top.items()}


def adaptive_limits(counts: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """Per ``lang, source``: the highest usual value of each measure, from texts that pass the base rules."""
    fine = counts.filter(~F.col("base_failed")).select("lang", "source", *[m.alias(k) for k, m in _measures().items()])
    own = fine.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(k).alias(k) for k in MEASURES]
    )
    own = stored(own, "quality-sketches")
    whole = own.groupBy("lang").agg(*[F.kll_merge_agg_double(k).alias(f"{k}_lang") for k in MEASURES])
    both = own.join(whole.withColumnRenamed("lang", "__lang"), F.col("lang").eqNullSafe(F.col("__lang")))

    def limit(name: str, least: float):
        sketch = F.when(F.col("n") >= min_group, F.col(name)).otherwise(F.col(f"{name}_lang"))
        middle, upper = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, 0.75))
        return (upper + SPREADS * F.greatest(upper - middle, F.lit(least))).alias(f"{name}_limit")

    return both.select("lang", "source", *[limit(k, v) for k, v in MEASURES.items()])


def judged(docs: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """The counts and verdict of every document: ``base_failed`` and ``kept``.

    ``docs`` needs ``doc_id, text, lang, source``. Null, empty and blank texts
    have no words and fail the base rules. A null lang or source is a group like
    any other. Repeated rows are judged one by one, and alike.
    """
    counts = stored(measured(docs), "text-counts")
    limits = adaptive_limits(counts, min_group).withColumnsRenamed({"lang": "__lang", "source": "__source"})
    same = F.col("lang").eqNullSafe(F.col("__lang")) & F.col("source").eqNullSafe(F.col("__source"))
    usual = F.lit(True)
    for name, measure in _measures().items():
        usual = usual & (measure <= F.col(f"{name}_limit"))
    return counts.join(limits, same, "left").select(
        "doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & F.coalesce(usual, F.lit(False))).alias("kept")
    )


def good_documents(docs: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """``docs`` without the rows that the rules reject."""
    return without_rows(docs, lambda rows: judged(rows, min_group).filter(~F.col("kept")))
