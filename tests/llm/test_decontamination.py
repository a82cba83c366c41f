"""Benchmark items of any length, copied word for word or reworded, in texts that use the benchmark's own words."""

from __future__ import annotations

import random

import numpy as np
import pytest

from splitbook.llm import decontamination as dc

LENGTHS = [5, 6, 8, 12, 20, 35, 60, 64, 65, 100, 300, 800, 1500, 2000]


def vocabulary(n=900, seed=0):
    draw = random.Random(seed)
    return sorted({"".join(draw.choices("bdfgklmnprst", k=2)) + draw.choice("aeiou") + "".join(draw.choices("klmnrst", k=2)) for _ in range(n)})


def reworded(words, share, draw, known):
    out = []
    for word in words:
        change = draw.random()
        if change >= share:
            out.append(word)
        elif change < share / 3:
            out.append(draw.choice(known))
        elif change < share / 2:
            out += [word, draw.choice(known)]
    return out


@pytest.fixture(scope="module")
def planted(spark):
    draw, known = random.Random(1), vocabulary()
    items = {i: draw.choices(known, k=LENGTHS[i % len(LENGTHS)]) for i in range(3 * len(LENGTHS))}
    docs, copies, changed = [], set(), set()
    for i, item in items.items():
        for share, kind in ((0.0, copies), (0.12, changed)):
            around = [draw.choices(known, k=draw.randint(0, 400)) for _ in "ab"]
            kind.add((len(docs), i))
            docs.append((len(docs), " ".join([*around[0], *reworded(item, share, draw, known), *around[1]])))
    docs += [(len(docs) + i, " ".join(draw.choices(known, k=300))) for i in range(200)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in dc.contaminated(table, benchmark).collect()}
    return found, copies, changed


def test_copies_of_any_length_are_found(planted):
    found, copies, _ = planted
    assert copies <= found


def test_most_reworded_copies_are_found(planted):
    found, _, changed = planted
    assert len(found & changed) >= 0.9 * len(changed)


def test_other_texts_are_left_alone(planted):
    found, copies, changed = planted
    assert len(found - copies - changed) <= 2


def test_common_subsequence_equals_the_textbook_table():
    draw = random.Random(2)
    for _ in range(200):
        a, b = (draw.choices(range(1, 6), k=draw.randint(0, 90)) for _ in "ab")
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
        assert dc.common_subsequence(a, b) == best[-1, -1]


def test_the_latent_space_has_fewer_dimensions_than_the_benchmark(spark):
    draw, known = random.Random(3), vocabulary(400)
    docs = spark.createDataFrame([(i, " ".join(draw.choices(known, k=200))) for i in range(60)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(draw.choices(known, k=30))) for i in range(80)], "item_id long, text string")
    items, words = dc.benchmark_items(benchmark.collect())
    numbers, idf = dc.word_numbers(docs, words), np.append(0.0, np.ones(len(words)))
    rows = np.zeros((len(items), len(idf)))
    for row, item in zip(rows, items):
        row[item.words] = 1 / len(set(item.words)) ** 0.5
    space = dc.latent_space(numbers, dc._kind(words), idf, rows)
    assert space.shape[1] < len(items)
    assert np.square(rows @ space).sum(axis=1).min() >= dc.KEPT


@pytest.mark.parametrize("size", [40, 4000])
def test_a_large_benchmark_is_searched_in_turns(spark, monkeypatch, size):
    monkeypatch.setattr(dc, "VOCABULARY", 30)
    monkeypatch.setattr(dc, "ITEM_WORDS", size)
    draw, known = random.Random(4), vocabulary(300)
    items = [(i, " ".join(draw.choices(known, k=20 + 30 * (i == 2)))) for i in range(5)]
    docs = [(i, f"{' '.join(draw.choices(known, k=50))} {text}") for i, text in items]
    found = dc.contaminated(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(i, i) for i in range(5)}
