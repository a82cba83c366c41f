"""Hard negatives against a search of all pairs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from splitbook.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector int"


def brute_force(rows, top=5):
    usable = {}
    for vec_id, vector, label, *_ in rows:
        if vec_id is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable[vec_id] = label, [math.floor(256 * x) for x in vector]
    out = []
    for anchor, (label, vector) in usable.items():
        if anchor % 10:
            continue
        others = [
            (-sum(a * b for a, b in zip(vector, v)), i, lab) for i, (lab, v) in usable.items() if i != anchor and len(v) == len(vector)
        ]
        others.sort()
        for p, positive, _ in [o for o in others if o[2] == label][:top]:
            found = [o for o in others if o[2] != label and -80 * p <= -100 * o[0] <= -100 * p][:top]
            out += [(anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [1 << 16, 20])
def test_equals_a_search_of_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(hn, "CANDIDATES", blocks)
    monkeypatch.setattr(hn, "ANCHORS", blocks)
    draw = random.Random(3)
    # Coarse components give many ties; two dimensions, copies and unusable vectors are among them.
    rows = [(i, [draw.choice((-0.5, 0.0, 0.25, 0.5)) for _ in range(6 if i % 9 else 4)], draw.randrange(3), "x", 1) for i in range(400)]
    rows += [(1000 + i, [0.5, 0.25, 0.0, 0.5, 0.5, 0.0], i % 2, "x", 1) for i in range(60)]
    nan, infinite = float("nan"), float("inf")
    rows += [(2000, None, 1, "", 0), (2010, [0.5] * 6, None, "", 0), (2020, [nan] * 6, 1, "", 0), (2030, [infinite] * 6, 1, "", 0)]
    rows += [(None, [0.5] * 6, 1, "", 0), (2040, [None] * 6, 1, "", 0), (2050, [0.0] * 6, 1, "", 0), (2060, [], 1, "", 0), rows[5]]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in hn.hard_negatives(vectors, F.col("id") % 10 == 0).collect())
    assert got == brute_force(rows)


def test_the_walk_stops_before_the_end_of_the_list():
    import numpy as np

    draw = np.random.default_rng(0)
    vectors = np.round(draw.normal(size=(50_000, 8)) * np.linspace(400, 1, 50_000)[:, None])
    seen = []

    class Counted(np.ndarray):
        def __getitem__(self, part):
            seen.append(part)
            return np.asarray(self)[part]

    bounds = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-bounds)
    ids, labels = np.arange(len(vectors))[order], np.zeros(len(vectors), int)
    [(scores, found)] = hn.walk(ids, labels, vectors[order].view(Counted), bounds[order], vectors[0], 0, [hn.Wanted(0, True, -1e18, 1e18)], 5)
    exact = vectors @ vectors[0]
    exact[0] = -np.inf
    assert found.tolist() == np.argsort(-exact)[:5].tolist()
    assert seen[-1].stop < len(vectors) / 2


def test_empty_table(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("id") % 10 == 0).count() == 0
