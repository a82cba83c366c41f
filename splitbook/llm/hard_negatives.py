"""Hard negatives for contrastive training, from candidate lists that clusters of anchors share.

Anchors that point in similar directions form a cluster. In each block of candidates a
cluster sorts the candidates once by an upper bound of their inner product with any of its
members: a candidate's length times the cosine of its angle to the cluster's centre, less the
cluster's widest angle. Every member walks that list from the top and stops as soon as the
bound certifies that nothing behind it can enter its result, so results are exact.

Vectors are made of whole numbers, ``floor(scale * x)``, which makes every score an exact
integer and ties well defined: the smaller id comes first. A null label, vector or id, a null
or non-finite component, an empty vector and one too long for exact scores (a squared length of 2**53 or
more) leave a row out. Of rows that share an id, one takes part. Vectors of different
dimensions are never compared. An empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitbook.llm.frames import stored

#: Candidates and anchors that meet in one task, about 35 MB and 8 MB at 64 dimensions.
CANDIDATES, ANCHORS = 1 << 16, 1 << 14
#: Anchors that the clusters' centres are fitted on. Centres change the work, never the results.
FITTED, CENTRES = 4096, 64
#: Largest squared length of a vector: scores stay exact as double-precision numbers.
LONGEST = float(1 << 53)
FOUND = "anchor_id long, positive_id long, id long, score long"


@dataclass
class Wanted:
    """What one anchor looks for: the ``top`` best candidates scoring between ``low`` and ``high``."""

    label: int
    same: bool
    low: float
    high: float


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``id, label, vector`` of the usable rows of ``vectors`` (vec_id, embedding, label), components as whole numbers."""
    # NaN compares as the largest number in Spark, so one comparison finds it and the infinities.
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < F.lit(LONGEST)))
    rounded = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    kept = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(usable, F.lit(False)))
    whole = kept.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("int").alias("label"), rounded.alias("vector"))
    whole = whole.filter((F.size("vector") > 0) & (length < LONGEST))
    return whole.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")


def fit_centres(anchors: DataFrame, rounds: int = 5) -> dict[int, np.ndarray]:
    """Directions of the clusters for each dimension, from at most ``FITTED`` anchors."""
    sample = anchors.select("vector").orderBy(F.xxhash64("id")).limit(FITTED).toArrow().column("vector").to_pylist()
    centres = {}
    for size in {len(v) for v in sample}:
        unit = _unit(np.array([v for v in sample if len(v) == size]))
        found = unit[: min(CENTRES, max(1, len(unit) // 8))]
        for _ in range(rounds):
            nearest = (unit @ found.T).argmax(1)
            sums = np.zeros_like(found)
            np.add.at(sums, nearest, unit)
            found = np.where(np.abs(sums).sum(1, keepdims=True) > 0, _unit(sums), found)
        centres[size] = found
    return centres


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def walk(ids, labels, vectors, bounds, anchor: np.ndarray, anchor_id: int, wants: list[Wanted], top: int, step: int = 1024):
    """The best candidates for each want, as lists of (score, id), from candidates sorted by ``bounds`` (for unit anchors)."""
    length = float(np.linalg.norm(anchor))
    best = [(np.empty(0), np.empty(0, np.int64)) for _ in wants]
    start = 0
    while start < len(ids):
        # The least score that can still matter: the last one held by a full list, else the lowest one wanted.
        needed = min(max(w.low, s[-1] if len(s) == top else -np.inf) for w, (s, _) in zip(wants, best))
        if bounds[start] * length < needed - 1e-6 * max(1.0, abs(needed)):
            break
        part = slice(start, start + step)
        scores = vectors[part] @ anchor
        for i, want in enumerate(wants):
            fits = ((labels[part] == want.label) == want.same) & (scores >= want.low) & (scores <= want.high) & (ids[part] != anchor_id)
            if fits.any():
                s, d = np.concatenate([best[i][0], scores[fits]]), np.concatenate([best[i][1], ids[part][fits]])
                order = np.lexsort((d, -s))[:top]
                best[i] = s[order], d[order]
        start += step
        step *= 2
    return best


def _search(candidates: DataFrame, anchors: DataFrame, centres: dict[int, np.ndarray], top: int) -> DataFrame:
    """The best ``top`` candidates of each block for each anchor and want (``positive_id`` names the want).

    Anchors carry ``wants``: structs of positive_id, same, low and high.
    """

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        out = {"anchor_id": [], "positive_id": [], "id": [], "score": []}
        if left.num_rows and right.num_rows:
            size = left.column("dims")[0].as_py()
            ids, labels = left.column("id").to_numpy(), left.column("label").to_numpy()
            vectors, members = _matrix(left.column("vector"), size), _matrix(right.column("vector"), size)
            lengths, directions = np.linalg.norm(vectors, axis=1), _unit(vectors)
            centre = _unit(centres.get(size, np.eye(1, size)))
            cosines = np.clip(_unit(members) @ centre.T, -1, 1)
            nearest = cosines.argmax(1)
            angles = np.arccos(cosines[np.arange(len(members)), nearest])
            anchor_ids, anchor_labels = right.column("id").to_pylist(), right.column("label").to_pylist()
            wants = right.column("wants").to_pylist()
            for cluster in np.unique(nearest):
                group = np.flatnonzero(nearest == cluster)
                apart = np.arccos(np.clip(directions @ centre[cluster], -1, 1)) - angles[group].max()
                bounds = lengths * np.cos(np.maximum(apart, 0))
                order = np.argsort(-bounds)
                shared = ids[order], labels[order], vectors[order], bounds[order]
                for i in group:
                    asked = [Wanted(anchor_labels[i], w["same"], w["low"], w["high"]) for w in wants[i]]
                    for want, (scores, found) in zip(wants[i], walk(*shared, members[i], anchor_ids[i], asked, top)):
                        out["anchor_id"] += [anchor_ids[i]] * len(found)
                        out["positive_id"] += [want["positive_id"]] * len(found)
                        out["id"] += found.tolist()
                        out["score"] += scores.astype(np.int64).tolist()
        return pa.table({name: pa.array(values, pa.int64()) for name, values in out.items()})

    keys = "dims", "block", "turn"
    return candidates.groupBy(*keys).cogroup(anchors.groupBy(*keys)).applyInArrow(meet, FOUND)


def _ranked(found: DataFrame, top: int, *want: str) -> DataFrame:
    """The ``top`` best rows over all blocks for each anchor (and ``want``), ranked from 1."""
    order = Window.partitionBy("anchor_id", *want).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its best ``positives`` of the same label, the best ``negatives`` of other labels
    that score between ``low`` and ``high`` percent of the positive.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` is a condition on ``id``. Returns anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score.
    """
    rows = stored(whole_vectors(vectors, scale).withColumn("dims", F.size("vector")), "vectors")
    anchors = rows.filter(is_anchor)
    centres = fit_centres(anchors)
    session = rows.sparkSession
    blocks = max(session.sparkContext.defaultParallelism, -(-rows.count() // CANDIDATES))
    turns = max(1, -(-anchors.count() // ANCHORS))
    # Every block of candidates meets every block of anchors.
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(
        "turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1)))
    )
    turn = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(turns)).cast("int").alias("turn")

    def asking(table: DataFrame, wants: Column) -> DataFrame:
        every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
        # The aliases tell these columns from the candidates', which come from the same table.
        own = [F.col(name).alias(name) for name in ("id", "label", "vector", "dims")]
        return table.select(*own, wants.alias("wants"), turn, every_block)

    def want(positive: Column, same: bool, least: Column, most: Column) -> Column:
        return F.struct(positive.alias("positive_id"), F.lit(same).alias("same"), least.alias("low"), most.alias("high"))

    infinity = F.lit(float("inf"))
    nearest = F.array(want(F.lit(0).cast("long"), True, -infinity, infinity))
    found = _search(dealt, asking(anchors, nearest), centres, positives)
    chosen = stored(
        _ranked(found, positives).select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives"
    )
    # low * p <= 100 * n <= high * p, for whole numbers n.
    score = F.col("positive_score")
    least, most = F.ceil(score * low / 100.0), F.floor(score * high / 100.0)
    bands = chosen.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(want(F.col("positive_id"), False, least.cast("double"), most.cast("double"))).alias("bands")
    )
    found = _search(dealt, asking(anchors.join(bands, "id"), F.col("bands")), centres, negatives)
    return _ranked(found, negatives, "positive_id").join(chosen, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
