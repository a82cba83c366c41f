"""Shards of documents that lie close in several metadata columns.

Each column is quantised into ranges of about equal numbers of documents, and
the ranges are the coordinates of a point on a Hilbert curve. Documents are
sorted by their place on the curve and the order is cut into shards, so a shard
spans few ranges of every column, and readers that filter by any of them can
skip most shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitbook.llm.frames import stored

BITS = 4


def text_ranges(docs: DataFrame, name: str, ranges: int) -> DataFrame:
    """Each value of a text column with its range: values in text order, cut so that ranges have about equal rows.

    Ranks need no sort in one task: values are dealt out by range, counted up within each
    partition, and the partitions' totals are added.
    """
    counts = docs.filter(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    parted = counts.repartitionByRange("value").withColumn("part", F.spark_partition_id())
    above = Window.partitionBy("part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    ranked = stored(parted.withColumn("before", F.coalesce(F.sum("n").over(above), F.lit(0))), "value-ranks")
    starts, total = [], 0
    for row in ranked.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect():
        starts.append((row["part"], total))
        total += row["n"]
    earlier = docs.sparkSession.createDataFrame(starts, "part int, start long")
    place = F.floor((F.col("start") + F.col("before")) * ranges / F.lit(max(total, 1))).cast("int")
    return ranked.join(F.broadcast(earlier), "part").select("value", place.alias("range"))


def hilbert_index(coordinates: list[Column], bits: int = BITS) -> Column:
    """Place on the Hilbert curve of a point with ``bits`` bits in each coordinate.

    Goes from the highest bit to the lowest. At each level the coordinates' bits
    name a sub-cube, whose place follows from the corner where the curve enters
    the cube and the direction in which it leaves.
    """
    n = len(coordinates)
    cubes = range(1 << n)

    def gray(i: int) -> int:
        return i ^ (i >> 1)

    def trailing_ones(i: int) -> int:
        return (~i & (i + 1)).bit_length() - 1

    def rotated(i: int, by: int) -> int:
        return (i << by % n | i >> (n - by % n)) & ((1 << n) - 1)

    def table(values) -> Column:
        return F.array(*[F.lit(int(v)) for v in values])

    place = table(sorted(cubes, key=gray))  # the inverse of gray
    turn_right = table(rotated(i, n - d) for d in range(n) for i in cubes)
    enter = table(rotated(gray(2 * ((w - 1) // 2)) if w else 0, d) for d in range(n) for w in cubes)
    leave = table((trailing_ones(w if w & 1 else w - 1) % n if w else 0) for w in cubes)

    def level(state: Column, bit: Column) -> Column:
        cube = sum((F.getbit(c, bit).cast("int") * (1 << i) for i, c in enumerate(coordinates)), F.lit(0))
        aimed = F.get(turn_right, ((state["aim"] + 1) % n) * (1 << n) + cube.bitwiseXOR(state["corner"]))
        return F.struct(
            state["corner"].alias("corner"), state["aim"].alias("aim"), state["index"].alias("index"), F.get(place, aimed).alias("w")
        )

    def advanced(state: Column) -> Column:
        w, aim = state["w"], state["aim"]
        return F.struct(
            state["corner"].bitwiseXOR(F.get(enter, ((aim + 1) % n) * (1 << n) + w)).alias("corner"),
            ((aim + F.get(leave, w) + 1) % n).alias("aim"),
            (state["index"] * (1 << n) + w).alias("index"),
            F.lit(0).alias("w"),
        )

    start = F.struct(F.lit(0).alias("corner"), F.lit(0).alias("aim"), F.lit(0).cast("long").alias("index"), F.lit(0).alias("w"))
    # Two steps for each bit: find the sub-cube's place, then move on from it.
    steps = F.sequence(F.lit(2 * bits - 1), F.lit(0), F.lit(-1))
    return F.aggregate(
        steps,
        start,
        lambda state, step: F.when(step % 2 == 1, level(state, F.shiftright(step, 1))).otherwise(advanced(state)),
        lambda state: state["index"],
    )


def curve_order(docs: DataFrame, columns: list[str], bits: int = BITS) -> DataFrame:
    """``docs`` with ``curve``, its place on the curve through ``columns``; null counts as the lowest value."""
    texts = {name for name, kind in docs.dtypes if kind == "string"}.intersection(columns)
    numbers = {name: F.col(name).cast("double") for name in columns if name not in texts}
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    edges = docs.agg(F.lit(0), *[F.percentile_approx(x, shares, 1000).alias(f"edges_{name}") for name, x in numbers.items()]).first()
    named, places = docs, []
    for i, name in enumerate(columns):
        if name in texts:
            found = text_ranges(docs, name, 1 << bits).select(F.col("value").alias(f"__value{i}"), F.col("range").alias(f"__range{i}"))
            named = named.join(found, F.col(name) == F.col(f"__value{i}"), "left")
            places.append(F.coalesce(f"__range{i}", F.lit(0)))
        else:
            number = F.coalesce(numbers[name], F.lit(float("-inf")))
            places.append(sum(((number > e).cast("int") for e in sorted(set(edges[f"edges_{name}"] or []))), F.lit(0)))
    placed = named.select(*docs.columns, F.array(*places).alias("__ranges"))
    return placed.withColumn("curve", hilbert_index([F.col("__ranges")[i] for i in range(len(columns))], bits)).drop("__ranges")


def sharded(docs: DataFrame, columns: list[str], shards: int, bits: int = BITS) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, its place there from 0, along the curve.

    Shards differ by one row at most. Only keys and metadata should be passed: the
    rows are sorted and stored once. Rows with equal metadata and doc_id may take
    each other's place. An empty table gives an empty result.
    """
    ordered = curve_order(docs, columns, bits).repartitionByRange("curve", "doc_id").sortWithinPartitions("curve", "doc_id")
    # The id counts rows within a partition, and partitions in its upper bits, so ranks need no sort in one task.
    ranked = stored(ordered.withColumn("__row", F.monotonically_increasing_id()), "curve-order")
    part, within = F.shiftright("__row", 33), F.col("__row").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = {r["part"]: r["n"] for r in ranked.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).collect()}
    total, starts = 0, []
    for p in sorted(sizes):
        starts.append((p, total))
        total += sizes[p]
    before = docs.sparkSession.createDataFrame(starts, "__part long, __before long")
    rank = F.col("__before") + within
    shard = F.floor(rank * shards / F.lit(max(total, 1)))
    placed = ranked.join(F.broadcast(before), part == F.col("__part"))  # one row per partition
    return placed.select(
        *docs.columns,
        "curve",
        shard.cast("int").alias("shard"),
        (rank - F.ceil(shard * total / F.lit(shards))).cast("long").alias("slot"),
    )
