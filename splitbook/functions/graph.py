"""Connected components of a graph held as an edge table.

Each round every node joins the smallest of its neighbours and itself, in an
order that is drawn anew for each round, and the graph is contracted to the
chosen nodes. A round removes a constant share of the nodes on average, so a
chain of n nodes takes about log(n) rounds, and the edge table shrinks with
it. Each round's tables are stored: lineage stays one round long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitbook.sources.versions import write_version


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written below the checkpoint directory and read from there, for work in rounds.

    A checkpoint keeps the size that Spark estimates for the query behind it, and a join
    multiplies the estimates of its sides. Over the rounds that number would grow to
    millions of digits in the driver's memory. Files have a size of their own.
    """
    spark = rows.sparkSession
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to choose where the tables of each round are written")
    return spark.read.schema(rows.schema).parquet(write_version(rows, f"{folder}/rounds"))


def _order(node: Column, turn: int) -> Column:
    """Sort key of a node: its own value in the first round (stars collapse at once), then a hash."""
    first = F.lit(0).cast("long") if turn == 0 else F.xxhash64(node, F.lit(turn))
    return F.struct(first.alias("draw"), node.alias("node"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (src, dst); a component is named by its smallest node.

    Direction, repeated edges and loops make no difference; edges with a null
    end are ignored. Nodes without an edge to another node do not appear.
    """
    real = F.col("src") != F.col("dst")
    edges = stored(edges.select("src", "dst").filter(real))
    joined: list[DataFrame] = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        turn = len(joined)
        nearest = both.groupBy("src").agg(F.min(_order(F.col("dst"), turn)).alias("best"))
        root = F.least("best", _order(F.col("src"), turn))["node"]
        chosen = stored(nearest.select(F.col("src").alias("node"), root.alias("root")))
        joined.append(chosen)
        src = chosen.select(F.col("node").alias("src"), F.col("root").alias("__src"))
        dst = chosen.select(F.col("node").alias("dst"), F.col("root").alias("__dst"))
        edges = stored(
            edges.join(src, "src").join(dst, "dst").select(F.col("__src").alias("src"), F.col("__dst").alias("dst"))
            .filter(real).distinct()
        )
    if not joined:
        return edges.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    found = joined.pop()
    while joined:
        later = found.select(F.col("node").alias("root"), F.col("root").alias("__root"))
        found = stored(joined.pop().join(later, "root", "left").select("node", F.coalesce("__root", "root").alias("root")))
    # Written first: a join right above an aggregate could not split a large component over tasks.
    names = stored(found.groupBy("root").agg(F.min("node").alias("component")))
    return found.join(names, "root").select("node", "component")
