"""Purchases that go together: sets of tokens that many entries hold."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitbook.functions.text import item_tokens

SHARE_OF_BASKETS, FEWEST_BASKETS = 0.001, 5
RESULT = "tokens array<string>, baskets bigint, lift double"


def item_baskets(entries: DataFrame) -> DataFrame:
    """``tokens``: the distinct purchases of each entry that names any."""
    tokens = F.array_distinct(item_tokens(F.col("items")))
    return entries.select(tokens.alias("tokens")).filter(F.size("tokens") > 0)


def frequent_item_sets(entries: DataFrame) -> DataFrame:
    """Sets of two or more purchases in at least 0.1% of the baskets and in at least five.

    ``lift`` says how many times more often the set occurs than if its purchases were
    bought independently. Frequent-pattern growth deals the baskets out by purchase, so
    no candidate sets are generated and no purchase's baskets meet in one task.
    """
    baskets = item_baskets(entries).checkpoint()
    total = baskets.count()
    if not total:
        return entries.sparkSession.createDataFrame([], RESULT)
    fewest = max(FEWEST_BASKETS, -(-total // round(1 / SHARE_OF_BASKETS)))
    # Half a basket less than the least count, so that rounding can't raise it by one.
    growth = FPGrowth(itemsCol="tokens", minSupport=min(1.0, (fewest - 0.5) / total))
    found = growth.fit(baskets).freqItemsets.filter(F.col("freq") >= fewest).checkpoint()
    single = found.filter(F.size("items") == 1).select(F.col("items")[0].alias("token"), F.log(F.col("freq") / total).alias("share"))
    sets = found.filter(F.size("items") > 1).select(F.array_sort("items").alias("tokens"), "freq")
    by_token = sets.select("*", F.explode("tokens").alias("token")).join(single, "token")
    lift = F.exp(F.log(F.first("freq") / total) - F.sum("share"))
    return by_token.groupBy("tokens").agg(F.first("freq").cast("bigint").alias("baskets"), lift.alias("lift"))
