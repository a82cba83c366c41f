"""Exact order statistics that scale with skewed groups.

A median needs the whole group in order. Instead of collecting a group's
values into one buffer, values are first counted per (group, value) with a
map-side partial aggregate, so a hot group shrinks to its number of distinct
values; a running count over those sorted values then locates the middle ranks.
Window sorting spills to disk, so no group has to fit in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitbook.functions.exact import int_div, round_div, scaled


def middle_values(df: DataFrame, keys: list[str], value: str, weight: str | None = None) -> DataFrame:
    """Per group: ``n`` (non-NULL values) and the two middle values ``lo`` and ``hi``.

    For an odd count ``lo == hi``; the median is ``(lo + hi) / 2``. With ``weight`` a
    row stands for so many equal ones.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.sum(F.col(weight) if weight else F.lit(1)).alias("__c"))
    running = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    ranked = counts.withColumn("__cum", F.sum("__c").over(running)).withColumn("__n", F.sum("__c").over(whole))
    lo_rank = int_div(F.col("__n") + F.lit(1), F.lit(2))
    hi_rank = int_div(F.col("__n"), F.lit(2)) + F.lit(1)

    def covers(rank: Column) -> Column:
        return (F.col("__cum") - F.col("__c") < rank) & (rank <= F.col("__cum"))

    return ranked.groupBy(*keys).agg(
        F.first("__n").alias("n"),
        F.min(F.when(covers(lo_rank), F.col(value))).alias("lo"),
        F.min(F.when(covers(hi_rank), F.col(value))).alias("hi"),
    )


def exact_median_cents(df: DataFrame, keys: list[str], cents_col: str, out: str = "median_price") -> DataFrame:
    """Exact median of an integer-cents column per group, as ``decimal(10,2)``.

    The mean of the two middle values is rounded half away from zero to cents.
    """
    mid = middle_values(df, keys, cents_col)
    median_cents = round_div(F.col("lo") + F.col("hi"), F.lit(2))
    return mid.select(*keys, scaled(median_cents, 2, 10, 2).alias(out))
