"""Spending reports over the wide expense fact.

Money columns are summed as integer cents and rounded once, half away from
zero, from the exact value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitbook.functions.exact import cents, from_cents, round_div, round_mean, scaled
from splitbook.functions.text import participant_list
from splitbook.operators.stats import exact_median_cents

# Price bands: upper bounds (exclusive) in ascending order; the rest, and NULL, is the last band.
PRICE_BANDS = (("Small", 100), ("Standard", 200), ("Moderate", 300), ("Big", 500))
TOP_BAND = "Huge"

ALL_SHARED, ONE_ON_ONE, SEMI_SHARED = "all-shared", "one-on-one-shared", "semi-shared"


def monthly_spending(fact: DataFrame) -> DataFrame:
    """What each payer paid per month (not their share). NULL user and month are groups too."""
    return fact.groupBy("username", "year_month").agg(
        from_cents(F.sum(cents(F.col("price")))).alias("total_spending")
    )


def spending_and_entries(fact: DataFrame) -> DataFrame:
    """Spending and distinct entries per user and month, both from the same grouping of the fact."""
    entries = fact.groupBy("username", "year_month", "date", "items", "price").agg(F.count(F.lit(1)).alias("k"))
    complete = F.col("username").isNotNull() & F.col("date").isNotNull() & F.col("items").isNotNull() & F.col("price").isNotNull()
    return entries.groupBy("username", "year_month").agg(
        from_cents(F.sum(cents(F.col("price")) * F.col("k"))).alias("total_spending"), F.count_if(complete).alias("entry_count")
    )


def monthly_share(spending: DataFrame) -> DataFrame:
    """Each user's percentage of the month's combined spending.

    Month totals are at most one row per calendar month (plus NULL), a bounded
    table, so they are broadcast back instead of shuffling the spending rows
    through a window.
    """
    totals = spending.groupBy(F.col("year_month").alias("__ym")).agg(
        F.sum("total_spending").alias("monthly_total_combined")
    )
    joined = spending.join(F.broadcast(totals), F.col("year_month").eqNullSafe(F.col("__ym")), "left").select(
        "username",
        "year_month",
        F.col("total_spending").alias("user_monthly_spending"),
        F.col("monthly_total_combined").cast("decimal(18,2)").alias("monthly_total_combined"),
    )
    share_bp = round_div(cents(F.col("user_monthly_spending")) * F.lit(10000), cents(F.col("monthly_total_combined")))
    return joined.withColumn("user_monthly_share", scaled(share_bp, 2, 10, 2))


def entry_frequency(fact: DataFrame) -> DataFrame:
    """Distinct entries, mean and exact median price per user and month."""
    keys = ["username", "year_month"]
    base = fact.select(*keys, "date", "items", "price", cents(F.col("price")).alias("price_cents"))
    agg = base.groupBy(*keys).agg(
        F.count_distinct("date", "username", "items", "price").alias("entry_count"),
        F.sum("price_cents").alias("__sum"),
        F.count("price_cents").alias("__n"),
    )
    med = exact_median_cents(base, keys, "price_cents")
    out = agg.join(med, [agg[k].eqNullSafe(med[k]) for k in keys], "left").select(
        *[agg[k] for k in keys],
        "entry_count",
        round_mean(F.col("__sum"), F.col("__n"), 2, 10).alias("avg_price"),
        F.col("median_price"),
    )
    return out


def sharing_type(owed_all, owed_by, paid_by):
    lst = participant_list(owed_by)
    n = F.size(lst)
    return (
        F.when(owed_all == F.lit(True), F.lit(ALL_SHARED))
        .when((n == 1) | ((n == 2) & F.coalesce(F.array_contains(lst, paid_by), F.lit(False))), F.lit(ONE_ON_ONE))
        .otherwise(F.lit(SEMI_SHARED))
    )


def sharing_stats(fact: DataFrame, with_users_involved: bool = False) -> DataFrame:
    """Price statistics per sharing type and month.

    With ``with_users_involved`` an ``avg_users_involved`` column gives the mean
    number of listed participants.
    """
    typed = fact.select(
        sharing_type(F.col("owed_all"), F.col("owed_by"), F.col("paid_by")).alias("expense_type"),
        "year_month",
        "price",
        cents(F.col("price")).alias("c"),
        F.size(participant_list(F.col("owed_by"))).alias("__n"),
    )
    aggs = [
        F.min("price").cast("decimal(10,2)").alias("min_amount"),
        round_mean(F.sum("c"), F.count("c"), 2, 10).alias("avg_amount"),
        F.max("price").cast("decimal(10,2)").alias("max_amount"),
        from_cents(F.sum("c")).alias("total_amount"),
        F.count(F.lit(1)).alias("no_of_entries"),
    ]
    if with_users_involved:
        aggs.append(F.avg(F.when(F.col("__n") >= 0, F.col("__n"))).alias("avg_users_involved"))
    return typed.groupBy("expense_type", "year_month").agg(*aggs)


def price_band(price):
    expr = None
    for name, bound in PRICE_BANDS:
        cond = price < F.lit(bound)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(TOP_BAND))


def price_bands(fact: DataFrame) -> DataFrame:
    """Count and price statistics per price band and calendar week of month."""
    banded = fact.select(
        price_band(F.col("price")).alias("expense_category"),
        "year",
        "month",
        "week_of_month",
        "price",
        cents(F.col("price")).alias("c"),
    )
    return banded.groupBy("expense_category", "year", "month", "week_of_month").agg(
        F.count(F.lit(1)).alias("expense_count"),
        F.min("price").cast("decimal(10,2)").alias("min_expense"),
        round_mean(F.sum("c"), F.count("c"), 6, 16).alias("average_expense"),
        F.max("price").cast("decimal(10,2)").alias("max_expense"),
    )


def weekday_spending(fact: DataFrame) -> DataFrame:
    """Spending by weekday and part of month over fact rows inside the calendar."""
    rows = fact.filter(F.col("day_name").isNotNull()).select(
        "day_name", "month_third", "is_weekend", cents(F.col("price")).alias("c")
    )
    return rows.groupBy("day_name", "month_third").agg(
        F.first("is_weekend").alias("weekend"),
        F.count(F.lit(1)).alias("entries"),
        from_cents(F.sum("c")).alias("spend"),
        round_mean(F.sum("c"), F.count("c"), 2, 18).alias("avg_price"),
    )


def top_expenses_monthly(fact: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` largest entries of each month (a top-k report).

    Rows equal in (payer, time, items, price) count once, keeping the earliest
    date. The rank filter lets Spark keep only each task's top rows per month
    before the shuffle (window group limit), so a busy month never ships all
    its rows.
    """
    rows = (
        fact.filter(F.col("price").isNotNull() & F.col("year_month").isNotNull())
        .groupBy("paid_by", "entry_created_at", "items", "price")
        .agg(F.min("date").alias("date"))
        .withColumn("year_month", F.date_format("date", "yyyy-MM"))
    )
    w = Window.partitionBy("year_month").orderBy(
        F.col("price").desc(),
        F.col("entry_created_at").asc_nulls_last(),
        F.col("paid_by").asc(),
        F.col("items").asc(),
    )
    return (
        rows.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select("year_month", "rank", "paid_by", "items", "price", "date")
    )


def payer_totals(fact: DataFrame, symmetric: DataFrame) -> DataFrame:
    """Lifetime paid amount, paid entries and overall creditor flag per user."""
    paid = (
        fact.filter(F.col("username").isNotNull())
        .groupBy("username")
        .agg(F.sum(cents(F.col("price"))).alias("__paid"), F.count("price").alias("paid_entries"))
    )
    bal = (
        symmetric.filter(F.col("username").isNotNull())
        .groupBy("username")
        .agg(F.sum(cents(F.col("net_balance"))).alias("__net"))
    )
    both = paid.join(bal, "username", "full")
    net = F.coalesce(F.col("__net"), F.lit(0))
    return both.select(
        "username",
        from_cents(F.coalesce(F.col("__paid"), F.lit(0))).alias("total_paid"),
        F.coalesce(F.col("paid_entries"), F.lit(0)).cast("bigint").alias("paid_entries"),
        from_cents(net).alias("net_balance"),
        (net > 0).alias("is_creditor"),
    )
