"""Further analyses: spikes, outliers, edit and back-dating habits, forecasts and risk.

All of them are aggregates and windows over per-user or per-month rows that
are already reduced, so no window ever runs over raw facts without a
partition key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitbook.functions import text as T
from splitbook.functions.exact import cents, round_mean
from splitbook.operators.calendar import in_calendar, year_month
from splitbook.operators.spending import monthly_share, spending_and_entries
from splitbook.operators.stats import middle_values

SPIKE_FACTOR = 2
OUTLIER_SCORE = 6
OUTLIER_MIN_ROWS = 10


def spending_spikes(spending: DataFrame, k: int = SPIKE_FACTOR) -> DataFrame:
    """User-months spending more than ``k`` times the mean of the user's previous three months with spending."""
    rows = spending.filter(
        F.col("username").isNotNull() & F.col("year_month").isNotNull() & F.col("total_spending").isNotNull()
    ).select("username", "year_month", "total_spending", cents(F.col("total_spending")).alias("c"))
    w = Window.partitionBy("username").orderBy("year_month").rowsBetween(-3, -1)
    with_base = rows.withColumn("__sum", F.sum("c").over(w)).withColumn("__n", F.count("c").over(w))
    return with_base.filter(
        (F.col("__n") > 0) & (F.col("__sum") > 0) & (F.col("c") * F.col("__n") > F.lit(k) * F.col("__sum"))
    ).select(
        "username",
        "year_month",
        F.col("total_spending").cast("decimal(18,2)").alias("total_spending"),
        round_mean(F.col("__sum"), F.col("__n"), 2, 18).alias("baseline"),
        (F.col("c") * F.col("__n") / F.col("__sum")).cast("double").alias("ratio"),
    )


def user_month_scorecard(fact: DataFrame, symmetric: DataFrame, activities: DataFrame) -> DataFrame:
    """One row per user and month combining paid amount, share, entries, balance and activity.

    Every source is already one row per (user, month); they are stacked and
    folded by one aggregation instead of a chain of outer joins.
    """
    verb = T.activity_verb(F.col("activity"))
    acts = (
        activities.filter(F.col("username").isNotNull() & in_calendar(F.col("date")))
        .groupBy("username", year_month(F.col("date")).alias("year_month"))
        .agg(F.count(F.lit(1)).alias("activity_count"), F.count_if(T.is_visit(verb)).alias("visits"))
    )
    paid = spending_and_entries(fact)
    parts = [
        monthly_share(paid).select("username", "year_month", F.col("user_monthly_spending").alias("total_spending"), "user_monthly_share"),
        paid.select("username", "year_month", "entry_count"),
        symmetric.select("username", "year_month", "net_balance"),
        acts,
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).filter(
        F.col("username").isNotNull() & F.col("year_month").isNotNull()
    )
    return stacked.groupBy("username", "year_month").agg(
        F.max("total_spending").cast("decimal(18,2)").alias("total_spending"),
        F.max("user_monthly_share").cast("decimal(10,2)").alias("user_monthly_share"),
        F.max("entry_count").cast("bigint").alias("entry_count"),
        F.max("net_balance").cast("decimal(18,2)").alias("net_balance"),
        F.max("activity_count").cast("bigint").alias("activity_count"),
        F.max("visits").cast("bigint").alias("visits"),
    )


def price_outliers(entries: DataFrame, score: float = OUTLIER_SCORE, min_rows: int = OUTLIER_MIN_ROWS) -> DataFrame:
    """Entries whose price is more than ``score`` median absolute deviations from the payer's median.

    Both medians come from counts per payer and price. Entries only meet their payer's
    two figures, with no keyed step after that join, so adaptive execution can split a
    payer with many entries. Work is in half-cents so medians of even counts stay exact.
    """
    rows = entries.filter(F.col("paid_by").isNotNull() & (F.col("price") > 0)).select(
        "paid_by", "entry_created_at", "items", "price", (cents(F.col("price")) * 2).alias("p2")
    )
    prices = rows.groupBy("paid_by", "p2").agg(F.count(F.lit(1)).alias("k"))
    middle = (F.col("lo") + F.col("hi")) / 2
    med = middle_values(prices, ["paid_by"], "p2", "k").filter(F.col("n") >= min_rows).select("paid_by", middle.alias("m2"))
    dev = prices.join(med, "paid_by").select("paid_by", "m2", "k", F.abs(F.col("p2") - F.col("m2")).alias("d2"))
    usual = middle_values(dev, ["paid_by", "m2"], "d2", "k").select("paid_by", "m2", middle.alias("mad2")).filter(F.col("mad2") > 0)
    d2 = F.abs(F.col("p2") - F.col("m2"))
    return rows.join(usual, "paid_by").filter(d2 > F.lit(score) * F.col("mad2")).select(
        "paid_by", "entry_created_at", "items", "price", (d2 / F.col("mad2")).cast("double").alias("score")
    )


def change_tracking(entries: DataFrame) -> DataFrame:
    """Entries, edited entries and mean edit delay (minutes) per payer and creation month."""
    rows = entries.filter(F.col("entry_created_at").isNotNull()).select(
        "paid_by",
        F.date_format("entry_created_at", "yyyy-MM").alias("year_month"),
        "entry_updated_at",
        (F.timestamp_diff("SECOND", F.col("entry_created_at"), F.col("entry_updated_at")) / F.lit(60.0)).alias("delay"),
    )
    return rows.groupBy("paid_by", "year_month").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count("entry_updated_at").alias("edited_entries"),
        F.avg("delay").alias("avg_edit_delay_minutes"),
    )


def backdating_report(entries: DataFrame) -> DataFrame:
    """How often and how far each typist dates entries before the day they typed them."""
    rows = entries.filter(F.col("date").isNotNull() & F.col("entry_created_at").isNotNull()).select(
        "entry_created_by", F.datediff(F.to_date("entry_created_at"), F.col("date")).alias("lag")
    )
    return rows.groupBy("entry_created_by").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("lag") > 0).alias("backdated"),
        F.max("lag").cast("int").alias("max_lag_days"),
        F.avg("lag").alias("mean_lag_days"),
    )


def approx_price_quantiles(entries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile price per month (rank error below n / accuracy)."""
    rows = entries.filter(F.col("price").isNotNull() & F.col("date").isNotNull()).select(
        year_month(F.col("date")).alias("year_month"), "price"
    )
    agg = rows.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.select(
        "year_month",
        "n",
        F.col("q")[0].cast("decimal(10,2)").alias("p50"),
        F.col("q")[1].cast("decimal(10,2)").alias("p90"),
        F.col("q")[2].cast("decimal(10,2)").alias("p99"),
    )


def spending_shifts(monthly: DataFrame, shortest: int = 3) -> DataFrame:
    """The month in which each payer's spending moved to a lasting new level.

    A payer's months, without gaps, are cut into two parts of at least ``shortest``
    months so that the parts' means leave the least variation. ``explained`` is the share
    of the variation that the cut accounts for. Sums up to each month are enough for
    that, so a payer has one row per month and no list of months is built.
    """
    known = monthly.filter(F.col("username").isNotNull() & F.col("year_month").isNotNull() & F.col("total_spending").isNotNull())
    rows = known.select("username", F.to_date("year_month", "yyyy-MM").alias("month"), cents(F.col("total_spending")).alias("spent"))
    spans = rows.groupBy("username").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    months = spans.select("username", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    series = months.join(rows, ["username", "month"], "left").withColumn("spent", F.coalesce("spent", F.lit(0)))
    user = Window.partitionBy("username")
    before = user.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    spent = F.col("spent").cast("double")
    cuts = series.select(
        "username",
        "month",
        F.count("spent").over(before).alias("n_before"),
        F.sum("spent").over(before).alias("sum_before"),
        F.count("spent").over(user).alias("n"),
        F.sum("spent").over(user).alias("total"),
        F.var_pop(spent).over(user).alias("variance"),
        (F.min("spent").over(user) < F.max("spent").over(user)).alias("varies"),
    )
    n_after, sum_after = F.col("n") - F.col("n_before"), F.col("total") - F.col("sum_before")
    apart = F.col("sum_before") / F.col("n_before") - sum_after / n_after
    explained = F.col("n_before") * n_after * apart * apart / (F.col("n") * F.col("n") * F.col("variance"))
    valid = cuts.filter(F.col("varies") & (F.col("n_before") >= shortest) & (n_after >= shortest))
    scored = valid.select(
        "username",
        F.date_format("month", "yyyy-MM").alias("shift_month"),
        round_mean(F.col("sum_before"), F.col("n_before")).alias("mean_before"),
        round_mean(sum_after, n_after).alias("mean_after"),
        F.least(F.lit(1.0), explained).alias("explained"),
    )
    # Equal cuts can differ in the last digits of a double.
    best = F.max_by(F.struct("shift_month", "mean_before", "mean_after", "explained"), F.struct(F.round("explained", 12), -F.to_unix_timestamp("shift_month", F.lit("yyyy-MM"))))
    return scored.groupBy("username").agg(best.alias("best")).select("username", "best.*")
