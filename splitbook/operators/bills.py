"""Recurring bills: weekly and monthly expenses in each payer's entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitbook.functions.text import unicode_strip

#: Days between two payments, and how far a payment may be off.
PERIODS = {"weekly": (7, 7), "monthly": (28, 31)}
SLACK = 2
#: A bill has this many payments that follow another by one period, and they are most of its payments.
FEWEST_REPEATS, LEAST_SHARE = 5, 0.6


def recurring_expenses(entries: DataFrame) -> DataFrame:
    """Bills that a payer pays every week or month, with their usual price and next expected date.

    Payments of one payer for one item at one price are a candidate. A payment repeats
    a bill if another one lies a period before it; unlike the gaps between neighbours,
    that isn't upset by other purchases in between. A weekly bill also has payments a
    month apart, so only payments without one a week before count for a monthly bill.
    Each candidate has one row per day at most, whatever the number of entries.
    """
    item = F.lower(unicode_strip(F.col("items")))
    named = (unicode_strip(F.col("paid_by")) != "") & (item != "")
    rows = entries.filter(named & F.col("date").isNotNull() & F.col("price").isNotNull()).select("paid_by", item.alias("item"), "price", "date")
    days = rows.groupBy("paid_by", "item", "price", "date").agg(F.count(F.lit(1)).alias("entries"))
    series = Window.partitionBy("paid_by", "item", "price")
    by_day = series.orderBy(F.unix_date("date"))

    def earlier(period: str):
        """Whether there is a payment one period before."""
        shortest, longest = PERIODS[period]
        return F.count("date").over(by_day.rangeBetween(-longest - SLACK, -shortest + SLACK)) > 0

    linked = days.withColumns({"weekly": earlier("weekly"), "monthly": earlier("monthly")}).withColumn("monthly", F.col("monthly") & ~F.col("weekly"))
    counts = []
    for period in PERIODS:
        counts += [F.count_if(period).alias(f"{period}_repeats"), F.max(F.when(F.col(period), F.col("date"))).alias(f"{period}_last")]
    found = linked.groupBy("paid_by", "item", "price").agg(F.count(F.lit(1)).alias("days"), F.sum("entries").alias("entries"), *counts)
    due = {"weekly": F.date_add("weekly_last", 7), "monthly": F.add_months("monthly_last", 1)}
    bills = F.array(*[
        F.struct(F.lit(p).alias("period"), F.col(f"{p}_repeats").alias("repeats"), due[p].alias("next_due")) for p in PERIODS
    ])
    # The usual price is that of all the payer's entries for the item.
    usual = F.max_by("price", F.struct("entries", -F.col("price"))).over(Window.partitionBy("paid_by", "item"))
    candidates = found.withColumn("amount", usual).select("paid_by", "item", "amount", "days", F.explode(bills).alias("bill"))
    real = (F.col("bill.repeats") >= FEWEST_REPEATS) & (F.col("bill.repeats") >= LEAST_SHARE * (F.col("days") - 1))
    return candidates.filter(real).groupBy("paid_by", "item", F.col("bill.period").alias("period")).agg(
        F.first("amount").alias("amount"), F.max_by("bill.next_due", "bill.repeats").alias("next_due")
    )
