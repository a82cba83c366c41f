"""What settling up clears between two people, and debts that cancel all round."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitbook.functions.exact import from_cents, units_to_cents
from splitbook.functions.text import unicode_strip
from splitbook.operators.debts import share_rows, summed_shares

SETTLED = "settled up with "


def _named(name: Column) -> Column:
    return unicode_strip(name) != ""


def _pairs(shares: DataFrame, *more: str) -> DataFrame:
    """Each share as money that ``user_a`` owes ``user_b`` (negative in the other direction), the names in text order."""
    a, b = F.least("debtor", "paid_by"), F.greatest("debtor", "paid_by")
    known = shares.filter(F.col("cents").isNotNull() & _named(F.col("debtor")) & _named(F.col("paid_by")))
    owed = F.when(F.col("debtor") == a, F.col("cents")).otherwise(-F.col("cents"))
    return known.select(a.alias("user_a"), b.alias("user_b"), owed.alias("cents"), "parts", *more)


def settlements(activities: DataFrame) -> DataFrame:
    """``user_a, user_b, at`` of each logged settle-up between two people; one per pair and minute."""
    other = F.substring("activity", len(SETTLED) + 1, 1 << 30)
    logged = activities.filter(
        F.startswith("activity", F.lit(SETTLED)) & F.col("activity_created_at").isNotNull() & _named(F.col("username")) & _named(other)
        & (other != F.col("username"))
    )
    return logged.select(
        F.least("username", other).alias("user_a"), F.greatest("username", other).alias("user_b"), F.col("activity_created_at").alias("at")
    ).distinct()


def settlement_cycles(fact: DataFrame, activities: DataFrame) -> DataFrame:
    """Debts of each pair by the settle-up that cleared them; ``settled_at`` is null for what is still open.

    A debt belongs to its pair's first settle-up at or after the entry's time. Debts are
    first summed per pair, minute and length of the participant list, so however many
    entries a pair shares, the window over its history has few rows a minute.
    """
    debts = _pairs(share_rows(fact), F.col("entry_created_at").alias("at")).filter(F.col("at").isNotNull())
    keys = ["user_a", "user_b", "at"]
    per_minute = debts.groupBy(*keys, "parts").agg(F.sum("cents").alias("cents"), F.count(F.lit(1)).alias("shares"))
    events = per_minute.withColumn("settled_at", F.lit(None).cast("timestamp_ntz")).unionByName(
        settlements(activities).withColumn("settled_at", F.col("at")), allowMissingColumns=True
    )
    # Rows of the same minute are peers, so a settle-up clears the debts of its own minute.
    # Latest first, each row adds to the minimum so far; the other way round, each would go through all later rows.
    from_now_on = Window.partitionBy("user_a", "user_b").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cleared = events.withColumn("settled_at", F.min("settled_at").over(from_now_on))
    sums = summed_shares(cleared, ["user_a", "user_b", "settled_at"], ["cents"], ("shares", F.sum, "shares"))
    return sums.select(
        "user_a",
        "user_b",
        "settled_at",
        F.coalesce("shares", F.lit(0)).cast("bigint").alias("shares"),
        from_cents(F.coalesce(units_to_cents(F.col("cents")), F.lit(0))).alias("net_owed"),
    )


def open_debts(fact: DataFrame) -> DataFrame:
    """``debtor, creditor, cents``: what one person owes another over all time, less the reverse; one row per pair in debt."""
    sums = summed_shares(_pairs(share_rows(fact)), ["user_a", "user_b"], ["cents"])
    owed = sums.select("user_a", "user_b", units_to_cents(F.col("cents")).alias("cents")).filter("cents != 0")
    forward = F.col("cents") > 0
    return owed.select(
        F.when(forward, F.col("user_a")).otherwise(F.col("user_b")).alias("debtor"),
        F.when(forward, F.col("user_b")).otherwise(F.col("user_a")).alias("creditor"),
        F.abs("cents").alias("cents"),
    )


def debt_rings(debts: DataFrame) -> DataFrame:
    """Rings of three or four people who each owe the next, with the amount that can be cancelled all round.

    Each ring is found from the member with the most debts and credits (``top``). Two
    steps from it lead over people with fewer, so a hub with thousands of partners is
    never joined with itself: the steps number the debts times the lesser of their ends'
    partners at most.
    """
    debts = debts.checkpoint()
    ends = debts.select(F.explode(F.array("debtor", "creditor")).alias("name"))
    rank = ends.groupBy("name").agg(F.count(F.lit(1)).alias("partners")).select("name", F.struct("partners", "name").alias("rank"))

    def ranked(end: str) -> DataFrame:
        return rank.select(F.col("name").alias(end), F.col("rank").alias(f"{end}_rank"))

    edges = debts.join(ranked("debtor"), "debtor").join(ranked("creditor"), "creditor").checkpoint()

    def steps(*names: str) -> DataFrame:
        """The debts, with their columns named for the two members and the amount between them."""
        a, b = names
        return edges.select(
            F.col("debtor").alias(a), F.col("creditor").alias(b), F.col("cents").alias(f"{a}_{b}"),
            F.col("debtor_rank").alias(f"{a}_rank"), F.col("creditor_rank").alias(f"{b}_rank"),
        )

    def below(member: str) -> Column:
        return F.col(f"{member}_rank") < F.col("top_rank")

    away = steps("top", "next").filter(below("next")).join(steps("next", "far").drop("next_rank"), "next").filter(below("far"))
    away = away.select("top", "next", "far", "top_next", "next_far")
    back = steps("last", "top").filter(below("last")).join(steps("far", "last").drop("last_rank"), "last").filter(below("far"))
    back = back.select("top", "last", "far", "far_last", "last_top")
    closing = steps("far", "top").select("far", "top", "far_top")

    def ring(found: DataFrame, members: list[str], amounts: list[str]) -> DataFrame:
        order = F.array(*members)
        first = F.array_position(order, F.array_min(order)).cast("int")
        turned = F.concat(F.slice(order, first, len(members)), F.slice(order, F.lit(1), first - 1))
        return found.select(turned.alias("members"), from_cents(F.least(*amounts)).alias("amount"))

    rings = [
        ring(away.join(closing, ["far", "top"]), ["top", "next", "far"], ["top_next", "next_far", "far_top"]),
        ring(away.join(back, ["far", "top"]), ["top", "next", "far", "last"], ["top_next", "next_far", "far_last", "last_top"]),
    ]
    return reduce(DataFrame.unionByName, rings)
