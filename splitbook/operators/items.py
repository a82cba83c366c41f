"""What gets bought: purchase tokens, keyword categories and category votes.

Item texts are free text ("Milk, bread & auto"). They are split into
normalised tokens, each token gets a category from a keyword dictionary, and
each logged entry gets the category most of its tokens point to. Everything is
built-in expressions and aggregates; no Python worker is involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitbook.functions import text as T
from splitbook.functions.exact import cents, int_div, round_mean, share_units, from_cents, units_to_cents

GROUP_KEYS = ["items", "username", "activity_created_at"]


def item_tokens(fact: DataFrame) -> DataFrame:
    """One row per fact row and surviving token: ``items, username, activity_created_at, token``."""
    return fact.filter(F.col("items").isNotNull()).select(
        *GROUP_KEYS, F.explode(T.item_tokens(F.col("items"))).alias("token")
    )


def item_category(tokens: DataFrame) -> DataFrame:
    """Each distinct token with its dictionary category."""
    return tokens.select("token").distinct().select("token", T.item_category(F.col("token")).alias("category"))


def _voted(tokens: DataFrame, with_tokens: bool = False) -> DataFrame:
    """One row per (items, username, activity time) group with its voted ``category``.

    The dictionary's categories are a fixed set, so one aggregation counts the
    group's tokens per category (map-side partial counts, one shuffle). The
    winner has the most tokens, ties to the alphabetically lowest name; groups
    with a NULL user or time do not vote and get ``other``. With
    ``with_tokens`` the group's distinct tokens come along (a group is one item
    text, so the set is small).
    """
    names = sorted({c for c, _ in T.CATEGORY_KEYWORDS})
    cat = F.col("__cat")
    aggs = [F.count_if(cat == F.lit(n)).alias(f"__c{i}") for i, n in enumerate(names)]
    if with_tokens:
        aggs.append(F.collect_set("token").alias("tokens"))
    categorised = tokens.withColumn("__cat", T.item_category(F.col("token")))
    counts = categorised.groupBy(*GROUP_KEYS).agg(*aggs)
    top = F.greatest(*[F.col(f"__c{i}") for i in range(len(names))])
    voting = F.col("username").isNotNull() & F.col("activity_created_at").isNotNull() & (top > 0)
    winner = F.coalesce(*[F.when(F.col(f"__c{i}") == top, F.lit(n)) for i, n in enumerate(names)])
    category = F.when(voting, winner).otherwise(F.lit(T.DEFAULT_CATEGORY))
    keep = GROUP_KEYS + (["tokens"] if with_tokens else [])
    return counts.select(*keep, category.alias("category"))


def entry_category_vote(tokens: DataFrame) -> DataFrame:
    """The winning non-``other`` category per (items, username, activity time) group."""
    return _voted(tokens).select(*GROUP_KEYS, "category")


def with_votes(df: DataFrame, votes: DataFrame) -> DataFrame:
    """Attach the group's voted category (NULL keys compare equal); ``other`` when absent."""
    v = votes.select(*[F.col(k).alias(f"__v_{k}") for k in GROUP_KEYS], F.col("category").alias("__vote"))
    cond = [F.col(k).eqNullSafe(F.col(f"__v_{k}")) for k in GROUP_KEYS]
    joined = df.join(v, cond, "left")
    return joined.withColumn("category", F.coalesce(F.col("__vote"), F.lit(T.DEFAULT_CATEGORY))).drop(
        "__vote", *[f"__v_{k}" for k in GROUP_KEYS]
    )


def top_item_categories(tokens: DataFrame) -> DataFrame:
    """Token frequency and sorted distinct phrasings per voted category, most frequent first.

    Token rows equal in (items, token, username, time) count once, so a group
    contributes each distinct token once to its category; the vote and the
    distinct tokens come from the same per-group aggregation, with no join
    back. Tokens are counted per category first, and these counts give both columns.
    """
    rows = _voted(tokens, with_tokens=True).select("category", F.explode("tokens").alias("token"))
    counts = rows.groupBy("category", "token").agg(F.count(F.lit(1)).alias("n"))
    return (
        counts.groupBy("category")
        .agg(F.sum("n").alias("frequency"), F.array_sort(F.collect_list("token")).alias("original_phrasings"))
        .select(F.col("category").alias("expense_final_category"), "frequency", "original_phrasings")
        .orderBy(F.col("frequency").desc(), F.col("expense_final_category").asc())
    )


def item_frequency(fact: DataFrame) -> DataFrame:
    """Purchases, spend (price split evenly over a text's tokens) and mean price per token and user."""
    rows = fact.filter(F.col("items").isNotNull()).select(
        "username", "price", T.item_tokens(F.col("items")).alias("__t")
    )
    exploded = rows.select(
        "username",
        cents(F.col("price")).alias("c"),
        F.size("__t").alias("parts"),
        F.explode("__t").alias("token"),
    )
    per_length = exploded.groupBy("token", "username", "parts").agg(
        F.count(F.lit(1)).alias("k"), F.sum("c").alias("c"), F.count("c").alias("n")
    )
    agg = per_length.groupBy("token", "username").agg(
        F.sum("k").alias("purchases"),
        F.sum(share_units(F.col("c"), F.col("parts"))).alias("__u"),
        F.sum("c").alias("__c"),
        F.sum("n").alias("__n"),
    )
    return agg.select(
        "token",
        "username",
        T.item_category(F.col("token")).alias("category"),
        "purchases",
        from_cents(units_to_cents(F.col("__u"))).alias("total_spent"),
        round_mean(F.col("__c"), F.col("__n"), 2, 18).alias("avg_price"),
    )


def monthly_category_spend(fact: DataFrame, votes: DataFrame) -> DataFrame:
    """Fact rows and spend per user, month and voted category (rows with NULL items are ``other``)."""
    rows = with_votes(fact.select(*GROUP_KEYS, "year_month", "price"), votes)
    return rows.groupBy("username", "year_month", "category").agg(
        F.count(F.lit(1)).alias("entries"),
        from_cents(F.sum(cents(F.col("price")))).alias("spend"),
    )


# --- frequent tokens in one pass ---------------------------------------------

def approx_top_tokens(tokens: DataFrame, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Tokens whose share of all token rows is at least ``support``, with estimated counts.

    One aggregate with bounded memory: a frequent-items sketch beside the row
    count. Tokens are reported from ``support - error / 2`` on, and no more than
    the inverse of that share can reach it, so the sketch's list cuts none off.
    """
    threshold = support - error / 2
    top = F.expr(f"approx_top_k(token, {int(1 / threshold) + 1}, {int(8 / error)})")
    found = tokens.agg(top.alias("top"), F.count("*").alias("total")).select("total", F.inline("top"))
    return found.filter(F.col("count") >= F.lit(threshold) * F.col("total")).select(
        F.col("item").alias("token"), F.col("count").alias("est_count")
    )


# --- near-duplicate item texts ---------------------------------------------------


def similar_item_texts(entries: DataFrame, num: int = 9, den: int = 10) -> DataFrame:
    """Pairs of distinct item texts whose token sets have Jaccard similarity >= num/den.

    Texts with identical token sets (spelling variants such as case or padding)
    pair up directly by a join on the set, with similarity 1. Distinct sets are
    compared by prefix filtering: each set's tokens are ordered rarest first
    (by how many sets use them, then by text) and only the first
    ``|s| - ceil(t*|s|) + 1`` are kept. Two sets at or above the threshold always
    share a prefix token, and common tokens rarely sit in a prefix, so the
    self-join on prefix tokens stays small. A length filter (``t*|a| <= |b|``)
    prunes further; every candidate is then scored exactly and expanded back
    to its texts.
    """
    texts = (
        entries.filter(F.col("items").isNotNull())
        .select(F.col("items").alias("text"))
        .distinct()
        .withColumn("set", F.array_sort(F.array_distinct(T.item_tokens(F.col("text")))))
        .filter(F.size("set") > 0)
        .withColumn("set_key", F.concat_ws("\u0001", "set"))
    )
    # Different sets come this close only from a certain size on: at 9/10, 9 of 10 tokens.
    comparable = F.size("set") * F.lit(den - num) >= F.lit(num)
    members = texts.select("set_key", "set").filter(comparable).distinct().select(
        "set_key", "set", F.size("set").alias("n"), F.explode("set").alias("token")
    )
    df = members.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    rank = Window.partitionBy("set_key").orderBy("df", "token")
    prefix_len = F.col("n") - int_div(F.col("n") * F.lit(num) + F.lit(den - 1), F.lit(den)) + F.lit(1)
    prefixes = (
        members.join(df, "token")
        .withColumn("__r", F.row_number().over(rank))
        .filter(F.col("__r") <= prefix_len)
        .select("token", "set_key", "set", "n")
    )
    a = prefixes.select(*[F.col(c).alias(f"a_{c}") for c in ("token", "set_key", "set", "n")])
    b = prefixes.select(*[F.col(c).alias(f"b_{c}") for c in ("token", "set_key", "set", "n")])
    cand = (
        a.join(
            b,
            (F.col("a_token") == F.col("b_token"))
            & (F.col("a_set_key") < F.col("b_set_key"))
            & (F.col("a_n") * F.lit(num) <= F.col("b_n") * F.lit(den))
            & (F.col("b_n") * F.lit(num) <= F.col("a_n") * F.lit(den)),
        )
        .select("a_set_key", "b_set_key", "a_set", "b_set")
        .dropDuplicates(["a_set_key", "b_set_key"])
    )
    inter = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size(F.array_union("a_set", "b_set"))
    set_pairs = cand.filter(inter * F.lit(den) >= union * F.lit(num)).select(
        "a_set_key", "b_set_key", (inter / union).alias("similarity")
    )
    ta = texts.select(F.col("set_key").alias("a_set_key"), F.col("text").alias("ta"))
    tb = texts.select(F.col("set_key").alias("b_set_key"), F.col("text").alias("tb"))
    across = set_pairs.join(ta, "a_set_key").join(tb, "b_set_key").select(
        F.least("ta", "tb").alias("text_a"), F.greatest("ta", "tb").alias("text_b"), "similarity"
    )
    variants = texts.select("set_key", "text")
    within = (
        variants.alias("x")
        .join(variants.alias("y"), "set_key")
        .filter(F.col("x.text") < F.col("y.text"))
        .select(F.col("x.text").alias("text_a"), F.col("y.text").alias("text_b"), F.lit(1.0).alias("similarity"))
    )
    return within.unionByName(across)
