"""Accounts that probably belong to one person although their usernames differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitbook.functions.parsing import parse_signup_time
from splitbook.functions.text import unicode_strip

#: Days between two signups, by level; further apart is ``later``.
SIGNUP_LEVELS = {"next day": 1, "same week": 7}
ADDED_NUMBER = r"[_.-]\d{1,2}$"
ROUNDS, SMOOTHING = 200, 0.5


def distinct_accounts(current_members: DataFrame) -> DataFrame:
    """``id, name, signup`` of each account; of those whose names differ in case or spaces only, the one with the smallest id."""
    name = F.lower(unicode_strip(F.col("username")))
    signup = parse_signup_time(F.replace("user_created_at", F.lit("'"), F.lit("")))
    rows = current_members.select(F.col("_id").alias("id"), name.alias("name"), F.to_date(signup).alias("signup")).filter("name != ''")
    return rows.groupBy("name").agg(F.min_by(F.struct("id", "signup"), "id").alias("a")).select("a.id", "name", "a.signup")


def similar_names(accounts: DataFrame) -> DataFrame:
    """Pairs of accounts whose names are one edit apart (a letter dropped, replaced or swapped) or equal but for a number at the end.

    Such names are equal once one character of each is left out, so they meet in a join
    on their shortened forms. As names are distinct, a form has few of them: their number
    is bounded by the alphabet and the length of a name, not by the accounts.
    """
    length = F.length("name")
    shorter = F.transform(F.sequence(F.lit(1), length), lambda i: F.concat(F.substring("name", 1, i - 1), F.substring("name", i + 1, length)))
    forms = F.array_distinct(F.concat(F.array("name", F.regexp_replace("name", ADDED_NUMBER, "")), shorter))
    keyed = accounts.select("*", F.explode(forms).alias("form")).filter("form != ''")
    a, b = (keyed.select(*[F.col(c).alias(f"{c}_{side}") for c in ("id", "name", "signup")], "form") for side in "ab")
    pairs = a.join(b, "form").filter(F.col("id_a") < F.col("id_b")).drop("form").distinct()
    return pairs.withColumn("difference", _difference(F.col("name_a"), F.col("name_b"))).filter(F.col("difference").isNotNull())


def _difference(a: Column, b: Column) -> Column:
    """What tells two names apart; null if they are not that similar."""
    short, long = F.when(F.length(a) <= F.length(b), a).otherwise(b), F.when(F.length(a) <= F.length(b), b).otherwise(a)
    added = F.startswith(long, short) & F.substr(long, F.length(short) + 1).rlike(ADDED_NUMBER)
    edits, same_letters = F.levenshtein(a, b), F.array_sort(F.split(a, "")) == F.array_sort(F.split(b, ""))
    kind = (
        F.when((edits == 2) & same_letters, F.lit("swapped"))
        .when((edits == 1) & (F.length(a) == F.length(b)), F.lit("replaced"))
        .when(edits == 1, F.lit("dropped"))
    )
    # Numbers tell namesakes apart, so a difference in them means more than one among the letters before them.
    after_letters = [F.regexp_replace(name, r"^\p{L}+", "") for name in (a, b)]
    place = F.when(after_letters[0] == after_letters[1], F.lit(" in letters")).otherwise(F.lit(" in number"))
    return F.when(a == b, F.lit("none")).when(added, F.lit("added number")).otherwise(F.concat(kind, place))


def _signup_level(days: Column) -> Column:
    level = F.when(days.isNull(), F.lit("unknown"))
    for name, limit in SIGNUP_LEVELS.items():
        level = level.when(days <= limit, F.lit(name))
    return level.otherwise(F.lit("later"))


def chance_levels(accounts: DataFrame) -> dict[str, float]:
    """How often two accounts drawn at random signed up that close together, from the number of signups on each day."""
    days = accounts.filter(F.col("signup").isNotNull()).groupBy(F.unix_date("signup").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy().orderBy("day")  # one row per calendar day
    near = [F.sum("n").over(order.rangeBetween(-k, k)).alias(str(k)) for k in SIGNUP_LEVELS.values()]
    sums = [F.sum(F.col("n") * (F.col(str(k)) - 1)).alias(str(k)) for k in SIGNUP_LEVELS.values()]
    row = days.select("n", *near).agg(F.sum("n").alias("total"), *sums).first()
    pairs = max(1, (row["total"] or 0) * ((row["total"] or 0) - 1))
    chance, below = {}, 0.0
    for name, limit in SIGNUP_LEVELS.items():
        within = (row[str(limit)] or 0) / pairs
        chance[name], below = max(within - below, 1 / pairs), within
    return chance | {"later": max(1 - below, 1 / pairs)}


def match_probabilities(counts: dict[tuple[str, str], int], chance: dict[str, float]) -> dict[tuple[str, str], float]:
    """Probability that a pair is one person, for each combination of name difference and signup level.

    Expectation maximisation splits the pairs into those of one person and those of two.
    For two people, signups are as close as chance has it, which is known from all
    accounts; everything else is learned from the pairs. An unknown signup says nothing.
    """
    differences, levels = {d for d, _ in counts}, list(chance)
    total = sum(counts.values())
    share = 0.5
    same_name = {d: 1 / len(differences) for d in differences}
    other_name = dict(same_name)
    same_level = {level: (len(levels) - i) ** 2 for i, level in enumerate(levels)}
    same_level = {level: w / sum(same_level.values()) for level, w in same_level.items()}
    found: dict[tuple[str, str], float] = {}
    for _ in range(ROUNDS):
        for difference, level in counts:
            one = share * same_name[difference] * same_level.get(level, 1.0)
            two = (1 - share) * other_name[difference] * chance.get(level, 1.0)
            found[difference, level] = one / (one + two)
        matched = {key: n * found[key] for key, n in counts.items()}
        share = min(max(sum(matched.values()) / total, 1e-6), 1 - 1e-6)

        def part(weights: dict, position: int, names) -> dict[str, float]:
            sums = {name: SMOOTHING / len(names) + sum(w for key, w in weights.items() if key[position] == name) for name in names}
            return {name: w / sum(sums.values()) for name, w in sums.items()}

        same_name = part(matched, 0, differences)
        other_name = part({key: n - matched[key] for key, n in counts.items()}, 0, differences)
        same_level = part(matched, 1, levels)
    return found


def account_matches(accounts: DataFrame) -> DataFrame:
    """Pairs of accounts that are more likely one person's than two people's: ``id_a, id_b, probability``."""
    pairs = similar_names(accounts).withColumn("level", _signup_level(F.abs(F.date_diff("signup_a", "signup_b")))).checkpoint()
    # One count per kind of difference, a dozen or two.
    counts = {(r["difference"], r["level"]): r["count"] for r in pairs.groupBy("difference", "level").count().collect()}
    found = match_probabilities(counts, chance_levels(accounts)) if counts else {}
    rows = [(d, level, p) for (d, level), p in found.items() if p >= 0.5]
    likely = accounts.sparkSession.createDataFrame(rows, "difference string, level string, probability double")
    return pairs.join(F.broadcast(likely), ["difference", "level"]).select("id_a", "id_b", "probability")
