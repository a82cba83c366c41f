"""Reports without an SQL statement, checked against brute force, exact counts or their laws."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from splitbook.functions import text as T
from splitbook.operators import items as IT
from splitbook.operators import learning as ML
from splitbook.plans import jobs
from splitbook.plans.pipeline import Layers


@pytest.fixture(scope="module")
def lay(spark, sf001):
    return Layers(spark, sf001)


# --- tokens, categories and votes ---------------------------------------------

# Item texts with the tokens and categories worked out by hand; the texts are made up for the test.
ITEMS = {
    "Milk, Bread": ["milk", "bread"],
    "eggs and 2 paneer": ["eggs", "2 paneer"],
    "Auto/cab + chai": ["auto", "cab", "chai"],
    "pizza with coke\nbanana": ["pizza", "coke", "banana"],
    " Oil & x ": ["oil"],
}
CATEGORIES = {
    "milk": "groceries",
    "milk 500ml": "groceries",
    "2x eggs": "groceries",
    "zepto order": "online_groceries",
    "pizza": "food_delivery",
    "banana bread": "groceries",
    "banana": "fruits",
    "auto": "transport",
    "automatic": "other",
    "café": "other",
}


def tokens_of(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    return {r["text"]: r["tokens"] for r in rows.select("text", T.item_tokens(F.col("text")).alias("tokens")).collect()}


def test_item_tokens_by_hand(spark):
    assert tokens_of(spark, ITEMS) == ITEMS


def test_item_categories_by_hand(spark):
    rows = spark.createDataFrame([(t,) for t in CATEGORIES], "token string")
    found = rows.select("token", T.item_category(F.col("token")).alias("category")).collect()
    assert {r["token"]: r["category"] for r in found} == CATEGORIES


def test_votes_pick_most_frequent_category(spark, lay):
    tokens = IT.item_tokens(lay.fact)
    cats = {r["token"]: r["category"] for r in IT.item_category(tokens).collect()}
    groups = defaultdict(Counter)
    for r in tokens.collect():
        groups[(r["items"], r["username"], r["activity_created_at"])][cats[r["token"]]] += 1
    want = {}
    for key, counts in groups.items():
        voting = key[1] is not None and key[2] is not None
        best = sorted((-n, c) for c, n in counts.items() if c != "other") if voting else []
        want[key] = best[0][1] if best else "other"
    got = {(r["items"], r["username"], r["activity_created_at"]): r["category"] for r in IT.entry_category_vote(tokens).collect()}
    assert got == want


# --- approximate aggregates -------------------------------------------------------


def test_approx_monthly_active_users(spark, sf01):
    lay = Layers(spark, sf01)
    exact = {
        r[0]: r[1]
        for r in lay.activities.filter(F.col("username").isNotNull() & F.col("date").isNotNull())
        .groupBy(F.date_format("date", "yyyy-MM"))
        .agg(F.count_distinct("username"))
        .collect()
    }
    got = {r["year_month"]: r["approx_active_users"] for r in jobs.approx_monthly_active_users_job(spark, sf01).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        if n < 100:
            assert got[m] == n
        else:
            assert abs(got[m] - n) <= 0.05 * n


def test_approx_price_quantiles_ranks(spark, sf01):
    lay = Layers(spark, sf01)
    prices = defaultdict(list)
    for r in lay.entries.filter(F.col("price").isNotNull() & F.col("date").isNotNull()).select(
        F.date_format("date", "yyyy-MM").alias("m"), "price"
    ).collect():
        prices[r["m"]].append(r["price"])
    for r in jobs.approx_price_quantiles_job(spark, sf01).collect():
        vals = sorted(prices[r["year_month"]])
        n = len(vals)
        assert r["n"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert any(abs(k - target) <= slack for k in ranks), (r["year_month"], col)


def test_approx_top_tokens_bounds(spark, sf01):
    tokens = IT.item_tokens(Layers(spark, sf01).fact)
    exact = Counter(r["token"] for r in tokens.select("token").collect())
    total = sum(exact.values())
    got = {r["token"]: r["est_count"] for r in IT.approx_top_tokens(tokens).collect()}
    for t, n in exact.items():
        if n >= 0.01 * total:
            assert t in got
    for t, est in got.items():
        assert exact[t] >= 0.009 * total
        assert abs(est - exact[t]) <= 0.001 * total


# --- similar texts and households ------------------------------------------------


def test_similar_item_texts_brute_force(spark, lay):
    texts = sorted({r["items"] for r in lay.entries.select("items").collect() if r["items"] is not None})
    sets = {t: set(k) for t, k in tokens_of(spark, texts).items()}
    got = {(r["text_a"], r["text_b"]): r["similarity"] for r in IT.similar_item_texts(lay.entries).collect()}
    for (a, b), s in got.items():
        assert a < b
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        assert abs(j - s) < 1e-12 and j >= 0.7
    for i, a in enumerate(texts):
        for b in texts[i + 1:]:
            if sets[a] and sets[b]:
                j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
                if j >= 0.9:
                    assert (a, b) in got


def _names(row):
    out = [row["paid_by"]] if row["paid_by"] else []
    if row["owed_by"] is not None:
        body = re.sub(r"^\[", "", row["owed_by"])
        body = re.sub(r"\]$", "", body)
        out += [x.strip(" ") for x in body.split(",")]
    return [n for n in dict.fromkeys(out) if n]


def test_household_groups_brute_force(spark, lay):
    rows = lay.entries.select("paid_by", "owed_by").collect()
    neighbours = defaultdict(set)
    sets = [_names(r) for r in rows]
    for names in sets:
        for a in names:
            neighbours[a].update(n for n in names if n != a)
    hubs = {n for n, s in neighbours.items() if len(s) > 50}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for names in sets:
        kept = [n for n in names if n not in hubs]
        for n in kept:
            find(n)
        for n in kept[1:]:
            ra, rb = find(kept[0]), find(n)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = defaultdict(list)
    for n in parent:
        comps[find(n)].append(n)
    want = {n: (min(c), len(c)) for c in comps.values() for n in c}
    got = {r["username"]: (r["household_id"], r["size"]) for r in jobs.household_groups_job(spark, lay.data_dir).collect()}
    assert got == want


# --- balances laws ------------------------------------------------------------------


def test_symmetric_balances_sum_to_zero_per_month(spark, lay):
    sums = defaultdict(Decimal)
    for r in lay.symmetric.collect():
        sums[r["year_month"]] += r["net_balance"]
        assert r["net_balance"] == r["owed_to_user"] - r["user_owes"] or abs(
            r["net_balance"] - (r["owed_to_user"] - r["user_owes"])
        ) <= Decimal("0.01")
    n_users = Counter(r["year_month"] for r in lay.symmetric.collect())
    for m, s in sums.items():
        assert abs(s) <= Decimal("0.005") * n_users[m] + Decimal("0.01")


def test_two_way_ledger_rows_mirror(spark, lay):
    led = {(r["debtor"], r["creditor"], r["year_month"]): r["net_balance"] for r in lay.ledger.collect()}
    for (d, c, m), v in led.items():
        if m is not None and (c, d, m) in led and v is not None and led[(c, d, m)] is not None:
            assert v == -led[(c, d, m)]


def test_running_balances_accumulate(spark, lay):
    rows = sorted(jobs.running_balances_job(spark, lay.data_dir).collect(), key=lambda r: (r["user_a"], r["user_b"], r["year_month"]))
    prev_key, total, prev_bal, cycle = None, Decimal(0), None, 1
    for r in rows:
        key = (r["user_a"], r["user_b"])
        if key != prev_key:
            prev_key, total, prev_bal, cycle = key, Decimal(0), None, 1
        total += r["flow"] if r["flow"] is not None else 0
        assert r["balance"] == total
        assert r["cycle"] == cycle
        if total == 0 or (prev_bal is not None and (total > 0) != (prev_bal > 0)):
            cycle += 1
        prev_bal = total


# --- learned analyses -------------------------------------------------------------


def test_item_category_model_holdout(spark, sf01):
    lay = Layers(spark, sf01)
    votes = IT.entry_category_vote(IT.item_tokens(lay.fact))
    assert ML.holdout_accuracy(votes) >= 0.9


def test_spend_forecast_beats_baseline(spark, sf01):
    lay = Layers(spark, sf01)
    spending = {(r["username"], r["year_month"]): r["total_spending"] for r in lay.spending.collect()
                if r["username"] is not None and r["year_month"] is not None}
    fc = jobs.spend_forecast_job(spark, sf01).collect()
    assert fc
    history = defaultdict(list)
    for (u, m), v in sorted(spending.items(), key=lambda kv: kv[0][1]):
        if m < "2026-04" and v is not None:
            history[u].append(v)
    err_model = err_base = Decimal(0)
    for r in fc:
        actual = spending.get((r["username"], r["year_month"])) or Decimal(0)
        base = sum(history[r["username"]][-3:]) / len(history[r["username"]][-3:])
        err_model += abs(r["forecast"] - actual)
        err_base += abs(base - actual)
    assert err_model <= err_base + Decimal("0.01") * len(fc)


def test_price_outliers_brute_force(spark, lay):
    rows = lay.entries.filter(F.col("paid_by").isNotNull() & (F.col("price") > 0)).select(
        "paid_by", "entry_created_at", "items", "price"
    ).collect()
    by_payer = defaultdict(list)
    for r in rows:
        by_payer[r["paid_by"]].append(r)

    def median(xs):
        xs = sorted(xs)
        n = len(xs)
        return xs[n // 2] if n % 2 else (xs[n // 2 - 1] + xs[n // 2]) / 2

    want = Counter()
    for p, rs in by_payer.items():
        if len(rs) < 10:
            continue
        m = median([r["price"] for r in rs])
        mad = median([abs(r["price"] - m) for r in rs])
        if mad <= 0:
            continue
        for r in rs:
            if abs(r["price"] - m) / mad > 6:
                want[(p, r["entry_created_at"], r["items"], r["price"])] += 1
    got = Counter((r["paid_by"], r["entry_created_at"], r["items"], r["price"]) for r in jobs.price_outliers_job(spark, lay.data_dir).collect())
    assert got == want


# --- item and household summaries against Python -----------------------------------

def _half_away(x: Fraction) -> Decimal:
    q = (abs(x) * 100 * 2 + 1) // 2
    return (Decimal(int(q)) / 100) * (1 if x >= 0 else -1)


def test_item_frequency_brute_force(spark, lay):
    cats = {}
    acc = defaultdict(lambda: [0, Fraction(0), 0, 0])
    rows = [r for r in lay.fact.select("items", "username", "price").collect() if r["items"] is not None]
    tokens = tokens_of(spark, {r["items"] for r in rows})
    for r in rows:
        toks = tokens[r["items"]]
        for t in toks:
            a = acc[(t, r["username"])]
            a[0] += 1
            if r["price"] is not None:
                cents = int(r["price"] * 100)
                a[1] += Fraction(cents, len(toks))
                a[2] += cents
                a[3] += 1
    got = {(r["token"], r["username"]): r for r in jobs.item_frequency_job(spark, lay.data_dir).collect()}
    assert set(got) == set(acc)
    for k, (n, parts, total, priced) in acc.items():
        r = got[k]
        cats[k[0]] = r["category"]
        assert r["purchases"] == n
        assert r["total_spent"] == (_half_away(parts / 100) if priced else None)
        assert r["avg_price"] == (_half_away(Fraction(total, priced) / 100) if priced else None)


def test_monthly_category_spend_brute_force(spark, lay):
    votes = {(r["items"], r["username"], r["activity_created_at"]): r["category"]
             for r in IT.entry_category_vote(IT.item_tokens(lay.fact)).collect()}
    acc = defaultdict(lambda: [0, Decimal(0), 0])
    for r in lay.fact.select("items", "username", "activity_created_at", "year_month", "price").collect():
        cat = votes.get((r["items"], r["username"], r["activity_created_at"]), "other") if r["items"] is not None else "other"
        a = acc[(r["username"], r["year_month"], cat)]
        a[0] += 1
        if r["price"] is not None:
            a[1] += r["price"]
            a[2] += 1
    got = {(r["username"], r["year_month"], r["category"]): (r["entries"], r["spend"])
           for r in jobs.monthly_category_spend_job(spark, lay.data_dir).collect()}
    assert got == {k: (n, s if p else None) for k, (n, s, p) in acc.items()}


def test_household_month_summary_brute_force(spark, lay):
    groups = {r["username"]: (r["household_id"], r["size"]) for r in jobs.household_groups_job(spark, lay.data_dir).collect()}
    acc = defaultdict(lambda: {"n": 0, "spend": Decimal(0), "priced": 0, "types": Counter(), "payers": defaultdict(Decimal)})
    for r in lay.fact.select("paid_by", "year_month", "price", "owed_all", "owed_by").collect():
        if r["year_month"] is None or r["paid_by"] not in groups:
            continue
        a = acc[(groups[r["paid_by"]][0], r["year_month"])]
        a["n"] += 1
        if r["price"] is not None:
            a["spend"] += r["price"]
            a["priced"] += 1
            a["payers"][r["paid_by"]] += r["price"]
        else:
            a["payers"].setdefault(r["paid_by"], None)
        lst = None if r["owed_by"] is None else re.sub(r"\]$", "", re.sub(r"^\[", "", r["owed_by"])).split(",")
        if r["owed_all"] is True:
            t = "all"
        elif lst is not None and (len(lst) == 1 or (len(lst) == 2 and r["paid_by"] in lst)):
            t = "one"
        else:
            t = "semi"
        a["types"][t] += 1
    got = {(r["household_id"], r["year_month"]): r for r in jobs.household_month_summary_job(spark, lay.data_dir).collect()}
    assert set(got) == set(acc)
    for key, a in acc.items():
        r = got[key]
        assert r["entries"] == a["n"]
        assert r["spend"] == (a["spend"] if a["priced"] else None)
        assert (r["all_shared"], r["one_on_one"], r["semi_shared"]) == (a["types"]["all"], a["types"]["one"], a["types"]["semi"])
        priced = {u: v for u, v in a["payers"].items() if v is not None}
        if priced:
            best = max(priced.values())
            assert r["top_payer"] == min(u for u, v in priced.items() if v == best)
