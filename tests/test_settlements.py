"""Settle-ups, debt rings and purchases bought together, on hand-worked and generated cases."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter
from decimal import Decimal

from splitbook.functions.text import MIN_TOKEN_LENGTH
from splitbook.operators.baskets import frequent_item_sets
from splitbook.operators.settlements import debt_rings, settlement_cycles

FACT = (
    "paid_by string, year_month string, price decimal(10,2), owed_by string, "
    "entry_created_at timestamp_ntz, entry_updated_at timestamp_ntz"
)
ACTIVITIES = "username string, activity string, activity_created_at timestamp_ntz"


def at(minute):
    return dt.datetime(2024, 5, 1, 10, minute)


def entry(payer, price, owed_by, minute):
    created = None if minute is None else at(minute)
    return payer, "2024-05", None if price is None else Decimal(price), owed_by, created, dt.datetime(2030, 1, 1)


def test_debts_meet_the_next_settle_up(spark):
    fact = spark.createDataFrame(
        [
            entry("ann", "10", "[ann, bob]", 1),  # bob owes ann 5.00
            entry("ann", "0.05", "[ann, bob]", 3),  # in the minute of the settle-up: 0.025
            entry("bob", "9", "[ann, bob, cat]", 4),  # ann owes bob 3, cat owes bob 3
            entry("bob", "4", "[ann]", 9),  # after the last settle-up: still open
            entry("bob", None, "[ann]", 2),
            entry("bob", "4", "[ann]", None),
            entry("ann", "7", "[, ann]", 2),  # a blank name
        ],
        FACT,
    )
    activities = spark.createDataFrame(
        [
            ("ann", "settled up with bob", at(3)),
            ("bob", "settled up with ann", at(3)),  # the same settle-up, logged by both
            ("bob", "settled up with ann", at(6)),
            ("ann", "settled up with ann", at(1)),
            ("ann", "settled up with  ", at(1)),
            ("ann", "Settled up with bob", at(8)),
            ("dan", "settled up with ann", at(2)),
            (None, "settled up with ann", at(2)),
        ],
        ACTIVITIES,
    )
    got = {tuple(r) for r in settlement_cycles(fact, activities).collect()}
    assert got == {
        ("ann", "bob", at(3), 2, Decimal("-5.03")),  # 5.025 rounded away from zero
        ("ann", "bob", at(6), 1, Decimal("3.00")),
        ("ann", "bob", None, 1, Decimal("4.00")),
        ("bob", "cat", None, 1, Decimal("-3.00")),
        ("ann", "dan", at(2), 0, Decimal("0.00")),
    }


def test_every_ring_is_found_once(spark):
    draw = random.Random(2)
    names = [f"u{i}" for i in range(14)]
    debts = {}
    for a, b in itertools.combinations(names, 2):
        if draw.random() < 0.5 or "u0" in (a, b):  # u0 shares with everyone
            debts[(a, b) if draw.random() < 0.5 else (b, a)] = draw.randint(1, 900)
    want = Counter()
    for size in (3, 4):
        for ring in itertools.permutations(names, size):
            steps = list(zip(ring, ring[1:] + ring[:1]))
            if ring[0] == min(ring) and all(s in debts for s in steps):
                want[ring, Decimal(min(debts[s] for s in steps)) / 100] += 1
    table = spark.createDataFrame([(a, b, c) for (a, b), c in debts.items()], "debtor string, creditor string, cents long")
    assert Counter((tuple(r["members"]), r["amount"]) for r in debt_rings(table).collect()) == want
    assert len(want) > 50
    assert debt_rings(table.limit(0)).count() == 0


def test_item_sets_equal_a_count_of_all_subsets(spark):
    draw = random.Random(4)
    goods = ["milk", "Bread", "tea", "café", "rent", "auto", "eggs"]
    texts = [", ".join(draw.choices(goods, weights=range(7, 0, -1), k=draw.randint(1, 5))) for _ in range(300)]
    texts += ["of & to", "", None, "milk and MILK"]
    baskets = [sorted({w.strip().lower() for w in (t or "").replace("&", ",").replace(" and ", ",").split(",") if len(w.strip()) >= MIN_TOKEN_LENGTH}) for t in texts]
    baskets = [b for b in baskets if b]
    count = Counter(s for b in baskets for k in range(1, len(b) + 1) for s in itertools.combinations(b, k))
    want = {}
    for items, n in count.items():
        if len(items) > 1 and n >= 5:
            expected = 1.0
            for item in items:
                expected *= count[(item,)] / len(baskets)
            want[items] = n, round(n / len(baskets) / expected, 9)
    got = frequent_item_sets(spark.createDataFrame([(t,) for t in texts], "items string"))
    assert {tuple(r["tokens"]): (r["baskets"], round(r["lift"], 9)) for r in got.collect()} == want
    assert len(want) > 20
    assert frequent_item_sets(spark.createDataFrame([("",), (None,)], "items string")).count() == 0
