"""Bills, second accounts, households and habits found in made-up data, against direct counts."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import time
from collections import Counter, defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from splitbook.functions.graph import connected_components
from splitbook.operators.bills import recurring_expenses
from splitbook.operators.communities import sharing_communities, sharing_links
from splitbook.operators.identity import account_matches, distinct_accounts
from splitbook.operators.sequences import action_sequences


def test_bills_are_told_from_irregular_purchases(spark):
    draw = random.Random(1)
    start = dt.date(2024, 1, 30)
    rows = [("ann", " Rent", Decimal("700"), dt.date(2024 + (m // 12), m % 12 + 1, 28) + dt.timedelta(draw.randint(0, 2))) for m in range(9)]
    rows += [("ann", "gym", Decimal("12"), start + dt.timedelta(7 * k + draw.choice((-1, 0, 1)))) for k in range(12)]
    rows += [("ann", "gym", Decimal("3"), start)]
    rows += [("bob", "milk", Decimal("2"), start + dt.timedelta(draw.randrange(500))) for _ in range(30)]
    rows += [("bob", "tea", Decimal("2"), start + dt.timedelta(k)) for k in range(4)]
    rows += [("bob", None, Decimal("2"), start), (None, "rent", None, start), ("bob", "rent", Decimal("2"), None)]
    entries = spark.createDataFrame(rows * 2, "paid_by string, items string, price decimal(10,2), date date")
    got = {(r["paid_by"], r["item"], r["period"]): (r["amount"], r["next_due"]) for r in recurring_expenses(entries).collect()}
    assert set(got) == {("ann", "rent", "monthly"), ("ann", "gym", "weekly")}
    assert got["ann", "gym", "weekly"] == (Decimal("12.00"), rows[20][3] + dt.timedelta(7))
    assert abs((got["ann", "rent", "monthly"][1] - dt.date(2024, 10, 28)).days) <= 3


def test_second_accounts_are_found_by_name_and_signup(spark):
    draw = random.Random(2)
    start, rows = dt.date(2024, 1, 1), []
    first_names = ["".join(p) for p in itertools.product(("ka", "lo", "mi", "ren"), ("tus", "vo", "sha", "pel"))]
    for i in range(600):
        rows.append((f"{i:04}", f"{draw.choice(first_names)}_{i:x}", start + dt.timedelta(draw.randrange(300))))
    want = set()
    for i in range(0, 600, 10):
        key, name, signup = rows[i]
        other = (name[:2] + name[3:], name[:1] + name[2] + name[1] + name[3:], f"{name}_2")[i // 10 % 3]
        rows.append((f"{key}x", other, signup + dt.timedelta(draw.randint(0, 1)) if i % 50 else None))
        want.add((key, f"{key}x"))
    docs = [(i, None, f" {n.upper()} ", None, None if s is None else f"{s.day}/{s.month}/{s:%y} 9:00 AM") for i, n, s in rows]
    docs += [("9999", None, rows[0][1], None, None), ("9998", None, "  ", None, None), ("9997", None, None, None, None)]
    members = spark.createDataFrame(docs, "_id string, exported_at timestamp_ntz, username string, admin boolean, user_created_at string")
    matches = account_matches(distinct_accounts(members)).collect()
    got = {(r["id_a"], r["id_b"]) for r in matches}
    assert len(got & want) >= 0.9 * len(want) and len(got & want) >= 0.9 * len(got)
    assert all(0.5 <= r["probability"] <= 1 for r in matches)
    assert account_matches(distinct_accounts(members.limit(0))).count() == 0


def entries_of(spark, groups):
    return spark.createDataFrame([(g[0], f"[{', '.join(g)}]") for g in groups], "paid_by string, owed_by string")


def score(place, links):
    return sum((1 if (a, b) in links else -1) for a, b in itertools.combinations(sorted(place), 2) if place[a] == place[b])


def test_households_joined_by_one_shared_account(spark):
    homes = [[f"h{h}_{i}" for i in range(2 + h % 5)] for h in range(12)]
    groups = homes + [["tablet", *home[:2]] for home in homes] + [["loner"], ["h0_0", "guest"]]
    got = defaultdict(set)
    for r in sharing_communities(*sharing_links(entries_of(spark, groups))).collect():
        got[r["community_id"]].add(r["username"])
        assert r["size"] >= 1
    found = sorted(map(sorted, got.values()))
    assert [["loner"]] == [g for g in found if "loner" in g]
    assert sum(sorted(home) in found for home in homes) >= 10  # the tablet and the guest may join one home each


def test_no_single_change_raises_the_score(spark):
    draw = random.Random(3)
    names = [f"n{i:02}" for i in range(24)]
    groups = [draw.sample(names, draw.choice((2, 2, 3, 4))) for _ in range(40)] + [[" N00", "n01 "]]
    links = {tuple(sorted(p)) for g in groups for p in itertools.combinations({n.strip().lower() for n in g}, 2)}
    place = {r["username"]: r["community_id"] for r in sharing_communities(*sharing_links(entries_of(spark, groups))).collect()}
    assert set(place) == {n.strip().lower() for g in groups for n in g}
    best = score(place, links)
    for name in place:
        assert all(score(place | {name: group}, links) <= best for group in {*place.values(), "alone"})
    for a, b in itertools.combinations(set(place.values()), 2):
        assert score({n: a if g == b else g for n, g in place.items()}, links) <= best


def test_sequences_equal_a_direct_count(spark):
    draw = random.Random(5)
    verbs, start = ["opened", "created", "viewed", "updated", ""], dt.datetime(2024, 5, 1, 22, 0)
    rows, sessions = [], {}
    for user in range(9):
        at = start
        for n in range(25):
            at += dt.timedelta(minutes=31 + draw.randrange(90))
            minutes = defaultdict(set)
            for _ in range(draw.randint(1, 7)):
                verb = draw.choices(verbs, (5, 4, 2, 1, 1))[0]
                rows.append((f"u{user}", f"{verb} it" if verb else "x", at))
                if verb:
                    minutes[at].add(verb)
                at += dt.timedelta(minutes=draw.choice((0, 1, 12, 30)))
            sessions[user, n] = [minutes[m] for m in sorted(minutes)]
            at = max([at - dt.timedelta(minutes=30), rows[-1][2]])
    total = sum(len(s) > 1 for s in sessions.values())
    count, users = Counter(), defaultdict(set)
    for (user, _), steps in sessions.items():
        held = {s for k in (2, 3, 4) for chosen in itertools.combinations(steps, k) for s in itertools.product(*chosen)}
        count.update(held)
        for s in held:
            users[s].add(user)
    want = {s: (n, len(users[s]), round(n / total, 9)) for s, n in count.items() if n >= 5 and 100 * n >= total}
    rows += [(None, "opened it", start), ("u1", "opened it", None), ("u1", None, start)]
    activities = spark.createDataFrame(rows, "username string, activity string, activity_created_at timestamp_ntz")
    got = {tuple(r["verbs"]): (r["sessions"], r["users"], round(r["share"], 9)) for r in action_sequences(activities).collect()}
    assert got == want and len(want) > 60


def test_a_session_that_never_ends_takes_no_longer_than_others(spark):
    minutes = 400_000
    rows = spark.range(minutes + 40).selectExpr(
        f"CASE WHEN id < {minutes} THEN 'tablet' ELSE concat('user', (id - {minutes}) DIV 4) END AS username",
        "concat(CASE WHEN id % 2 = 0 THEN 'opened' ELSE 'created' END, ' it') AS activity",
        "CAST(TIMESTAMP_NTZ'2024-01-01 00:00:00' + make_dt_interval(0, 0, CAST(id AS INT), 0) AS TIMESTAMP_NTZ) AS activity_created_at",
    ).withColumn("date", F.to_date("activity_created_at"))
    start = time.monotonic()
    found = {tuple(r["verbs"]): r["sessions"] for r in action_sequences(rows).collect()}
    assert found["opened", "created", "opened", "created"] == 11
    assert time.monotonic() - start < 60


def test_size_estimates_do_not_grow_with_the_rounds(spark):
    # A chain of names takes several rounds to fall into pairs.
    names = spark.range(64).selectExpr("format_string('n%03d', id) AS name")
    links = spark.range(63).selectExpr("format_string('n%03d', id) AS src", "format_string('n%03d', id + 1) AS dst")
    both = links.unionByName(links.selectExpr("dst AS src", "src AS dst"))
    for found in (sharing_communities(names, both), connected_components(links)):
        assert found.count() == 64
        assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length() < 100
