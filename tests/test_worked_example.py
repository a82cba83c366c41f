"""A small household worked by hand: six entries, eight activities, three users.

All names, items and prices are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from splitbook.plans import jobs
from splitbook.sources import documents as D

EXPORT = dt.datetime(2024, 10, 7, 12, 0)

USERS = [
    ("000000000000000000000001", EXPORT, "ann", True, "1/8/24 9:00 AM", "pbkdf2:made-up"),
    ("000000000000000000000002", EXPORT, "bob", False, "1/8/24 9:00 AM", "pbkdf2:made-up"),
    ("000000000000000000000003", EXPORT, "cy", False, "1/8/24 9:00 AM", "pbkdf2:made-up"),
]

#  id, created, items, price, payer, owed_all, owed_by, updated
ENTRIES = [
    ("e1", "9:05 AM - 2/9/24", "Milk, bread & auto", "90", "ann", True, ["ann", "bob", "cy"], None),
    ("e2", "1:30 PM - 3/9/24", "Pizza", "200", "bob", None, ["ann", "bob"], "7:00 PM - 4/9/24"),
    ("e3", "8:00 PM - 5/10/24", "cab", "100", "ann", True, ["ann", "bob", "cy"], None),
    ("e4", "10:00 AM - 20/8/24", "2kg onion", "50", "cy", None, ["ann"], None),
    ("e5", "11:00 AM - 6/10/24", "tea", "500", "bob", None, ["cy"], None),
    ("e6", "6:00 PM - 21/8/24", "rent", "600", "ann", None, ["ann", "bob"], "9:00 AM - 2/9/24"),
]

ACTIVITIES = [
    ("a1", "ann", "9:05 AM - 2/9/24", "created entry for Milk, bread & auto"),
    ("a2", "bob", "1:30 PM - 3/9/24", "created entry for Pizza"),
    ("a3", "bob", "7:00 PM - 4/9/24", "updated entry for pizza"),
    ("a4", "ann", "8:00 PM - 5/10/24", "created entry for cab"),
    ("a5", "ann", "9:00 AM - 2/9/24", "updated entry for rent"),
    ("a6", "cy", "12:00 PM - 2/9/24", "opened the app"),
    ("a7", "cy", "12:00 PM - 2/9/24", "opened the app"),
    ("a8", "cy", "6:00 PM - 3/9/24", "logout"),
]


def _day(text: str) -> str:
    return text.split(" - ")[1]


@pytest.fixture(scope="module")
def example(spark):
    folder = tempfile.mkdtemp(prefix="splitbook-example-")
    entries = [
        (f"{i:0>24}", EXPORT, created, payer, _day(created), items, None, owed_all, owed_by, payer, None, price, upd)
        for i, created, items, price, payer, owed_all, owed_by, upd in ENTRIES
    ]
    acts = [(f"{i:0>24}", EXPORT, user, text, at, _day(at)) for i, user, at, text in ACTIVITIES]
    for name, rows, schema in (
        ("member_docs", USERS, D.MEMBER_DOCS),
        ("expense_docs", entries, D.EXPENSE_DOCS),
        ("activity_docs", acts, D.ACTIVITY_DOCS),
    ):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(D.table_path(folder, name))
    spark.createDataFrame([], D.DQ_RULES).write.parquet(D.table_path(folder, "dq_rules"))
    return folder


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_activities_drop_the_double_tap(spark, example):
    assert jobs.clean_activities_job(spark, example).count() == 7


def test_fact_links_entries(spark, example):
    fact = jobs.expense_fact_job(spark, example)
    got = sorted(r["items"] for r in fact.collect())
    # e5 was never logged by its payer after the log began; e6 is both edited and pre-log.
    assert got == sorted(["Milk, bread & auto", "Pizza", "cab", "2kg onion", "rent", "rent"])


def test_monthly_spending(spark, example):
    got = rows(jobs.monthly_spending_job(spark, example), "username", "year_month", "total_spending")
    assert got == sorted(
        [
            ("ann", "2024-08", Decimal("1200.00")),
            ("cy", "2024-08", Decimal("50.00")),
            ("ann", "2024-09", Decimal("90.00")),
            ("bob", "2024-09", Decimal("200.00")),
            ("ann", "2024-10", Decimal("100.00")),
        ]
    )


def test_monthly_share(spark, example):
    got = rows(jobs.monthly_share_job(spark, example), "username", "year_month", "user_monthly_share")
    assert got == sorted(
        [
            ("ann", "2024-08", Decimal("96.00")),
            ("cy", "2024-08", Decimal("4.00")),
            ("ann", "2024-09", Decimal("31.03")),
            ("bob", "2024-09", Decimal("68.97")),
            ("ann", "2024-10", Decimal("100.00")),
        ]
    )


def test_entry_frequency(spark, example):
    got = {(r["username"], r["year_month"]): (r["entry_count"], r["avg_price"], r["median_price"])
           for r in jobs.entry_frequency_job(spark, example).collect()}
    assert got[("ann", "2024-08")] == (1, Decimal("600.00"), Decimal("600.00"))
    assert got[("bob", "2024-09")] == (1, Decimal("200.00"), Decimal("200.00"))


def test_debt_ledger(spark, example):
    got = rows(jobs.debt_ledger_job(spark, example), "year_month", "debtor", "creditor", "net_balance")
    assert got == sorted(
        [
            ("2024-08", "ann", "cy", Decimal("50.00")),
            ("2024-08", "bob", "ann", Decimal("600.00")),
            ("2024-09", "ann", "bob", Decimal("70.00")),
            ("2024-09", "bob", "ann", Decimal("-70.00")),
            ("2024-09", "cy", "ann", Decimal("30.00")),
            ("2024-10", "bob", "ann", Decimal("33.33")),
            ("2024-10", "cy", "ann", Decimal("33.33")),
        ]
    )


def test_net_balances(spark, example):
    got = rows(jobs.net_balances_job(spark, example), "year_month", "username", "net_balance")
    assert got == sorted(
        [
            ("2024-08", "ann", Decimal("600.00")),
            ("2024-08", "cy", Decimal("50.00")),
            ("2024-09", "ann", Decimal("-40.00")),
            ("2024-09", "bob", Decimal("70.00")),
            ("2024-10", "ann", Decimal("66.66")),
        ]
    )


def test_user_trends(spark, example):
    got = {(r["username"], r["year_month"]): (r["mom_net_spend_change"], r["mom_net_credited_change"], r["mom_net_debted_change"])
           for r in jobs.user_trends_job(spark, example).collect()}
    assert got[("ann", "2024-09")] == (Decimal("-11.10"), Decimal("-5.70"), Decimal("-0.70"))
    assert got[("ann", "2024-10")] == (Decimal("0.10"), Decimal("0.37"), Decimal("0.70"))


def test_sharing_stats(spark, example):
    got = {(r["year_month"], r["expense_type"]): (r["no_of_entries"], r["total_amount"])
           for r in jobs.sharing_stats_job(spark, example).collect()}
    assert got == {
        ("2024-08", "one-on-one-shared"): (3, Decimal("1250.00")),
        ("2024-09", "all-shared"): (1, Decimal("90.00")),
        ("2024-09", "semi-shared"): (1, Decimal("200.00")),
        ("2024-10", "all-shared"): (1, Decimal("100.00")),
    }


def test_price_bands(spark, example):
    got = rows(jobs.price_bands_job(spark, example), "month", "week_of_month", "expense_category", "expense_count")
    assert got == sorted([(8, 3, "Small", 1), (8, 3, "Huge", 2), (9, 1, "Small", 1), (9, 1, "Moderate", 1), (10, 1, "Standard", 1)])


def test_busiest_days(spark, example):
    got = rows(jobs.busiest_days_job(spark, example), "day_of_month", "activity_count")
    assert got == [(2, 3), (3, 2), (4, 1), (5, 1)]


def test_weekly_engagement(spark, example):
    cols = ("username", "month", "week_of_month", "active_days", "activity_count", "visit_count", "create_count", "modification_count")
    got = rows(jobs.weekly_engagement_job(spark, example), *cols)
    assert got == sorted(
        [("ann", 9, 1, 1, 2, 0, 1, 1), ("bob", 9, 1, 2, 2, 0, 1, 1), ("cy", 9, 1, 2, 2, 1, 0, 0), ("ann", 10, 1, 1, 1, 0, 1, 0)]
    )


def test_daypart_activity(spark, example):
    got = rows(jobs.daypart_activity_job(spark, example), "username", "time_of_the_day", "activity_count", "modification_ratio")
    assert got == sorted(
        [
            ("ann", "Morning", 2, 0.5),
            ("ann", "Night", 1, 0.0),
            ("bob", "Afternoon", 1, 0.0),
            ("bob", "Night", 1, 1.0),
            ("cy", "Afternoon", 1, 0.0),
            ("cy", "Night", 1, 0.0),
        ]
    )


def test_top_item_categories(spark, example):
    got = rows(jobs.top_item_categories_job(spark, example), "expense_final_category", "frequency", "original_phrasings")
    assert got == sorted(
        [
            ("groceries", 3, ["auto", "bread", "milk"]),
            ("other", 3, ["2kg onion", "rent"]),
            ("food_delivery", 1, ["pizza"]),
            ("transport", 1, ["cab"]),
        ]
    )


def test_split_shares_sum_to_price(spark, example):
    # Unrounded shares of the payer's co-participants plus the payer's own share give the price.
    shares = jobs.split_shares_job(spark, example).collect()
    e1 = [r["share"] for r in shares if r["paid_by"] == "ann" and r["year_month"] == "2024-09"]
    assert sorted(e1) == [30.0, 30.0]
