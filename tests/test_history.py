"""Entry versions, resolved names and the account of the wide fact; all rows are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from splitbook.operators.history import entry_history, fact_reconciliation
from splitbook.operators.intake import resolved_entries
from splitbook.plans.pipeline import Layers
from splitbook.sources.documents import EXPENSE_DOCS, MEMBER_DOCS


def hour(h):
    return dt.datetime(2024, 5, 1, h)


def entry(_id, h, **fields):
    return {f.name: fields.get(f.name) for f in EXPENSE_DOCS} | {"_id": _id, "exported_at": hour(h)}


def test_versions_open_only_on_a_change(spark):
    rows = [
        entry("a", 1, items="milk", owed_by=None),
        entry("a", 1, items="milk", owed_by=None),
        entry("a", 2, items="milk", owed_by=None),
        entry("a", 3, items="milk", owed_by=[], price="3"),
        entry("a", 4, items="Milk", owed_by=[], price="3"),
        entry("b", 2),
    ]
    got = entry_history(spark.createDataFrame(rows, EXPENSE_DOCS)).orderBy("_id", "version").collect()
    assert [tuple(r)[:5] for r in got] == [
        ("a", 1, hour(1), hour(3), []),
        ("a", 2, hour(3), hour(4), ["owed_by", "price"]),
        ("a", 3, hour(4), None, ["items"]),
        ("b", 1, hour(2), None, []),
    ]


def test_names_resolve_without_case_and_spaces(spark):
    members = [{"_id": i, "exported_at": hour(1), "username": n} for i, n in (("2", "Ann"), ("1", " ann "), ("3", "bo"), ("4", None))]
    rows = [
        entry("a", 1, paid_by="ANN", entry_created_by="guest", owed_by=["bo ", "Ann", "ann", " ", None, "Zed"]),
        entry("b", 1),
    ]
    got = resolved_entries(spark.createDataFrame(members, MEMBER_DOCS), spark.createDataFrame(rows, EXPENSE_DOCS))
    assert [tuple(r) for r in got.orderBy("_id").collect()] == [
        ("a", "1", None, ["1", "3"], ["guest", "zed"]),
        ("b", None, None, [], []),
    ]


def test_reconciliation_accounts_for_every_row(spark, sf001):
    lay = Layers(spark, sf001)
    out = fact_reconciliation(lay.entries, lay.fact)
    assert out.filter("entries - missing_entries + surplus_rows != fact_rows").count() == 0
    assert out.filter("entry_spend - missing_spend + surplus_spend != fact_spend").count() == 0
    totals = out.agg(F.sum("entries"), F.sum("fact_rows"), F.sum("missing_entries")).first()
    assert tuple(totals)[:2] == (lay.entries.count(), lay.fact.count())
    one = spark.createDataFrame(lay.entries.limit(1).collect(), lay.entries.schema)
    twice = fact_reconciliation(one.unionByName(one), one).first()
    assert (twice["entries"], twice["missing_entries"], twice["surplus_rows"], twice["fact_rows"]) == (2, 1, 0, 1)
