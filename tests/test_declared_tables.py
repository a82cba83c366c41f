"""Tables loaded in their declared shape, with rows that don't fit held back whole."""

from __future__ import annotations

import tempfile
from decimal import Decimal
from pathlib import Path

import pytest

from splitbook.plans import jobs, tables
from splitbook.plans import refresh as RF
from splitbook.plans.pipeline import Layers
from splitbook.sources.warehouse import Warehouse, default_root


def test_rows_that_do_not_fit_are_held_back_whole(spark, monkeypatch):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="splitbook-wh-"))
    monkeypatch.setitem(tables.DECLARED, "expense_fact", "username string, price decimal(10,2), items string, fiscal_year int")
    rows = [
        ("é" * 25, Decimal("1.005"), "😀" * 250, 1),
        ("x" * 26, Decimal("-1.005"), None, 2),
        ("x" * 26, None, "y" * 251, 3),
        (None, Decimal("-1.005"), " tea ", 4),
    ]
    data = spark.createDataFrame(rows, "username string, price decimal(10,3), items string, undeclared int")
    report = {r["column_name"]: tuple(r)[2:] for r in RF.load_declared_tables(spark, wh, {"expense_fact": data}).collect()}
    assert report == {"username": (True, 1, 2), "price": (True, 2, 0), "items": (True, 2, 1), "fiscal_year": (False, 0, 0)}
    loaded = {tuple(r) for r in wh.read("declared", "expense_fact").collect()}
    assert loaded == {("é" * 25, Decimal("1.01"), "😀" * 250, None), (None, Decimal("-1.01"), " tea ", None)}
    held = {(r["username"], r["items"], tuple(r["faults"])) for r in wh.read("quarantine", "declared_expense_fact").collect()}
    assert held == {("x" * 26, None, ("username",)), ("x" * 26, "y" * 251, ("username", "items"))}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_three_tables_and_their_quarantine_add_up(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    report = jobs.declared_tables_job(spark, data_dir).collect()
    wh, lay = Warehouse(spark, default_root(spark, data_dir)), Layers(spark, data_dir)
    rows = {"expense_fact": lay.fact.count(), "calendar_dim": 5844, "dq_results": jobs.dq_suite_job(spark, data_dir).count()}
    for table, ddl in tables.DECLARED.items():
        loaded, held = wh.read("declared", table), wh.read("quarantine", f"declared_{table}")
        assert loaded.schema == spark.createDataFrame([], ddl).schema
        assert loaded.count() + held.count() == rows[table]
        assert {r["column_name"] for r in report if r["table_name"] == table} == set(loaded.columns)
    assert {r["column_name"] for r in report if not r["in_data"]} == {"fiscal_year", "fiscal_quarter"}
    assert sum(r["too_long"] for r in report) >= sum(wh.read("quarantine", f"declared_{t}").count() for t in rows) > 0


def test_checked_rows_are_kept_as_compressed_files(spark):
    kept = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = set(kept.glob("rdd-*"))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="splitbook-wh-"))
    RF.load_declared_tables(spark, wh, {"dq_results": spark.range(3).selectExpr("CAST(id AS INT) AS id", "'fine' AS result")})
    assert wh.read("declared", "dq_results").count() == 3
    assert set(kept.glob("rdd-*")) == before
