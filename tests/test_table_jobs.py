"""Every table job writes its declared table and returns what it wrote."""

from __future__ import annotations

import inspect

import pytest

from splitbook.plans import jobs, refresh, table_jobs
from splitbook.plans.tables import definition
from splitbook.sources.warehouse import Warehouse, default_root

from .compare import diff, rows_of_spark

TABLES = {name: f for name, f in inspect.getmembers(table_jobs, inspect.isfunction) if f.__module__ == table_jobs.__name__ and name[0] != "_"}
PLACES = {
    "bronze_users": ("bronze", "users"),
    "bronze_entries": ("bronze", "entries"),
    "bronze_activities": ("bronze", "activities"),
    "clean_users": ("silver", "users"),
    "clean_entries": ("silver", "entries"),
    "clean_activities": ("silver", "activities"),
    "calendar_dim": ("silver", "calendar"),
    "expense_fact": ("silver", "expense_fact"),
}
AUDIT = {"created_at", "created_by"}


@pytest.mark.parametrize("name", sorted(TABLES))
def test_table_is_written_and_returned(spark, sf001, name):
    place = PLACES.get(name, ("gold", name))
    returned = TABLES[name](spark, sf001)
    written = Warehouse(spark, default_root(spark, sf001)).read(*place)
    assert set(returned.inputFiles()) == set(written.inputFiles())
    assert [(f.name, f.dataType) for f in written.schema] == [(f.name, f.dataType) for f in definition(spark, *place)]
    columns = [c for c in written.columns if c not in AUDIT]
    a, b = rows_of_spark(written, columns), rows_of_spark(getattr(jobs, f"{name}_job")(spark, sf001), columns)
    assert a and a == b, diff(a, b)


def test_an_empty_collection_keeps_the_bronze_table(spark, sf001, tmp_path, monkeypatch):
    before = table_jobs.bronze_entries(spark, sf001).count()
    for table in ("member_docs", "expense_docs", "activity_docs"):
        spark.read.parquet(f"{sf001}/{table}.parquet").limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    root = default_root(spark, sf001)
    monkeypatch.setattr(table_jobs, "default_root", lambda *_: root)
    with pytest.raises(refresh.EmptyCollection):
        table_jobs.bronze_entries(spark, str(tmp_path))
    assert Warehouse(spark, root).read("bronze", "entries").count() == before
