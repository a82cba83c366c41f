"""Refreshes shuffle whole rows only where their keys may repeat, and lose or keep none by it."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest

from splitbook.functions import repeats
from splitbook.operators import cleanse as C
from splitbook.operators import quality as Q
from splitbook.plans import jobs
from splitbook.plans import refresh as RF
from splitbook.plans.pipeline import Layers
from splitbook.sources import documents as D
from splitbook.sources.landing import read_landing
from splitbook.sources.warehouse import Warehouse


def bag(rows) -> Counter:
    return Counter(map(str, rows.collect()))


@pytest.mark.parametrize("bitmap_power", [15, 3])  # with eight bits, most rows are marked by chance
def test_equal_keys_are_never_taken_for_single_ones(spark, monkeypatch, bitmap_power):
    monkeypatch.setattr(repeats, "BITMAP_POWER", bitmap_power)
    monkeypatch.setattr(repeats, "MOST_BITMAPS_POWER", 0 if bitmap_power < 15 else 14)
    keys = [(None, None), (None, None), (None, "x"), ("x", None), ("", "x"), ("a", "b"), ("a", "b"), ("a", "b")]
    keys += [(str(n), "single") for n in range(500)] + [(str(n), "twice") for n in range(50)] * 2
    table = spark.createDataFrame([(*key, n) for n, key in enumerate(keys)], "k string, l string, n int")
    single, several = repeats.split_repeats(table, "k", "l")
    assert bag(single.unionByName(several)) == bag(table)
    times = Counter(keys)
    assert all(times[r["k"], r["l"]] == 1 for r in single.collect())
    if bitmap_power == 15:
        assert several.count() < 200


def test_ingestion_compares_only_documents_that_share_an_id(spark, sf001, monkeypatch):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="splitbook-wh-"))
    total = 0
    for table, schema in D.COLLECTIONS.values():
        docs = D.read_table(spark, sf001, table, schema)
        docs.repartition(16).write.parquet(D.table_path(f"{wh.root}/exports", table))
        total += docs.count()
    compared, newest = [], D.current_documents
    monkeypatch.setattr(D, "current_documents", lambda docs: compared.append(docs.count()) or newest(docs))
    RF.ingest_hourly(spark, f"{wh.root}/exports", f"{wh.root}/landing", wh)
    monkeypatch.undo()
    assert len(compared) == 3 and sum(compared) < total / 2
    lay = Layers(spark, sf001)
    for name, docs in (("users", lay.current_members), ("entries", lay.current_expenses), ("activities", lay.current_activities)):
        landed = read_landing(spark, f"{wh.root}/landing", name)
        assert bag(landed) == bag(docs.select(*landed.columns))


def test_typed_activities_of_a_stored_table(spark, odd_dir):
    bronze = Layers(spark, odd_dir).bronze_activities.drop("created_at").selectExpr("*", "TIMESTAMP'2025-01-01' AS created_at")
    bronze = bronze.unionByName(bronze.limit(20))
    assert bag(C.clean_stored_activities(bronze)) == bag(C.clean_activities(bronze))


def test_rules_count_the_same_groups_on_stored_tables(spark, sf001):
    lay = Layers(spark, sf001)
    typed = {"SILVER_USERS": lay.users, "SILVER_ENTRIES": lay.entries, "SILVER_ACTIVITIES": lay.activities}
    found = Q.dq_suite(spark, lay.rules, typed, stored=True).select("id", "result")
    assert bag(found) == bag(jobs.dq_suite_job(spark, sf001).select("id", "result"))
    assert found.filter("result LIKE 'DUPLICATE_ROWS%'").count() > 0
