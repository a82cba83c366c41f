"""Landing, hourly ingestion and the refresh entry points write what their reports compute."""

from __future__ import annotations

import tempfile
from collections import Counter
from pathlib import Path

import pytest

from splitbook.plans import jobs
from splitbook.plans import refresh as RF
from splitbook.plans import tables
from splitbook.plans.pipeline import Layers
from splitbook.sources.landing import NOT_LANDED, current_landing, land_collection, landing_export, read_landing
from splitbook.sources.warehouse import Warehouse, default_root


@pytest.fixture()
def wh(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="splitbook-wh-"))


def test_landing_holds_current_documents(spark, sf001, wh):
    root = f"{wh.root}/landing"
    first = {r["collection"]: (r["status"], r["count"]) for r in landing_export(spark, sf001, root).collect()}
    lay = Layers(spark, sf001)
    current = {"users": lay.current_members, "entries": lay.current_expenses, "activities": lay.current_activities}
    for name, docs in current.items():
        assert first[name] == ("success", docs.count())
        landed = read_landing(spark, root, name)
        assert not set(NOT_LANDED) & set(spark.read.json(current_landing(spark, root, name)).columns)
        cols = landed.columns
        assert Counter(map(repr, landed.collect())) == Counter(map(repr, docs.select(*cols).collect()))
    again = {r["collection"]: (r["status"], r["count"]) for r in landing_export(spark, sf001, root).collect()}
    assert again == first


def test_ingest_hourly_reloads_bronze(spark, sf001, wh):
    out = {r["table_name"]: r["rows_written"] for r in RF.ingest_hourly(spark, sf001, f"{wh.root}/landing", wh).collect()}
    lay = Layers(spark, sf001)
    assert out == {"users": lay.current_members.count(), "entries": lay.current_expenses.count(), "activities": lay.current_activities.count()}
    payload = [c for c in lay.bronze_entries.columns if c not in ("created_at", "created_by")]
    assert Counter(map(tuple, wh.read("bronze", "entries").select(*payload).collect())) == Counter(
        map(tuple, lay.bronze_entries.select(*payload).collect())
    )


def test_failed_gate_logs_and_keeps_the_fact_out(spark, sf001, wh):
    RF.ingest_hourly(spark, sf001, f"{wh.root}/landing", wh)
    with pytest.raises(RF.RefreshFailed) as err:
        RF.silver_refresh(spark, sf001, wh)
    assert err.value.summary.filter("not passed").count() > 0
    assert wh.read_log("admin", "dq_results").count() == jobs.dq_suite_job(spark, sf001).count()
    assert not wh.exists("silver", "expense_fact")


def test_reporting_refresh_counts(spark, sf001):
    got = {r["table_name"]: r["rows_written"] for r in jobs.financial_trends_refresh_job(spark, sf001).collect()}
    assert got == {
        "monthly_spending": jobs.monthly_spending_job(spark, sf001).count(),
        "entry_frequency": jobs.entry_frequency_job(spark, sf001).count(),
        "monthly_share": jobs.monthly_share_job(spark, sf001).count(),
    }


def test_a_result_that_does_not_fit_never_truncates(spark, sf001, wh, monkeypatch):
    lay = Layers(spark, sf001)
    wh.replace(lay.activities, "silver", "activities")
    RF.behavior_analysis_refresh(spark, wh)
    before = wh.read("gold", "weekly_engagement").count()
    broken = dict(tables.DEFINITIONS)
    broken[("gold", "weekly_engagement")] = "username string, week int"
    monkeypatch.setattr(tables, "DEFINITIONS", broken)
    with pytest.raises(RF.RefreshFailed) as err:
        RF.behavior_analysis_refresh(spark, wh)
    assert [r["table_name"] for r in err.value.summary.collect()] == ["busiest_days"]
    assert wh.read("gold", "weekly_engagement").count() == before


def test_empty_collection_leaves_bronze_untouched(spark, sf001, wh):
    lay = Layers(spark, sf001)
    n = RF.load_bronze(spark, wh, "users", lay.current_members)
    with pytest.raises(RF.EmptyCollection):
        RF.load_bronze(spark, wh, "users", lay.current_members.limit(0))
    assert wh.read("bronze", "users").count() == n


def test_length_quarantine_holds_whole_documents(spark, sf001, wh):
    lay = Layers(spark, sf001)
    held = RF.load_entries_within_lengths(spark, wh, lay.current_expenses)
    held_ids = {r["_id"] for r in held.collect()}
    assert held_ids
    assert wh.read("bronze", "entries").count() == lay.current_expenses.count() - len(held_ids)


def test_parse_quarantine_keeps_only_clean_entries(spark, sf001, wh):
    lay = Layers(spark, sf001)
    held = RF.load_entries_that_parse(spark, wh, lay.current_expenses)
    held_ids = {r["_id"] for r in held.collect()}
    assert held_ids
    typed = wh.read("silver", "entries")
    assert typed.count() == lay.current_expenses.count() - len(held_ids)
    assert typed.filter("price < 0").count() == 0


def test_settle_up_writes_transfers_and_remainders(spark, sf001, wh):
    lay = Layers(spark, sf001)
    out = {r["table_name"]: r["rows_written"] for r in RF.settle_up(spark, wh, lay.entries, lay.symmetric).collect()}
    assert out["settle_up_transfers"] == jobs.settle_up_transfers_job(spark, sf001).count()
    assert set(out) == {"settle_up_transfers", "unsettled_remainders"}


def test_passing_gate_builds_the_fact(spark, sf001, wh, monkeypatch):
    RF.ingest_hourly(spark, sf001, f"{wh.root}/landing", wh)
    rules = RF.D.read_rules(spark, sf001)
    passing = {r["id"] for r in jobs.dq_suite_job(spark, sf001).collect() if r["result"] == "SUCCESS"}
    assert passing
    monkeypatch.setattr(RF.D, "read_rules", lambda *_: rules.filter(rules.id.isin(*passing)))
    summary = RF.silver_refresh(spark, sf001, wh)
    assert summary.filter("not passed").count() == 0
    assert wh.read("silver", "expense_fact").count() == jobs.expense_fact_job(spark, sf001).count()


def test_failed_collection_is_raised_after_the_others_ran(spark, sf001, wh, monkeypatch):
    def broken(docs):
        raise ValueError("no such column")

    monkeypatch.setitem(RF.RENDER, "users", broken)
    with pytest.raises(RF.RefreshFailed, match="users: no such column") as err:
        RF.ingest_hourly(spark, sf001, f"{wh.root}/landing", wh)
    assert {r["table_name"] for r in err.value.summary.collect()} == {"entries", "activities"}
    assert wh.exists("bronze", "activities") and not wh.exists("bronze", "users")


def test_quality_suite_fails_after_logging(spark, sf001, wh):
    lay = Layers(spark, sf001)
    typed = {"users": lay.users, "entries": lay.entries, "activities": lay.activities}
    with pytest.raises(RF.RefreshFailed):
        RF.run_quality_suite(spark, wh, lay.rules, typed)
    assert wh.read_log("admin", "dq_results").filter("result != 'SUCCESS'").count() > 0


def test_reports_leave_their_side_tables(spark, sf001):
    jobs.settle_up_transfers_job(spark, sf001)
    held = jobs.entry_parse_quarantine_job(spark, sf001).select("_id").distinct().count()
    wh = Warehouse(spark, default_root(spark, sf001))
    assert wh.read("gold", "unsettled_remainders").columns[0] == "household_id"
    assert wh.read("silver", "entries").count() == Layers(spark, sf001).current_expenses.count() - held


def test_landings_are_compressed(spark, wh):
    docs = spark.range(2000).selectExpr("'same words in every note' AS notes", "CAST(id AS STRING) AS price")
    assert land_collection(docs, f"{wh.root}/landing", "entries") == ("success", 2000)
    files = list(Path(current_landing(spark, f"{wh.root}/landing", "entries")).glob("part-*"))
    assert sum(f.stat().st_size for f in files) < 30_000  # over 90,000 bytes as plain text
    assert read_landing(spark, f"{wh.root}/landing", "entries").filter("notes IS NOT NULL").count() == 2000


def test_an_empty_export_is_seen_without_its_current_documents(spark, wh):
    unread = spark.range(5).selectExpr("raise_error(CAST(id AS STRING)) AS notes").filter("notes IS NOT NULL")
    nothing = spark.range(0)
    assert land_collection(unread, f"{wh.root}/landing", "entries", exported=nothing) == ("skipped", 0)


def test_tables_are_written_compactly(spark, wh):
    wh.replace(spark.range(100), "silver", "numbers")
    assert list(Path(wh.path("silver", "numbers")).glob("v=*/part-*.zstd.parquet"))
