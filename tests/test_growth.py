"""Reports read long logs once, and the memory of a task does not grow with the log."""

from __future__ import annotations

import datetime as dt

import pytest

from splitbook.operators.settlements import settlement_cycles
from splitbook.plans import jobs
from splitbook.plans.pipeline import Layers
from splitbook.sources import documents as D


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["churn_risk", "user_trends", "item_category_model", "spend_forecast"])
def test_result_is_not_computed_from_the_raw_tables_again(spark, sf001, name):
    assert "expense_docs" not in plan_text(getattr(jobs, f"{name}_job")(spark, sf001))


def test_scorecard_computes_the_fact_once(spark, sf001):
    assert "expense_docs" not in plan_text(jobs.user_month_scorecard_job(spark, sf001))


def test_settle_up_computes_positions_once(spark, sf001, monkeypatch):
    seen = []
    monkeypatch.setattr(jobs.RF.HH, "unsettled_remainders", lambda positions: seen.append(plan_text(positions)) or positions)
    jobs.settle_up_transfers_job(spark, sf001)
    assert seen and "expense_docs" not in seen[0]


@pytest.mark.parametrize("name", ["user_sessions", "weekly_engagement"])
def test_a_longer_log_is_spread_over_more_tasks(spark, sf001, monkeypatch, name):
    want = sorted(map(str, getattr(jobs, f"{name}_job")(spark, sf001).collect()))
    monkeypatch.setattr(D, "ROWS_PER_TASK", 100)
    tasks = D.tasks_for(Layers(spark, sf001).activity_docs)
    assert tasks > 8
    report = getattr(jobs, f"{name}_job")(spark, sf001)
    shuffles = [line for line in plan_text(report).splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and all(f", {tasks})" in line for line in shuffles)
    assert sorted(map(str, report.collect())) == want


def test_window_over_a_pairs_debts_only_adds_rows(spark, sf001):
    layers = Layers(spark, sf001)
    assert "unboundedfollowing" not in plan_text(settlement_cycles(layers.fact, layers.activities)).lower()


def test_current_document_is_the_newest_dated_version(spark):
    day = dt.datetime(2025, 1, 1)
    rows = [("a", day, 1), ("a", day + dt.timedelta(1), 2), ("a", day + dt.timedelta(1), 2), ("a", None, 3), ("b", None, 4), ("c", day, 5)]
    docs = spark.createDataFrame(rows, "_id string, exported_at timestamp_ntz, n int")
    assert sorted((r["_id"], r["n"]) for r in D.current_documents(docs).collect()) == [("a", 2), ("c", 5)]
