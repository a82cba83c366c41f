"""Physical-plan checks: built-in expressions only, no nested-loop joins, pruned scans."""

from __future__ import annotations

import pytest

from splitbook.plans import jobs

CORE = [
    "expense_fact", "monthly_spending", "monthly_share", "entry_frequency", "debt_ledger", "net_balances",
    "user_trends", "sharing_stats", "price_bands", "busiest_days", "weekly_engagement", "daypart_activity",
    "top_item_categories", "item_frequency", "symmetric_balances", "user_sessions", "daily_active_users",
    "similar_item_texts", "dq_reference", "dq_time_order", "new_user_activation", "price_outliers",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_no_python_and_no_nested_loops(spark, sf001, name):
    plan = plan_text(getattr(jobs, f"{name}_job")(spark, sf001))
    for op in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert op not in plan, f"{name} plans {op}"


def test_activity_reports_never_read_entries(spark, sf001):
    plan = plan_text(jobs.weekly_engagement_job(spark, sf001))
    assert "activity_docs" in plan and "expense_docs" not in plan and "member_docs" not in plan


def test_money_reports_prune_the_password(spark, sf001):
    plan = plan_text(jobs.monthly_spending_job(spark, sf001))
    assert "password" not in plan


def test_window_partitions_are_keyed(spark, sf001):
    # Windows over reduced rows only: every Window in these plans has a partition key.
    for name in ("user_trends", "user_sessions", "top_expenses_monthly", "running_balances"):
        df = getattr(jobs, f"{name}_job")(spark, sf001)
        for line in plan_text(df).splitlines():
            if "Window [" in line:
                assert "windowspecdefinition(" in line and not line.split("windowspecdefinition(")[1].startswith(
                    "specifiedwindowframe"
                ), (name, line)


def test_hot_payer_is_split_over_tasks(spark, sf01):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.shuffle.partitions": "100",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",  # a split needs several map tasks
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        fact = jobs.expense_fact_job(spark, sf01)
        fact.collect()
        plan = fact._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    payer_join = next(line for line in plan.splitlines() if "SortMergeJoin" in line and "paid_by" in line)
    assert "skew=true" in payer_join


def test_entries_are_typed_once_for_the_fact(spark, sf001):
    assert "Union" not in plan_text(jobs.expense_fact_job(spark, sf001))
