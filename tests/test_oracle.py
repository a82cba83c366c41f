"""Each report equals its DuckDB statement over the same raw tables."""

from __future__ import annotations

import pytest

from splitbook.operators.sql import layer_query, oracle_queries
from splitbook.plans import jobs

from .compare import diff, duck, rows_of_duck, rows_of_spark

REPORTS = sorted(oracle_queries())

# Layer tables carry audit columns (load time and account); only their payload is compared.
LAYERS = {
    "clean_users": ("s_users", ["username", "admin", "user_created_at"]),
    "clean_entries": (
        "s_entries",
        ["entry_created_at", "entry_created_by", "date", "items", "notes", "owed_all", "owed_by", "paid_by",
         "previous_versions", "price", "entry_updated_at"],
    ),
    "clean_activities": ("s_activities", ["username", "activity", "activity_created_at", "date"]),
    "bronze_users": ("b_users", ["admin", "user_created_at", "username"]),
    "bronze_entries": (
        "b_entries",
        ["entry_created_at", "entry_created_by", "date", "items", "notes", "owed_all", "owed_by", "paid_by",
         "previous_versions", "price", "updated_at"],
    ),
    "bronze_activities": ("b_activities", ["activity", "activity_created_at", "date", "username"]),
}

FACT_COLUMNS = [
    "username", "date", "items", "paid_by", "notes", "price", "owed_all", "owed_by", "previous_versions",
    "entry_updated_at", "entry_created_at", "activity", "activity_created_at", "admin", "user_created_at",
    "day_of_month", "day_of_week", "week_of_month", "week_of_year", "month", "quarter", "year", "day_of_year",
    "days_in_month", "day_name", "day_short_name", "month_name", "month_short_name", "year_month", "year_quarter",
    "month_third", "first_day_of_month", "last_day_of_month", "is_weekend", "is_leap_year",
    "is_first_day_of_month", "is_last_day_of_month",
]


@pytest.fixture(scope="module", params=["sf001", "odd_dir", "sf01"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, data, name):
    df = getattr(jobs, f"{name}_job")(spark, data)
    con = duck(data)
    sql = oracle_queries()[name]
    cols = [c for c in con.sql(sql).columns]
    assert cols == df.columns, f"column mismatch {cols} vs {df.columns}"
    a, b = rows_of_spark(df, cols), rows_of_duck(con, sql, cols)
    assert a == b, diff(a, b)


@pytest.mark.parametrize("name", sorted(LAYERS))
def test_layer_matches_sql(spark, data, name):
    cte, cols = LAYERS[name]
    df = getattr(jobs, f"{name}_job")(spark, data)
    con = duck(data)
    a = rows_of_spark(df, cols)
    b = rows_of_duck(con, layer_query(cte), cols)
    assert a == b, diff(a, b)


def test_fact_matches_sql(spark, data):
    df = jobs.expense_fact_job(spark, data)
    con = duck(data)
    a = rows_of_spark(df, FACT_COLUMNS)
    b = rows_of_duck(con, layer_query("fact"), FACT_COLUMNS)
    assert a == b, diff(a, b)
