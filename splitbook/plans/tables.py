"""Declared definitions of the written tables, as Spark DDL column lists."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

AUDIT = "created_at timestamp, created_by string"

CALENDAR = (
    "day_of_month int, day_of_week int, week_of_month int, week_of_year int, month int, quarter int, year int, "
    "day_of_year int, days_in_month int, day_name string, day_short_name string, month_name string, "
    "month_short_name string, year_month string, year_quarter string, month_third string, "
    "first_day_of_month date, last_day_of_month date, is_weekend boolean, is_leap_year boolean, "
    "is_first_day_of_month boolean, is_last_day_of_month boolean"
)

DEFINITIONS = {
    ("bronze", "users"): f"admin string, user_created_at string, username string, {AUDIT}",
    ("bronze", "entries"): (
        "entry_created_at string, entry_created_by string, date string, items string, notes string, "
        "owed_all string, owed_by string, paid_by string, previous_versions string, price string, "
        f"updated_at string, {AUDIT}"
    ),
    ("bronze", "activities"): f"activity string, activity_created_at string, date string, username string, {AUDIT}",
    ("silver", "users"): f"username string, admin boolean, user_created_at timestamp_ntz, {AUDIT}",
    ("silver", "entries"): (
        "entry_created_at timestamp_ntz, entry_created_by string, date date, items string, notes string, "
        "owed_all boolean, owed_by string, paid_by string, previous_versions string, price decimal(10,2), "
        f"entry_updated_at timestamp_ntz, {AUDIT}"
    ),
    ("silver", "activities"): f"username string, activity string, activity_created_at timestamp_ntz, date date, {AUDIT}",
    ("silver", "calendar"): f"date date, {CALENDAR}",
    ("silver", "expense_fact"): (
        "username string, date date, items string, paid_by string, notes string, price decimal(10,2), "
        "owed_all boolean, owed_by string, previous_versions string, entry_updated_at timestamp_ntz, "
        "entry_created_at timestamp_ntz, activity string, activity_created_at timestamp_ntz, admin boolean, "
        f"user_created_at timestamp_ntz, {CALENDAR}, {AUDIT}"
    ),
    ("admin", "dq_results"): "id int, result string, execution_date timestamp, comments string",
    ("gold", "monthly_spending"): "username string, year_month string, total_spending decimal(18,2)",
    ("gold", "monthly_share"): (
        "username string, year_month string, user_monthly_spending decimal(18,2), "
        "monthly_total_combined decimal(18,2), user_monthly_share decimal(10,2)"
    ),
    ("gold", "entry_frequency"): (
        "username string, year_month string, entry_count bigint, avg_price decimal(10,2), median_price decimal(10,2)"
    ),
    ("gold", "debt_ledger"): "debtor string, creditor string, year_month string, net_balance decimal(18,2)",
    ("gold", "net_balances"): "username string, year_month string, net_balance decimal(18,2)",
    ("gold", "user_trends"): (
        "username string, year_month string, mom_net_spend_change decimal(18,2), "
        "mom_net_credited_change decimal(18,2), mom_net_debted_change decimal(18,2)"
    ),
    ("gold", "sharing_stats"): (
        "expense_type string, year_month string, min_amount decimal(10,2), avg_amount decimal(10,2), "
        "max_amount decimal(10,2), total_amount decimal(18,2), no_of_entries bigint"
    ),
    ("gold", "price_bands"): (
        "expense_category string, year int, month int, week_of_month int, expense_count bigint, "
        "min_expense decimal(10,2), average_expense decimal(16,6), max_expense decimal(10,2)"
    ),
    ("gold", "busiest_days"): "day_of_month int, activity_count bigint",
    ("gold", "weekly_engagement"): (
        "username string, year int, month int, week_of_month int, active_days bigint, activity_count bigint, "
        "visit_count bigint, create_count bigint, modification_count bigint"
    ),
    ("gold", "daypart_activity"): (
        "username string, time_of_the_day string, activity_count bigint, visit_count bigint, "
        "create_count bigint, modification_count bigint, modification_ratio double"
    ),
    ("gold", "top_item_categories"): "expense_final_category string, frequency bigint, original_phrasings array<string>",
}

#: Tables shared with planning tools, which also expect the fiscal period of each day.
FISCAL = "fiscal_year int, fiscal_quarter int"
DECLARED = {
    "expense_fact": f"{DEFINITIONS['silver', 'expense_fact']}, {FISCAL}",
    "calendar_dim": f"{DEFINITIONS['silver', 'calendar']}, {FISCAL}",
    "dq_results": DEFINITIONS["admin", "dq_results"],
}


def definition(spark: SparkSession, layer: str, table: str) -> StructType | None:
    ddl = DEFINITIONS.get((layer, table))
    if ddl is None:
        return None
    return spark.createDataFrame([], ddl).schema
