"""Table jobs: each rebuilds one declared table, replaces it in full and returns it as written.

The rows come from the report job of the same name. They are checked against the
table's declared definition before they become current, so a failed job leaves the
previous rows in place. Tables are written under the warehouse root: the
``spark.splitbook.warehouse`` setting, else a folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from splitbook.plans import jobs
from splitbook.plans import refresh as RF
from splitbook.plans.pipeline import Layers
from splitbook.plans.tables import definition
from splitbook.sources.warehouse import Warehouse, default_root


def _replaced(rows: DataFrame, data_dir: str, layer: str, table: str) -> DataFrame:
    spark = rows.sparkSession
    wh = Warehouse(spark, default_root(spark, data_dir))
    wh.replace(rows, layer, table, definition(spark, layer, table))
    return wh.read(layer, table)


def _loaded(spark: SparkSession, data_dir: str, collection: str, docs: DataFrame) -> DataFrame:
    """Bronze table of a collection; an empty collection is an error and leaves the table as it was."""
    wh = Warehouse(spark, default_root(spark, data_dir))
    RF.load_bronze(spark, wh, collection, docs)
    return wh.read("bronze", collection)


def bronze_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-text rows of the current user documents."""
    return _loaded(spark, data_dir, "users", Layers(spark, data_dir).current_members)


def bronze_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-text rows of the current expense documents."""
    return _loaded(spark, data_dir, "entries", Layers(spark, data_dir).current_expenses)


def bronze_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-text rows of the current activity documents."""
    return _loaded(spark, data_dir, "activities", Layers(spark, data_dir).current_activities)


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed users."""
    return _replaced(jobs.clean_users_job(spark, data_dir), data_dir, "silver", "users")


def clean_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed entries."""
    return _replaced(jobs.clean_entries_job(spark, data_dir), data_dir, "silver", "entries")


def clean_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed activities without repeats."""
    return _replaced(jobs.clean_activities_job(spark, data_dir), data_dir, "silver", "activities")


def calendar_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day calendar."""
    return _replaced(jobs.calendar_dim_job(spark, data_dir), data_dir, "silver", "calendar")


def expense_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide fact: each entry with its activity, payer and calendar attributes."""
    return _replaced(jobs.expense_fact_job(spark, data_dir), data_dir, "silver", "expense_fact")


def monthly_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each person paid per month."""
    return _replaced(jobs.monthly_spending_job(spark, data_dir), data_dir, "gold", "monthly_spending")


def monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's share of a month's spending."""
    return _replaced(jobs.monthly_share_job(spark, data_dir), data_dir, "gold", "monthly_share")


def entry_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries per user and month, with mean and median price."""
    return _replaced(jobs.entry_frequency_job(spark, data_dir), data_dir, "gold", "entry_frequency")


def debt_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who owes whom each month."""
    return _replaced(jobs.debt_ledger_job(spark, data_dir), data_dir, "gold", "debt_ledger")


def net_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each creditor is owed per month."""
    return _replaced(jobs.net_balances_job(spark, data_dir), data_dir, "gold", "net_balances")


def user_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month changes per user."""
    return _replaced(jobs.user_trends_job(spark, data_dir), data_dir, "gold", "user_trends")


def sharing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price statistics per sharing type."""
    return _replaced(jobs.sharing_stats_job(spark, data_dir), data_dir, "gold", "sharing_stats")


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price statistics per price band."""
    return _replaced(jobs.price_bands_job(spark, data_dir), data_dir, "gold", "price_bands")


def top_item_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per category, most frequent first."""
    return _replaced(jobs.top_item_categories_job(spark, data_dir), data_dir, "gold", "top_item_categories")


def busiest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activities per day of month."""
    return _replaced(jobs.busiest_days_job(spark, data_dir), data_dir, "gold", "busiest_days")


def weekly_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity per user and calendar week."""
    return _replaced(jobs.weekly_engagement_job(spark, data_dir), data_dir, "gold", "weekly_engagement")


def daypart_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity per user and part of day."""
    return _replaced(jobs.daypart_activity_job(spark, data_dir), data_dir, "gold", "daypart_activity")
