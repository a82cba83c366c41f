"""Report jobs: each takes a session and the folder of raw tables and returns a DataFrame.

These are the user-facing entry points. Each one plans its report from the
raw document tables through the layers it needs; nothing is collected, so the
caller decides whether to show, count or write the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from splitbook.operators import baskets as BK
from splitbook.operators import behavior as BH
from splitbook.operators import communities as CM
from splitbook.operators import debts as DB
from splitbook.operators import history as HI
from splitbook.operators import households as HH
from splitbook.operators import insights as IN
from splitbook.operators import intake as IK
from splitbook.operators import items as IT
from splitbook.operators import learning as ML
from splitbook.operators import quality as Q
from splitbook.operators import sequences as SQ
from splitbook.operators import settlements as ST
from splitbook.operators import spending as SP
from splitbook.operators.calendar import calendar_dim
from splitbook.plans import refresh as RF
from splitbook.plans.pipeline import Layers
from splitbook.sources.landing import landing_export
from splitbook.sources.warehouse import Warehouse, default_root

#: What the fact must hold for debts and balances.
SHARE_COLUMNS = ("paid_by", "owed_by", "price", "year_month", "entry_updated_at", "entry_created_at")


# --- bronze -----------------------------------------------------------------

def bronze_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir).bronze_users


def bronze_entries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir).bronze_entries


def bronze_activities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir).bronze_activities


def bronze_length_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over-long fields; the documents that fit are loaded into bronze."""
    return RF.load_entries_within_lengths(spark, _warehouse(spark, data_dir), Layers(spark, data_dir).current_expenses)


# --- silver -----------------------------------------------------------------

def clean_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir).users


def clean_entries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir).entries


def clean_activities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir).activities


def calendar_dim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar_dim(spark)


def expense_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir).fact


# --- money ------------------------------------------------------------------

def split_shares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return DB.split_shares(Layers(spark, data_dir).fact)


def debt_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir).ledger


def net_balances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return DB.net_balances(Layers(spark, data_dir).ledger)


def user_trends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = Layers(spark, data_dir)
    lay.store_fact("username", *SHARE_COLUMNS)
    return DB.user_trends(lay.fact, lay.ledger)


def symmetric_balances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir).symmetric


def sharing_partners_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return DB.sharing_partners(Layers(spark, data_dir).shares)


def running_balances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return DB.running_balances(Layers(spark, data_dir).ledger)


def monthly_spending_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir).spending


def monthly_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return SP.monthly_share(Layers(spark, data_dir).spending)


def entry_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return SP.entry_frequency(Layers(spark, data_dir).fact)


def sharing_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return SP.sharing_stats(Layers(spark, data_dir).fact)


def price_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return SP.price_bands(Layers(spark, data_dir).fact)


def weekday_spending_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return SP.weekday_spending(Layers(spark, data_dir).fact)


def top_expenses_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return SP.top_expenses_monthly(Layers(spark, data_dir).fact)


def payer_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = Layers(spark, data_dir)
    return SP.payer_totals(lay.fact, lay.symmetric)


def settlement_cycles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = Layers(spark, data_dir)
    return ST.settlement_cycles(lay.fact, lay.activities)


def debt_rings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.debt_rings(ST.open_debts(Layers(spark, data_dir).fact))


# --- behaviour --------------------------------------------------------------

def busiest_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return BH.busiest_days(Layers(spark, data_dir).activities)


def weekly_engagement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = Layers(spark, data_dir)
    return BH.weekly_engagement(lay.activities, lay.activity_tasks)


def daypart_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return BH.daypart_activity(Layers(spark, data_dir).activities)


def activity_peaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return BH.activity_peaks(Layers(spark, data_dir).activities)


def hourly_activity_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return BH.hourly_activity_profile(Layers(spark, data_dir).activities)


def active_user_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return BH.active_user_retention(Layers(spark, data_dir).activities)


def role_behavior_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = Layers(spark, data_dir)
    return BH.role_behavior(lay.activities, lay.users)


def daily_active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return BH.daily_active_users(Layers(spark, data_dir).activities)


def user_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = Layers(spark, data_dir)
    return BH.user_sessions(lay.activities, tasks=lay.activity_tasks)


def action_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return SQ.action_sequences(Layers(spark, data_dir).activities)


def late_arrival_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return BH.late_arrival_monitor(Layers(spark, data_dir).activity_docs)


def new_user_activation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = Layers(spark, data_dir)
    return BH.new_user_activation(lay.users, lay.activities, lay.entries)


def approx_monthly_active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return BH.approx_monthly_active_users(Layers(spark, data_dir).activities)


# --- items ------------------------------------------------------------------

def _tokens(lay: Layers) -> DataFrame:
    return IT.item_tokens(lay.fact)


def item_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tokens(Layers(spark, data_dir))


def item_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return IT.item_category(_tokens(Layers(spark, data_dir)))


def entry_category_vote_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return IT.entry_category_vote(_tokens(Layers(spark, data_dir)))


def top_item_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tokens = _tokens(Layers(spark, data_dir))
    return IT.top_item_categories(tokens)


def item_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return IT.item_frequency(Layers(spark, data_dir).fact)


def monthly_category_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = Layers(spark, data_dir)
    return IT.monthly_category_spend(lay.fact, IT.entry_category_vote(_tokens(lay)))


def approx_top_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return IT.approx_top_tokens(_tokens(Layers(spark, data_dir)))


def frequent_item_sets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return BK.frequent_item_sets(Layers(spark, data_dir).entries)


def similar_item_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return IT.similar_item_texts(Layers(spark, data_dir).entries)


def item_category_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = Layers(spark, data_dir)
    lay.store_fact(*IT.GROUP_KEYS)
    return ML.item_category_model(IT.entry_category_vote(_tokens(lay)), lay.fact)


# --- quality ----------------------------------------------------------------

def dq_suite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result of every active rule, also appended to the log (failed rules are reported, not raised)."""
    lay = Layers(spark, data_dir)
    typed = {"users": lay.users, "entries": lay.entries, "activities": lay.activities}
    return RF.run_quality_suite(spark, _warehouse(spark, data_dir), lay.rules, typed, fail_on_error=False)


def dq_column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = Layers(spark, data_dir)
    return Q.column_profile({"users": lay.users, "entries": lay.entries, "activities": lay.activities})


def dq_reference_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = Layers(spark, data_dir)
    return Q.unknown_references(lay.users, lay.entries, lay.activities)


def dq_time_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = Layers(spark, data_dir)
    return Q.time_order_checks(lay.users, lay.entries, lay.activities)


def double_submissions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return IK.double_submissions(Layers(spark, data_dir).current_expenses)


def entry_parse_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields that do not parse; the other documents are loaded into silver."""
    return RF.load_entries_that_parse(spark, _warehouse(spark, data_dir), Layers(spark, data_dir).current_expenses)


def resolved_entries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = Layers(spark, data_dir)
    return IK.resolved_entries(lay.current_members, lay.current_expenses)


def fact_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = Layers(spark, data_dir)
    return HI.fact_reconciliation(lay.entries, lay.fact)


def entry_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history table and return it."""
    wh = _warehouse(spark, data_dir)
    docs = Layers(spark, data_dir).expense_docs
    wh.replace(HI.entry_history(docs), "silver", "entry_history")
    return wh.read("silver", "entry_history")


def month_restatements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return HI.month_restatements(Layers(spark, data_dir).expense_docs)


def username_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return IK.username_conflicts(Layers(spark, data_dir).current_members)


# --- households -------------------------------------------------------------

def household_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return HH.household_groups(Layers(spark, data_dir).entries)


def sharing_communities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return CM.sharing_communities(*CM.sharing_links(Layers(spark, data_dir).entries))


def settle_up_transfers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments that settle each household; what stays unpaid goes to ``gold/unsettled_remainders``."""
    lay = Layers(spark, data_dir)
    wh = _warehouse(spark, data_dir)
    RF.settle_up(spark, wh, lay.entries, lay.symmetric)
    return wh.read("gold", "settle_up_transfers")


def household_month_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = Layers(spark, data_dir)
    return HH.household_month_summary(lay.fact, HH.household_groups(lay.entries))


# --- further analyses ---------------------------------------------------------

def spending_spikes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return IN.spending_spikes(Layers(spark, data_dir).spending)


def spending_shifts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return IN.spending_shifts(Layers(spark, data_dir).spending)


def user_month_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = Layers(spark, data_dir)
    lay.store_fact("username", "date", "items", *SHARE_COLUMNS)
    return IN.user_month_scorecard(lay.fact, lay.symmetric, lay.activities)


def price_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return IN.price_outliers(Layers(spark, data_dir).entries)


def change_tracking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return IN.change_tracking(Layers(spark, data_dir).entries)


def backdating_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return IN.backdating_report(Layers(spark, data_dir).entries)


def approx_price_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return IN.approx_price_quantiles(Layers(spark, data_dir).entries)


def spend_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ML.spend_forecast(Layers(spark, data_dir).spending)


def churn_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = Layers(spark, data_dir)
    return ML.churn_risk(lay.activities, lay.entries)


# --- landing and refresh entry points -------------------------------------------
# These write tables. Without an explicit root they use ``default_root``: the
# ``spark.splitbook.warehouse`` setting, else a folder under the session's
# checkpoint directory.

def _warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse(spark, default_root(spark, data_dir))


def landing_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, data_dir)
    return landing_export(spark, data_dir, RF.landing_root_for(wh))


def ingest_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, data_dir)
    return RF.ingest_hourly(spark, data_dir, RF.landing_root_for(wh), wh)


def declared_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the wide fact, the calendar and the quality log into their declared tables."""
    lay = Layers(spark, data_dir)
    data = {"expense_fact": lay.fact, "calendar_dim": lay.calendar, "dq_results": dq_suite_job(spark, data_dir)}
    return RF.load_declared_tables(spark, _warehouse(spark, data_dir), data)


def silver_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate summary of a silver rebuild (a failed gate is reported, not raised)."""
    wh = _warehouse(spark, data_dir)
    RF.ingest_hourly(spark, data_dir, RF.landing_root_for(wh), wh)
    return RF.silver_refresh(spark, data_dir, wh, fail_on_error=False)


def layered_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, data_dir)
    return RF.layered_refresh(spark, data_dir, RF.landing_root_for(wh), wh, fail_on_error=False)


def _with_fact(spark: SparkSession, data_dir: str) -> Warehouse:
    """Warehouse whose silver layer holds the wide fact of ``data_dir``."""
    wh = _warehouse(spark, data_dir)
    wh.replace(Layers(spark, data_dir).fact, "silver", "expense_fact")
    return wh


def financial_trends_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return RF.financial_trends_refresh(spark, _with_fact(spark, data_dir))


def debt_analysis_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return RF.debt_analysis_refresh(spark, _with_fact(spark, data_dir))


def behavior_analysis_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, data_dir)
    wh.replace(Layers(spark, data_dir).activities, "silver", "activities")
    return RF.behavior_analysis_refresh(spark, wh)


def expense_patterns_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return RF.expense_patterns_refresh(spark, _with_fact(spark, data_dir))
