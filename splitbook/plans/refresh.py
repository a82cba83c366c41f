"""Refresh entry points: hourly ingestion, the silver rebuild with its quality
gate, the four reporting workflows and the full layered refresh.

Every step reads what the previous step wrote, so each table is computed once
and a failed step leaves the tables after it untouched. All writes go through
``Warehouse``; quality results are appended to ``admin/dq_results``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitbook.functions.graph import stored
from splitbook.operators import behavior as BH
from splitbook.operators import bronze as B
from splitbook.operators import cleanse as C
from splitbook.operators import debts as DB
from splitbook.operators import declared as DC
from splitbook.operators import households as HH
from splitbook.operators import intake as IK
from splitbook.operators import items as IT
from splitbook.operators import quality as Q
from splitbook.operators import spending as SP
from splitbook.operators.calendar import calendar_dim
from splitbook.operators.linkage import expense_fact
from splitbook.plans.tables import DECLARED, definition
from splitbook.sources import documents as D
from splitbook.sources.landing import land_collection, landing_path, read_landing
from splitbook.sources.warehouse import Warehouse

RENDER = {"users": B.bronze_users, "entries": B.bronze_entries, "activities": B.bronze_activities}
SUMMARY = "table_name string, rows_written bigint"


class RefreshFailed(RuntimeError):
    """A refresh step failed; ``summary`` holds the rows of the steps that ran."""

    def __init__(self, message: str, summary: DataFrame | None = None):
        super().__init__(message)
        self.summary = summary


class EmptyCollection(ValueError):
    """A collection had no documents; its bronze table was left as it was."""


def load_bronze(spark: SparkSession, wh: Warehouse, collection: str, docs: DataFrame) -> int:
    """Render documents into the collection's bronze table, replacing it in full.

    An empty collection is an error and leaves the table untouched.
    """
    if docs.isEmpty():
        raise EmptyCollection(f"no {collection} documents to load")
    return wh.replace(RENDER[collection](docs), "bronze", collection, definition(spark, "bronze", collection))


def load_entries_within_lengths(spark: SparkSession, wh: Warehouse, current_expenses: DataFrame) -> DataFrame:
    """Load conforming entry documents into bronze and hold over-long ones in a quarantine.

    Writes ``bronze/entries`` (documents whose every rendered field fits its
    declared length) and ``quarantine/entry_lengths`` (``_id, field, length`` of
    each over-long field); returns the quarantine rows.
    """
    conforming, violations = B.split_by_length(current_expenses)
    wh.replace(violations, "quarantine", "entry_lengths")
    load_bronze(spark, wh, "entries", conforming)
    return wh.read("quarantine", "entry_lengths")


def load_entries_that_parse(spark: SparkSession, wh: Warehouse, current_expenses: DataFrame) -> DataFrame:
    """Type entry documents into silver, holding those whose time, date or price does not parse.

    Writes ``silver/entries`` from the clean documents and
    ``quarantine/entry_parsing`` (``_id, field, raw_value``); returns the
    quarantine rows.
    """
    clean, failures = IK.split_parse_quarantine(current_expenses)
    wh.replace(failures, "quarantine", "entry_parsing")
    typed = C.clean_entries(B.bronze_entries(clean))
    wh.replace(typed, "silver", "entries", definition(spark, "silver", "entries"))
    return wh.read("quarantine", "entry_parsing")


def load_declared_tables(spark: SparkSession, wh: Warehouse, data: dict[str, DataFrame]) -> DataFrame:
    """Load each of ``data`` into its declared table and report on every declared column.

    Columns bind by name, absent ones are loaded as NULL, and nothing is cut: a row with
    a text over its column's length goes whole to ``quarantine/declared_<table>``, with
    the names of the columns at fault in ``faults``.
    """
    reports = []
    for table, rows in data.items():
        declared = spark.createDataFrame([], DECLARED[table]).schema
        checked = stored(DC.with_faults(rows, declared))
        wh.replace(checked.filter(F.size("faults") == 0).drop("faults"), "declared", table, declared)
        wh.replace(checked.filter(F.size("faults") > 0), "quarantine", f"declared_{table}")
        reports.append(DC.load_report(table, rows.columns, wh.read("declared", table), wh.read("quarantine", f"declared_{table}")))
    return reduce(DataFrame.unionByName, reports)


def ingest_hourly(spark: SparkSession, data_dir: str, landing_root: str, wh: Warehouse) -> DataFrame:
    """Land every collection, then reload its bronze table from the landing.

    Collections run independently. An empty one keeps its bronze table and is
    reported with a NULL ``rows_written``. When any of them failed, the others
    still run and ``RefreshFailed`` is raised at the end.
    """
    rows, failures = [], {}
    for collection, (table, schema) in D.COLLECTIONS.items():
        try:
            docs = D.read_table(spark, data_dir, table, schema)
            status, _ = land_collection(D.current_stored_documents(docs), landing_root, collection, exported=docs)
            if status != "success":
                rows.append((collection, None))
                continue
            n = load_bronze(spark, wh, collection, read_landing(spark, landing_root, collection))
            rows.append((collection, n))
        except EmptyCollection:
            rows.append((collection, None))
        except Exception as exc:
            failures[collection] = exc
    summary = spark.createDataFrame(rows, SUMMARY)
    if failures:
        causes = "; ".join(f"{name}: {exc}" for name, exc in failures.items())
        raise RefreshFailed(f"ingestion failed for {causes}", summary) from next(iter(failures.values()))
    return summary


def build_silver(spark: SparkSession, wh: Warehouse) -> dict[str, DataFrame]:
    """Type the bronze tables and write silver users, entries, activities and the calendar."""
    out = {}
    for name, fn in (("users", C.clean_users), ("entries", C.clean_entries), ("activities", C.clean_stored_activities)):
        wh.replace(fn(wh.read("bronze", name)), "silver", name, definition(spark, "silver", name))
        out[name] = wh.read("silver", name)
    wh.replace(calendar_dim(spark), "silver", "calendar", definition(spark, "silver", "calendar"))
    return out


def run_quality_suite(
    spark: SparkSession, wh: Warehouse, rules: DataFrame, silver: dict[str, DataFrame], fail_on_error: bool = True, stored: bool = False
) -> DataFrame:
    """Run the active rules, append their results to the log and return them.

    ``RefreshFailed`` is raised after logging when a rule failed, unless ``fail_on_error`` is false.
    ``stored`` says that the typed tables are written ones, which are cheap to read again.
    """
    found = Q.dq_suite(spark, rules, {table: silver[name] for table, name in Q.TABLE_NAMES.items()}, stored)
    results = spark.createDataFrame(found.collect(), found.schema)
    wh.append(results, "admin", "dq_results", definition(spark, "admin", "dq_results"))
    if fail_on_error and not results.filter(F.col("result") != Q.SUCCESS).isEmpty():
        raise RefreshFailed("quality rules failed", results)
    return results


def run_quality_gate(spark: SparkSession, wh: Warehouse, rules: DataFrame, silver: dict[str, DataFrame]) -> DataFrame:
    """Run the active rules on the written silver tables, append the results and summarise them."""
    summary = Q.gate_summary(run_quality_suite(spark, wh, rules, silver, fail_on_error=False, stored=True), rules)
    return spark.createDataFrame(summary.collect(), summary.schema)


def silver_refresh(spark: SparkSession, data_dir: str, wh: Warehouse, fail_on_error: bool = True) -> DataFrame:
    """Rebuild silver, gate it, and write the wide fact only if every active rule passed.

    Returns ``target_table, rules_run, rules_failed, passed``. When a rule
    failed, the results are logged, the fact keeps its previous version and
    ``RefreshFailed`` is raised (carrying the summary) unless ``fail_on_error``
    is false.
    """
    silver = build_silver(spark, wh)
    summary = run_quality_gate(spark, wh, D.read_rules(spark, data_dir), silver)
    if summary.filter(~F.col("passed")).isEmpty():
        fact = expense_fact(silver["entries"], silver["activities"], silver["users"])
        wh.replace(fact, "silver", "expense_fact", definition(spark, "silver", "expense_fact"))
    elif fail_on_error:
        raise RefreshFailed("quality gate failed; the wide fact was not rebuilt", summary)
    return summary


def _write_steps(spark: SparkSession, wh: Warehouse, steps) -> DataFrame:
    rows = []
    for name, build in steps:
        try:
            n = wh.replace(build(), "gold", name, definition(spark, "gold", name))
        except Exception as exc:
            raise RefreshFailed(f"{name} failed: {exc}", spark.createDataFrame(rows, SUMMARY)) from exc
        rows.append((name, n))
    return spark.createDataFrame(rows, SUMMARY)


def financial_trends_refresh(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Monthly spending, entry frequency and monthly share, in that order."""
    fact = wh.read("silver", "expense_fact")
    return _write_steps(
        spark,
        wh,
        [
            ("monthly_spending", lambda: SP.monthly_spending(fact)),
            ("entry_frequency", lambda: SP.entry_frequency(fact)),
            ("monthly_share", lambda: SP.monthly_share(wh.read("gold", "monthly_spending"))),
        ],
    )


def debt_analysis_refresh(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The debt ledger, then net balances and user trends from the written (rounded) ledger."""
    fact = wh.read("silver", "expense_fact")
    return _write_steps(
        spark,
        wh,
        [
            ("debt_ledger", lambda: DB.debt_ledger(DB.share_rows(fact))),
            ("net_balances", lambda: DB.net_balances(wh.read("gold", "debt_ledger"))),
            ("user_trends", lambda: DB.user_trends(fact, wh.read("gold", "debt_ledger"))),
        ],
    )


def behavior_analysis_refresh(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Busiest days, weekly engagement and day-part activity from the typed activities."""
    acts = wh.read("silver", "activities")
    return _write_steps(
        spark,
        wh,
        [
            ("busiest_days", lambda: BH.busiest_days(acts)),
            ("weekly_engagement", lambda: BH.weekly_engagement(acts, D.tasks_for(acts))),
            ("daypart_activity", lambda: BH.daypart_activity(acts)),
        ],
    )


def expense_patterns_refresh(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Price bands, sharing statistics and top item categories from the wide fact."""
    fact = wh.read("silver", "expense_fact")

    def top_items():
        tokens = IT.item_tokens(fact)
        return IT.top_item_categories(tokens)

    return _write_steps(
        spark,
        wh,
        [
            ("price_bands", lambda: SP.price_bands(fact)),
            ("sharing_stats", lambda: SP.sharing_stats(fact)),
            ("top_item_categories", top_items),
        ],
    )


def layered_refresh(
    spark: SparkSession, data_dir: str, landing_root: str, wh: Warehouse, fail_on_error: bool = True
) -> DataFrame:
    """Raw exports -> landing -> bronze -> silver -> gate -> fact -> every reporting table.

    Returns ``layer, table_name, rows_written``. The fact is rebuilt only when
    the gate passed. A failed gate raises ``RefreshFailed`` after the quality
    results were logged; with ``fail_on_error`` false the reporting tables are
    instead refreshed from the previous fact, if there is one.
    """
    parts = [ingest_hourly(spark, data_dir, landing_root, wh).withColumn("layer", F.lit("bronze"))]
    gate = silver_refresh(spark, data_dir, wh, fail_on_error=fail_on_error)
    failed = gate.agg(F.sum("rules_failed")).collect()[0][0] or 0
    parts.append(spark.createDataFrame([("dq_gate", int(failed))], SUMMARY).withColumn("layer", F.lit("admin")))
    names = ["users", "entries", "activities", "calendar"]
    if wh.exists("silver", "expense_fact"):
        names.append("expense_fact")
    silver_rows = [(n, wh.read("silver", n).count()) for n in names]
    parts.append(spark.createDataFrame(silver_rows, SUMMARY).withColumn("layer", F.lit("silver")))
    flows = [behavior_analysis_refresh]
    if "expense_fact" in names:
        flows = [financial_trends_refresh, debt_analysis_refresh, behavior_analysis_refresh, expense_patterns_refresh]
    for flow in flows:
        parts.append(flow(spark, wh).withColumn("layer", F.lit("gold")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("layer", "table_name", "rows_written")


def settle_up(spark: SparkSession, wh: Warehouse, entries: DataFrame, symmetric: DataFrame) -> DataFrame:
    """Write the settle-up payments and, as a side output, each household's unpaid remainder.

    Households and positions are computed once and feed both tables. Returns the summary of the two writes.
    """
    groups = HH.household_groups(entries)
    positions = stored(HH.member_positions(symmetric, groups))
    return _write_steps(
        spark,
        wh,
        [
            ("settle_up_transfers", lambda: HH.settle_up_transfers(positions)),
            ("unsettled_remainders", lambda: HH.unsettled_remainders(positions)),
        ],
    )


def landing_root_for(wh: Warehouse) -> str:
    return landing_path(wh.root, "landing")
