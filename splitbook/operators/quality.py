"""Data-quality checks on the typed (silver) tables.

Rules live in a table, one row per check. A rule runs when it is active and
targets schema ``SILVER`` and one of the typed tables by its upper-case name;
column names match case-insensitively, and a comma list is a composite key.

* range (whenever ``range_check`` is set): values outside inclusive bounds, a
  NULL value or bound passes -> ``RANGE_VIOLATION (n records)``;
* ``NULL``: NULL rows -> ``NULL_VIOLATION (n records)``;
* ``UNIQUE``: rows minus distinct non-NULL values -> ``UNIQUENESS_VIOLATION (n duplicates)``;
* ``DUPLICATE``: key groups (NULLs equal) with more than one row -> ``DUPLICATE_ROWS (n groups)``;
* any other type -> ``UNSUPPORTED_CHECK_TYPE``; n = 0 gives ``SUCCESS``.

All NULL, UNIQUE and range rules of one table are answered by a single
aggregate over it; each DUPLICATE rule is one grouped count. Only the rule rows
(a small table) and the per-rule counts reach the driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from splitbook.functions.repeats import split_repeats
from splitbook.functions.text import participants

SILVER_SCHEMA = "SILVER"
TABLE_NAMES = {"SILVER_USERS": "users", "SILVER_ENTRIES": "entries", "SILVER_ACTIVITIES": "activities"}

RESULT_SCHEMA = StructType(
    [
        StructField("id", IntegerType(), False),
        StructField("result", StringType(), False),
        StructField("execution_date", TimestampType(), False),
        StructField("comments", StringType(), False),
    ]
)

SUCCESS = "SUCCESS"


@dataclass(frozen=True)
class Rule:
    id: int
    type: str
    table: str
    column: str
    range_check: bool
    lower: object
    upper: object


def active_rules(rules: DataFrame) -> list[Rule]:
    """The rules that run, collected (the rule table is small and fixed-size)."""
    rows = (
        rules.filter(
            (F.col("active") == F.lit(True))
            & (F.col("target_schema") == SILVER_SCHEMA)
            & F.col("target_table").isin(*TABLE_NAMES)
        )
        .orderBy("id")
        .collect()
    )
    return [
        Rule(r["id"], r["type"], r["target_table"], r["target_column"], bool(r["range_check"]), r["lower_range"], r["upper_range"])
        for r in rows
    ]


def _resolve(df: DataFrame, column_list: str) -> list[str] | None:
    names = {c.lower(): c for c in df.columns}
    out = []
    for part in column_list.split(","):
        key = part.strip().lower()
        if key not in names:
            return None
        out.append(names[key])
    return out


def _kind(rule: Rule) -> str:
    if rule.range_check:
        return "RANGE"
    return rule.type if rule.type in ("NULL", "UNIQUE", "DUPLICATE") else "UNSUPPORTED"


def _message(kind: str, n: int | None) -> str:
    if kind == "UNSUPPORTED":
        return "UNSUPPORTED_CHECK_TYPE"
    if n is None:
        return "UNKNOWN_COLUMN"
    if n == 0:
        return SUCCESS
    return {
        "RANGE": f"RANGE_VIOLATION ({n} records)",
        "NULL": f"NULL_VIOLATION ({n} records)",
        "UNIQUE": f"UNIQUENESS_VIOLATION ({n} duplicates)",
        "DUPLICATE": f"DUPLICATE_ROWS ({n} groups)",
    }[kind]


def null_violations(column: Column) -> Column:
    """Aggregate: rows where the column is NULL."""
    return F.count_if(column.isNull())


def range_violations(column: Column, lower=None, upper=None) -> Column:
    """Aggregate: rows outside the inclusive bounds; a NULL value or bound passes."""
    bad = F.lit(False)
    if lower is not None:
        bad = bad | (column < F.lit(lower))
    if upper is not None:
        bad = bad | (column > F.lit(upper))
    return F.count_if(F.coalesce(bad, F.lit(False)))


def unique_violations(column: Column) -> Column:
    """Aggregate: rows minus distinct non-NULL values (every NULL counts)."""
    return F.count(F.lit(1)) - F.count_distinct(column)


def duplicate_groups(df: DataFrame, columns: list[str], stored: bool = False) -> DataFrame:
    """One-row DataFrame ``n``: key groups (NULLs equal) with more than one row.

    Of a ``stored`` table, only rows whose key may repeat are grouped.
    """
    if stored:
        df = split_repeats(df, *columns)[1]
    groups = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > 1)
    return groups.agg(F.count(F.lit(1)).alias("n"))


def _composite(cols: list[str]) -> Column:
    """Several columns as one key, NULL when any of them is."""
    if len(cols) == 1:
        return F.col(cols[0])
    return F.when(reduce(Column.__and__, [F.col(c).isNotNull() for c in cols]), F.struct(*cols))


def rule_counts(table: DataFrame, rules: list[Rule], stored: bool = False) -> dict[int, int | None]:
    """Violation counts of ``rules`` on one table, answered by one query.

    NULL, UNIQUE and range rules share a single aggregate over the table; each
    DUPLICATE rule is a grouped count. The parts are unioned and collected
    together, so the table's plan runs once and identical shuffles are reused. A ``stored``
    table is read again instead where that saves shuffling it.
    """
    exprs = []
    counts: dict[int, int | None] = {}
    parts = []
    for rule in rules:
        kind = _kind(rule)
        if kind == "UNSUPPORTED":
            continue
        cols = _resolve(table, rule.column)
        if cols is None:
            counts[rule.id] = None
            continue
        if kind == "DUPLICATE":
            parts.append(duplicate_groups(table, cols, stored).select(F.lit(rule.id).alias("id"), "n"))
            continue
        c = F.col(cols[0])
        if kind == "RANGE":
            exprs.append((rule.id, range_violations(c, rule.lower, rule.upper)))
        elif kind == "NULL":
            exprs.append((rule.id, null_violations(c)))
        else:
            exprs.append((rule.id, unique_violations(_composite(cols))))
    if exprs:
        agg = table.agg(*[e.alias(f"r{i}") for i, e in exprs])
        stacked = F.explode(F.array(*[F.struct(F.lit(i).alias("id"), F.col(f"r{i}").alias("n")) for i, _ in exprs]))
        parts.insert(0, agg.select(stacked.alias("s")).select("s.id", "s.n"))
    if parts:
        union = reduce(DataFrame.unionByName, [p.select(F.col("id").cast("int"), F.col("n").cast("bigint")) for p in parts])
        for row in union.collect():
            counts[int(row["id"])] = int(row["n"])
    return counts


def run_table_rules(
    spark: SparkSession, table: DataFrame, table_name: str, rules: list[Rule], now=None, stored: bool = False
) -> DataFrame:
    """Result rows (``id, result, execution_date, comments``) for one typed table's rules."""
    mine = [r for r in rules if r.table == table_name]
    counts = rule_counts(table, mine, stored)
    at = now or dt.datetime.now(dt.timezone.utc)
    schema_l = SILVER_SCHEMA.lower()
    rows = [
        (r.id, _message(_kind(r), counts.get(r.id)), at, f"{r.type} check on {schema_l}.{table_name.lower()}.{r.column}")
        for r in mine
    ]
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def dq_suite(spark: SparkSession, rules_df: DataFrame, tables: dict[str, DataFrame], stored: bool = False) -> DataFrame:
    """Results of every active rule on the typed tables (keyed by their upper-case names).

    ``stored`` says that the tables are written ones, which are cheap to read again.
    """
    rules = active_rules(rules_df)
    parts = [run_table_rules(spark, tables[name], name, rules, stored=stored) for name in TABLE_NAMES if name in tables]
    if not parts:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return reduce(DataFrame.unionByName, parts)


def gate_summary(results: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Per typed table: rules run, rules failed and whether the table passed."""
    short = F.create_map(*[F.lit(x) for pair in TABLE_NAMES.items() for x in pair])
    targets = rules_df.select("id", short[F.col("target_table")].alias("target_table"))
    joined = results.join(targets, "id")
    agg = joined.groupBy("target_table").agg(
        F.count(F.lit(1)).alias("rules_run"), F.count_if(F.col("result") != SUCCESS).alias("rules_failed")
    )
    spark = results.sparkSession
    names = spark.createDataFrame([(name,) for name in TABLE_NAMES.values()], "target_table string")
    out = names.join(agg, "target_table", "left").select(
        F.col("target_table"),
        F.coalesce(F.col("rules_run"), F.lit(0)).cast("bigint").alias("rules_run"),
        F.coalesce(F.col("rules_failed"), F.lit(0)).cast("bigint").alias("rules_failed"),
    )
    return out.withColumn("passed", F.col("rules_failed") == 0)


# --- profiling and consistency checks -------------------------------------------


def column_profile(tables: dict[str, DataFrame], audit=("created_at", "created_by")) -> DataFrame:
    """Row, NULL and distinct counts for every payload column of each table (one aggregate per table)."""
    parts = []
    for name, df in tables.items():
        cols = [c for c in df.columns if c not in audit]
        exprs = [F.count(F.lit(1)).alias("__rows")]
        for i, c in enumerate(cols):
            exprs += [F.count_if(F.col(c).isNull()).alias(f"n{i}"), F.count_distinct(F.col(c)).alias(f"d{i}")]
        agg = df.agg(*exprs)
        stacked = agg.select(
            F.col("__rows").alias("row_count"),
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n"), F.col(f"d{i}").alias("d"))
                        for i, c in enumerate(cols)
                    ]
                )
            ).alias("s"),
        )
        parts.append(
            stacked.select(
                F.lit(name).alias("table_name"),
                F.col("s.column_name").alias("column_name"),
                "row_count",
                F.col("s.n").cast("bigint").alias("null_count"),
                F.col("s.d").cast("bigint").alias("distinct_count"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def unknown_references(users: DataFrame, entries: DataFrame, activities: DataFrame) -> DataFrame:
    """Payers, participants and activity actors that are not known users.

    Names are counted per (source, name) map-side first; only the distinct
    names then meet the user list in an anti-join.
    """
    known = users.filter(F.col("username").isNotNull()).select(F.col("username").alias("name")).distinct()
    payers = entries.select(F.lit("payer").alias("source"), F.col("paid_by").alias("name"))
    parts = entries.select(F.lit("participant").alias("source"), F.explode(participants(F.col("owed_by"))).alias("name")).filter(
        F.col("name") != ""
    )
    actors = activities.select(F.lit("actor").alias("source"), F.col("username").alias("name"))
    names = payers.unionByName(parts).unionByName(actors).filter(F.col("name").isNotNull())
    counted = names.groupBy("source", "name").agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.join(known, "name", "left_anti").select("source", F.col("name").alias("username"), "occurrences")


def signups(users: DataFrame) -> DataFrame:
    """Earliest non-NULL signup time per exact username."""
    return (
        users.filter(F.col("username").isNotNull() & F.col("user_created_at").isNotNull())
        .groupBy("username")
        .agg(F.min("user_created_at").alias("signup"))
    )


def time_order_checks(users: DataFrame, entries: DataFrame, activities: DataFrame) -> DataFrame:
    """Counts of edits before creation and of entries or activities before the user's signup."""
    su = signups(users)
    upd = entries.select(
        F.lit("update_before_creation").alias("check_name"),
        (F.col("entry_updated_at").isNotNull() & F.col("entry_created_at").isNotNull()).alias("checked"),
        (F.col("entry_updated_at") < F.col("entry_created_at")).alias("bad"),
    )
    ent = entries.filter(F.col("entry_created_at").isNotNull()).join(
        su, entries["paid_by"] == su["username"]
    ).select(
        F.lit("entry_before_signup").alias("check_name"),
        F.lit(True).alias("checked"),
        (F.col("entry_created_at") < F.col("signup")).alias("bad"),
    )
    per_minute = (
        activities.filter(F.col("activity_created_at").isNotNull() & F.col("username").isNotNull())
        .groupBy("username", "activity_created_at")
        .agg(F.count(F.lit(1)).alias("w"))
    )
    act = per_minute.join(su, "username").select(
        F.lit("activity_before_signup").alias("check_name"),
        F.lit(True).alias("checked"),
        (F.col("activity_created_at") < F.col("signup")).alias("bad"),
        "w",
    )
    one = F.lit(1).cast("bigint")
    allrows = upd.withColumn("w", one).unionByName(ent.withColumn("w", one)).unionByName(act)
    agg = allrows.groupBy("check_name").agg(
        F.sum(F.when(F.col("checked"), F.col("w")).otherwise(0)).alias("checked"),
        F.sum(F.when(F.coalesce(F.col("bad"), F.lit(False)), F.col("w")).otherwise(0)).alias("violations"),
    )
    spark = entries.sparkSession
    names = spark.createDataFrame(
        [("update_before_creation",), ("entry_before_signup",), ("activity_before_signup",)], "check_name string"
    )
    return names.join(agg, "check_name", "left").select(
        "check_name",
        F.coalesce(F.col("checked"), F.lit(0)).cast("bigint").alias("checked"),
        F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"),
    )
