"""Checks on incoming documents before they are trusted downstream.

* double submissions: the same entry saved twice under two ids;
* entries whose time, date or price text does not parse (a quarantine);
* usernames that collide once case and surrounding spaces are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitbook.functions.text import unicode_strip
from splitbook.operators.bronze import BRONZE_ENTRIES, render_documents
from splitbook.operators.cleanse import typed_entry_columns

ENTRY_PAYLOAD = (
    "entry_created_at",
    "entry_created_by",
    "date",
    "items",
    "notes",
    "owed_all",
    "owed_by",
    "paid_by",
    "previous_versions",
    "price",
    "updated_at",
)

# Rendered field -> typed column that must be set when the text is not empty.
PARSED_FIELDS = (
    ("entry_created_at", "entry_created_at"),
    ("date", "date"),
    ("price", "price"),
    ("updated_at", "entry_updated_at"),
)


def double_submissions(current_expenses: DataFrame) -> DataFrame:
    """Groups of current entry documents with identical payloads under different ids.

    Grouping compares lists and structs element by element and NULLs as
    equal. ``keep_id`` is the smallest id of the group.
    """
    payload = [c for c in ENTRY_PAYLOAD if c in current_expenses.columns]
    return (
        current_expenses.groupBy(*payload)
        .agg(F.min("_id").alias("keep_id"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
        .select("keep_id", "copies", "paid_by", "entry_created_at", "items")
    )


def parse_failures(current_expenses: DataFrame) -> DataFrame:
    """One row per current entry document and field whose non-empty text did not parse.

    A negative price also fails. Columns: ``_id, field, raw_value`` (the
    rendered bronze text).
    """
    rendered = render_documents(current_expenses, BRONZE_ENTRIES, keep=("_id",))
    typed = typed_entry_columns(rendered)
    checks = []
    for field, typed_name in PARSED_FIELDS:
        fails = (F.col(field) != "") & typed[typed_name].isNull()
        if field == "price":
            fails = fails | F.coalesce(typed["price"] < 0, F.lit(False))
        checks.append(F.when(fails, F.struct(F.lit(field).alias("field"), F.col(field).alias("raw_value"))))
    return (
        rendered.select("_id", F.explode(F.array(*checks)).alias("f"))
        .filter(F.col("f").isNotNull())
        .select("_id", F.col("f.field").alias("field"), F.col("f.raw_value").alias("raw_value"))
    )


def split_parse_quarantine(current_expenses: DataFrame):
    """``(clean_docs, failures)``: documents without any failing field, and the failures."""
    failures = parse_failures(current_expenses)
    clean = current_expenses.join(failures.select("_id").distinct(), "_id", "left_anti")
    return clean, failures


def username_conflicts(current_members: DataFrame) -> DataFrame:
    """Folded usernames (trimmed, lower case) used by several raw spellings or documents."""
    rows = current_members.filter(F.col("username").isNotNull()).select(
        F.lower(unicode_strip(F.col("username"))).alias("folded_name"), "username"
    )
    grouped = rows.groupBy("folded_name").agg(
        F.array_sort(F.collect_set("username")).alias("variants"), F.count(F.lit(1)).alias("documents")
    )
    return grouped.filter((F.size("variants") >= 2) | (F.col("documents") >= 2))


def resolved_entries(current_members: DataFrame, current_expenses: DataFrame) -> DataFrame:
    """Accounts behind the payer, typist and participants of each entry, and the names without one.

    Names match without regard to case and surrounding spaces; the smallest
    ``_id`` stands for accounts that share a name.
    """

    def folded(name):
        return F.nullif(F.lower(unicode_strip(name)), F.lit(""))

    accounts = current_members.select(folded(F.col("username")).alias("name"), F.col("_id").alias("account"))
    accounts = accounts.filter(F.col("name").isNotNull()).groupBy("name").agg(F.min("account").alias("account"))

    def named(role, name):
        return F.struct(F.lit(role).alias("role"), folded(name).alias("name"))

    people = F.concat(
        F.array(named("payer", F.col("paid_by")), named("typist", F.col("entry_created_by"))),
        F.coalesce(F.transform("owed_by", lambda n: named("participant", n)), F.array()),
    )
    rows = current_expenses.select("_id", F.explode(people).alias("p")).select("_id", "p.role", "p.name")
    of = {role: F.when(F.col("role") == role, F.col("account")) for role in ("payer", "typist", "participant")}
    return (
        rows.join(accounts, "name", "left")
        .groupBy("_id")
        .agg(
            F.max(of["payer"]).alias("payer_id"),
            F.max(of["typist"]).alias("typist_id"),
            F.array_sort(F.collect_set(of["participant"])).alias("participant_ids"),
            F.array_sort(F.collect_set(F.when(F.col("account").isNull(), F.col("name")))).alias("unresolved"),
        )
    )
