"""How entries changed over time, and how the wide fact accounts for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitbook.functions.parsing import parse_day, parse_price
from splitbook.operators.bronze import render_documents

NOT_COMPARED = ("_id", "exported_at", "previous_versions")
SHARED_COLUMNS = (
    "date",
    "items",
    "paid_by",
    "notes",
    "price",
    "owed_all",
    "owed_by",
    "previous_versions",
    "entry_updated_at",
    "entry_created_at",
)


def entry_history(expense_docs: DataFrame) -> DataFrame:
    """Every version of each entry, the period in which it was current and the fields that changed.

    An export that changes no compared field opens no version. Both windows
    share the one shuffle by ``_id``.
    """
    fields = sorted(c for c in expense_docs.columns if c not in NOT_COMPARED)
    by_time = Window.partitionBy("_id").orderBy("exported_at")
    before = F.col("before")
    differs = [F.when(~before[c].eqNullSafe(F.col(c)), F.lit(c)) for c in fields]
    rows = expense_docs.withColumn("before", F.lag(F.struct(*fields)).over(by_time)).withColumn(
        "changed_fields", F.when(before.isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    )
    versions = rows.filter(before.isNull() | (F.size("changed_fields") > 0))
    return versions.select(
        "_id",
        F.row_number().over(by_time).alias("version"),
        F.col("exported_at").alias("valid_from"),
        F.lead("exported_at").over(by_time).alias("valid_to"),
        "changed_fields",
        *[c for c in expense_docs.columns if c not in NOT_COMPARED],
    )


def fact_reconciliation(entries: DataFrame, fact: DataFrame) -> DataFrame:
    """Per month, the entries and money that the wide fact lacks or holds more than once.

    Equal rows of both tables are counted together, so repeated entries are
    matched one to one and the tables need no join.
    """
    sides = [df.select(*SHARED_COLUMNS, F.lit(e).alias("e"), F.lit(f).alias("f")) for df, e, f in ((entries, 1, 0), (fact, 0, 1))]
    groups = sides[0].unionByName(sides[1]).groupBy(*SHARED_COLUMNS).agg(F.sum("e").alias("e"), F.sum("f").alias("f"))
    counts = {
        ("entries", "entry_spend"): F.col("e"),
        ("missing_entries", "missing_spend"): F.greatest(F.col("e") - F.col("f"), F.lit(0)),
        ("surplus_rows", "surplus_spend"): F.greatest(F.col("f") - F.col("e"), F.lit(0)),
        ("fact_rows", "fact_spend"): F.col("f"),
    }
    sums = []
    for (rows, spend), n in counts.items():
        money = F.coalesce(F.col("price"), F.lit(0)) * n.cast("decimal(18,0)")
        sums += [F.sum(n).alias(rows), F.sum(money).cast("decimal(18,2)").alias(spend)]
    return groups.groupBy(F.date_format("date", "yyyy-MM").alias("year_month")).agg(*sums)


def month_restatements(expense_docs: DataFrame) -> DataFrame:
    """Each month's spending as it stood when the month closed, as it stands now, and why it changed.

    A version of an entry is current from its export until the next one, and only counts
    in the month of its date. Whether it was current at that month's close is therefore
    known from the version alone, and one pass over all versions gives both states.
    """
    rendered = render_documents(expense_docs, ("date", "price"), keep=("_id", "exported_at"))
    versions = rendered.select("_id", "exported_at", parse_day(F.col("date")).alias("date"), parse_price(F.col("price")).alias("price"))
    entry = Window.partitionBy("_id")
    versions = versions.withColumns({
        # A copy of a version ends when it starts, so only the last copy ever counts.
        "until": F.lead("exported_at").over(entry.orderBy("exported_at")),
        "first_landed": F.min("exported_at").over(entry),
        "close": F.trunc(F.add_months("date", 1), "month").cast("timestamp_ntz"),
    })
    at_close = (F.col("exported_at") <= F.col("close")) & (F.col("until").isNull() | (F.col("until") > F.col("close")))
    now = F.col("until").isNull()
    late = now & (F.col("first_landed") > F.col("close"))
    sums = []
    for name, counted in (("at_close", at_close), ("now", now), ("late", late)):
        entries, spend = ("late_entries", "late_spend") if name == "late" else (f"entries_{name}", f"spend_{name}")
        sums += [
            F.count_if(counted).alias(entries),
            F.coalesce(F.sum(F.when(counted, F.col("price"))), F.lit(0)).cast("decimal(18,2)").alias(spend),
        ]
    months = versions.filter(F.col("date").isNotNull() & (at_close | now)).groupBy(F.date_format("date", "yyyy-MM").alias("year_month")).agg(*sums)
    return months.withColumn("restatement", (F.col("spend_now") - F.col("spend_at_close")).cast("decimal(18,2)"))
