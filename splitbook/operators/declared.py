"""Data held to a table's declaration: its columns, types and longest texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from splitbook.sources.warehouse import conformed

#: Longest text of a declared column, in characters.
TEXT_LIMITS = {
    "username": 25,
    "paid_by": 25,
    "owed_by": 100,
    "items": 250,
    "activity": 250,
    "notes": 250,
    "previous_versions": 2500,
    "result": 255,
    "comments": 255,
}
REPORT = "table_name string, column_name string, in_data boolean, loaded_values bigint, too_long bigint"


def with_faults(data: DataFrame, declared: StructType, limits: dict[str, int] = TEXT_LIMITS) -> DataFrame:
    """``data`` in its declared shape, with the names of the columns whose text is too long in ``faults``."""
    long = [F.when(F.length(name) > limit, F.lit(name)) for name, limit in limits.items() if name in declared.names]
    faults = F.array_compact(F.array(*long)) if long else F.array().cast("array<string>")
    return conformed(data, declared).withColumn("faults", faults)


def load_report(table: str, data_columns: list[str], loaded: DataFrame, held_back: DataFrame) -> DataFrame:
    """One row per declared column: whether the data has it, the values loaded and the values that were too long."""
    declared = [f.name for f in loaded.schema.fields]
    counts = loaded.agg(*[F.count(name).alias(name) for name in declared])
    per_column = counts.unpivot([], declared, "column_name", "loaded_values")
    faults = held_back.select(F.explode("faults").alias("column_name")).groupBy("column_name").agg(F.count(F.lit(1)).alias("too_long"))
    return per_column.join(faults, "column_name", "left").select(
        F.lit(table).alias("table_name"),
        "column_name",
        F.col("column_name").isin(data_columns).alias("in_data"),
        "loaded_values",
        F.coalesce("too_long", F.lit(0)).cast("bigint").alias("too_long"),
    )
