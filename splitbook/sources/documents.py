"""Raw document collections and the quality-rule table.

The tracker's document store is exported hourly and incrementally: a document
is landed again only when it changed, with a later ``exported_at``. The
*current* state of a collection is, per ``_id``, the version with the greatest
``exported_at``. Copies of one version (a row landed twice) are identical, so
any one of them stands for the version.

Every collection is read with a declared schema, so a scan never infers types
and Catalyst can prune it to the columns a query needs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from splitbook.functions.repeats import split_repeats

PREVIOUS_VERSION = StructType(
    [
        StructField("items", StringType()),
        StructField("price", StringType()),
        StructField("paid_by", StringType()),
        StructField("edited_at", StringType()),
    ]
)

MEMBER_DOCS = StructType(
    [
        StructField("_id", StringType(), False),
        StructField("exported_at", TimestampNTZType(), False),
        StructField("username", StringType()),
        StructField("admin", BooleanType()),
        StructField("user_created_at", StringType()),
        StructField("password", StringType()),
    ]
)

EXPENSE_DOCS = StructType(
    [
        StructField("_id", StringType(), False),
        StructField("exported_at", TimestampNTZType(), False),
        StructField("entry_created_at", StringType()),
        StructField("entry_created_by", StringType()),
        StructField("date", StringType()),
        StructField("items", StringType()),
        StructField("notes", StringType()),
        StructField("owed_all", BooleanType()),
        StructField("owed_by", ArrayType(StringType())),
        StructField("paid_by", StringType()),
        StructField("previous_versions", ArrayType(PREVIOUS_VERSION)),
        StructField("price", StringType()),
        StructField("updated_at", StringType()),
    ]
)

ACTIVITY_DOCS = StructType(
    [
        StructField("_id", StringType(), False),
        StructField("exported_at", TimestampNTZType(), False),
        StructField("username", StringType()),
        StructField("activity", StringType()),
        StructField("activity_created_at", StringType()),
        StructField("date", StringType()),
    ]
)

DQ_RULES = StructType(
    [
        StructField("id", IntegerType(), False),
        StructField("type", StringType(), False),
        StructField("active", BooleanType()),
        StructField("description", StringType(), False),
        StructField("target_schema", StringType(), False),
        StructField("target_table", StringType(), False),
        StructField("target_column", StringType(), False),
        StructField("range_check", BooleanType(), False),
        StructField("lower_range", DecimalType(10, 2)),
        StructField("upper_range", DecimalType(10, 2)),
    ]
)

# Collection name -> (table name, schema)
COLLECTIONS = {
    "users": ("member_docs", MEMBER_DOCS),
    "entries": ("expense_docs", EXPENSE_DOCS),
    "activities": ("activity_docs", ACTIVITY_DOCS),
}

# Fields that never leave the document store.
SENSITIVE_FIELDS = ("_id", "password")


def table_path(data_dir: str, table: str) -> str:
    return os.path.join(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str, schema: StructType) -> DataFrame:
    """Read one Parquet table with a declared schema."""
    return spark.read.schema(schema).parquet(table_path(data_dir, table))


def read_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "member_docs", MEMBER_DOCS)


def read_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "expense_docs", EXPENSE_DOCS)


def read_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_docs", ACTIVITY_DOCS)


def read_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dq_rules", DQ_RULES)


#: Rows of a long table that one task should hold.
ROWS_PER_TASK = 500_000


def tasks_for(table: DataFrame) -> int:
    """Tasks among which to spread a stored table, so that their memory does not grow with it.

    Parquet files state their number of rows, so none is read.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, table.count() // ROWS_PER_TASK + 1)


def current_documents(docs: DataFrame, as_of=None) -> DataFrame:
    """Per ``_id`` the version with the greatest ``exported_at`` (not after ``as_of``).

    The table is shuffled and sorted once, newest version first, and each id keeps
    its first row. Documents have about one version each, so a rank, for which Spark
    also sorts before the shuffle, would cost more than it saves.
    """
    docs = docs.filter(F.col("exported_at").isNotNull())
    if as_of is not None:
        docs = docs.filter(F.col("exported_at") <= F.lit(as_of))
    newer = F.lag(F.lit(True)).over(Window.partitionBy("_id").orderBy(F.col("exported_at").desc()))
    return docs.withColumn("__newer", newer).filter(F.col("__newer").isNull()).drop("__newer")


def current_stored_documents(docs: DataFrame) -> DataFrame:
    """``current_documents`` of a stored table, where only documents that share their ``_id`` are shuffled whole.

    A table in fewer files than there are cores is shuffled in full, which also spreads
    the steps after it over all cores.
    """
    if len(docs.inputFiles()) < docs.sparkSession.sparkContext.defaultParallelism:
        return current_documents(docs)
    single, several = split_repeats(docs.filter(F.col("exported_at").isNotNull()), "_id")
    return single.unionByName(current_documents(several))
