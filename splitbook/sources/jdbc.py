"""Relational-database connector for reporting tables.

Reads are split into ``num_partitions`` range queries on a numeric, date or
timestamp column, so a large table is read in parallel instead of through one
connection. Writes replace a table's rows by truncating it, which keeps the
target table's definition (types, constraints, grants) instead of dropping and
re-creating it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from splitbook.sources.warehouse import check_definition


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
    fetch_size: int = 10000,
) -> DataFrame:
    """Read a whole table, in parallel ranges of ``partition_column`` when given."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=props,
    )


def jdbc_overwrite(df: DataFrame, url: str, table: str, properties: dict | None = None, definition=None, batch_size: int = 10000) -> None:
    """Replace a table's rows: truncate and insert, keeping the table definition.

    When ``definition`` is given the rows are checked against it first, so a
    result that does not fit never truncates the table.
    """
    check_definition(df, definition, table)
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.option("truncate", "true").jdbc(url, table, mode="overwrite", properties=props)
