"""Layered Parquet tables (bronze, silver, gold, admin) under one warehouse root.

Tables are replaced in full by writing a new version (see ``versions``);
readers see the newest committed one, so nothing is deleted and a failed write
leaves the previous rows current. Before a replace, the new rows are checked
against the table's declared definition, so a result that does not fit never
becomes current. The quality-result log is appended to: each run adds a
version and the log is all of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from splitbook.sources import versions as V


class DefinitionMismatch(ValueError):
    """A result does not fit its table's declared definition."""


def check_definition(df: DataFrame, definition: StructType | None, name: str) -> None:
    if definition is None:
        return
    want = [(f.name, f.dataType.simpleString()) for f in definition.fields]
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    if want != got:
        raise DefinitionMismatch(f"{name}: columns {got} do not fit the definition {want}")


def conformed(df: DataFrame, definition: StructType) -> DataFrame:
    """``df`` with the columns and types of a definition: absent columns are NULL, others are dropped.

    Decimals are rounded to the declared scale, half away from zero. A value that
    doesn't fit its new type fails the job instead of becoming NULL (in ANSI mode, the default).
    """
    have = set(df.columns)
    return df.select(*[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name) for f in definition.fields])


class Warehouse:
    """Versioned Parquet tables at ``root/<layer>/<table>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, layer: str, table: str) -> str:
        return os.path.join(self.root, layer, table)

    def replace(self, df: DataFrame, layer: str, table: str, definition: StructType | None = None) -> int:
        """Make ``df`` the table's current rows after checking its definition; returns the rows written."""
        check_definition(df, definition, f"{layer}.{table}")
        written = V.write_version(df, self.path(layer, table), compression="zstd")
        return self.spark.read.parquet(written).count()

    def redefine(self, layer: str, table: str, definition: StructType) -> int:
        """Rewrite a table's current rows to a changed definition; returns the rows written."""
        return self.replace(conformed(self.read(layer, table), definition), layer, table, definition)

    def append(self, df: DataFrame, layer: str, table: str, definition: StructType | None = None) -> None:
        """Add rows to an append-only table (such as the quality-result log)."""
        check_definition(df, definition, f"{layer}.{table}")
        V.write_version(df, self.path(layer, table))

    def read(self, layer: str, table: str) -> DataFrame:
        """The table's current rows (its newest committed version)."""
        current = V.latest_version(self.spark, self.path(layer, table))
        if current is None:
            raise FileNotFoundError(f"{layer}.{table} has no committed version under {self.root}")
        return self.spark.read.parquet(current)

    def read_log(self, layer: str, table: str) -> DataFrame:
        """Every row ever appended to an append-only table."""
        versions = V.committed_versions(self.spark, self.path(layer, table))
        if not versions:
            raise FileNotFoundError(f"{layer}.{table} has no committed version under {self.root}")
        return self.spark.read.parquet(*versions)

    def exists(self, layer: str, table: str) -> bool:
        return V.latest_version(self.spark, self.path(layer, table)) is not None


def default_root(spark: SparkSession, data_dir: str) -> str:
    """Warehouse root for jobs run without one: ``spark.splitbook.warehouse``, else a
    folder under the session's checkpoint directory (a shared folder on a cluster)."""
    configured = spark.conf.get("spark.splitbook.warehouse", None)
    if configured:
        return configured
    ckpt = spark.sparkContext.getCheckpointDir()
    if not ckpt:
        raise RuntimeError("set spark.splitbook.warehouse or spark.checkpoint.dir to choose where tables are written")
    import hashlib

    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return os.path.join(ckpt, "splitbook-warehouse", tag)
