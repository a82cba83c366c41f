"""Append-only table versions.

A table is a folder of versions, ``v=<time>-<tag>``, each written once by one
Spark job. A version counts once Spark has committed it (its ``_SUCCESS``
marker exists); readers take the newest committed version. Replacing a table
therefore never deletes anything: a failed or interrupted write leaves the
previous version current, and removing old versions is left to the owner of
the storage.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def is_committed(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p.suffix("/_SUCCESS"))


def children(spark: SparkSession, base: str, prefix: str) -> list[str]:
    """Names of the sub-folders of ``base`` starting with ``prefix`` (sorted)."""
    fs, p = _fs(spark, base)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.getPath().getName().startswith(prefix))


def committed_versions(spark: SparkSession, base: str) -> list[str]:
    """Paths of the committed versions of a table, oldest first."""
    return [os.path.join(base, n) for n in children(spark, base, "v=") if is_committed(spark, os.path.join(base, n))]


def latest_version(spark: SparkSession, base: str) -> str | None:
    versions = committed_versions(spark, base)
    return versions[-1] if versions else None


def write_version(df: DataFrame, base: str, fmt: str = "parquet", **options: str) -> str:
    """Write ``df`` as a new version of the table at ``base``, with the format's ``options``; returns its path."""
    path = os.path.join(base, f"v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    df.write.format(fmt).options(**options).mode("errorifexists").save(path)
    return path
