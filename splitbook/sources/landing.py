"""JSON landings of the document collections.

A landing holds the current documents of one collection as gzipped JSON Lines, one
document per line, in a folder per collection under a landing root (any Hadoop
URI: a shared file system, HDFS or an object store). ``_id``, ``password`` and
``exported_at`` never reach a landing. A landing is replaced in full by writing
a new version (readers take the newest committed one); an empty collection is
reported as ``skipped`` and leaves the previous landing as it was.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from splitbook.sources import documents as D
from splitbook.sources import versions as V

NOT_LANDED = ("_id", "password", "exported_at")
LANDING_SCHEMA = {
    name: StructType([f for f in schema.fields if f.name not in NOT_LANDED]) for name, (_, schema) in D.COLLECTIONS.items()
}


def landing_path(root: str, collection: str) -> str:
    return os.path.join(root, collection)


def land_collection(current_docs: DataFrame, root: str, collection: str, exported: DataFrame | None = None) -> tuple[str, int]:
    """Write one collection's current documents as its landing; returns ``(status, count)``.

    ``exported`` may give the documents that the current ones were taken from. They tell
    whether there are any without a shuffle of the whole collection.
    """
    payload = current_docs.drop(*NOT_LANDED)
    if (payload if exported is None else exported).isEmpty():
        return "skipped", 0
    obs = Observation(f"landed_{collection}")
    V.write_version(payload.observe(obs, F.count(F.lit(1)).alias("n")), landing_path(root, collection), fmt="json", compression="gzip")
    return "success", int(obs.get["n"])


def landing_export(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Land every collection; one ``collection, status, count`` row per collection."""
    rows = []
    for collection, (table, schema) in D.COLLECTIONS.items():
        docs = D.read_table(spark, data_dir, table, schema)
        status, count = land_collection(D.current_stored_documents(docs), root, collection, exported=docs)
        rows.append((collection, status, count))
    return spark.createDataFrame(rows, "collection string, status string, count bigint")


def current_landing(spark: SparkSession, root: str, collection: str) -> str:
    """Path of a collection's current (newest committed) landing."""
    path = V.latest_version(spark, landing_path(root, collection))
    if path is None:
        raise FileNotFoundError(f"no landing of {collection} under {root}")
    return path


def read_landing(spark: SparkSession, root: str, collection: str) -> DataFrame:
    """A collection's current landed documents, read with the declared schema."""
    return spark.read.schema(LANDING_SCHEMA[collection]).json(current_landing(spark, root, collection))
