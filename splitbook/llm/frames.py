"""Helpers shared by the corpus operators: stored intermediate tables and Arrow batches."""

from __future__ import annotations

import sys
import types
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROW, FILE, PLACE = "__row", "__row_file", "__row_place"


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new path for this run in the folder that all executors share (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later steps read the table instead of repeating the work that made it, and
    an executor that is lost takes none of it away.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_numbers(table: DataFrame) -> DataFrame:
    """``table``, as it lies in its files, with a number for each row in the column ``__row``.

    A row's number is its file's place among all files, by name, and its place in that file. It stays the
    same when the table is read again, also in other splits, as after the loss of an executor.
    """
    path = F.col("_metadata.file_path").alias(FILE)
    files = sorted(r[FILE] for r in table.select(path).distinct().collect())  # no column of the files is read
    listed = table.sparkSession.createDataFrame(
        pa.table({FILE: pa.array(files, pa.string()), ROW: pa.array(range(len(files)), pa.int64())})
    )
    placed = table.select("*", path, F.col("_metadata.row_index").alias(PLACE))
    first = F.coalesce(F.shiftleft(ROW, 40), F.raise_error(F.concat(F.lit("unlisted file: "), FILE)).cast("long"))
    return placed.join(listed, FILE, "left").withColumn(ROW, first + F.col(PLACE)).drop(FILE, PLACE)


def without_rows(docs: DataFrame, rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows that ``rejected`` returns.

    It gets the rows with a number of their own as ``doc_id``, so that rows with a null or
    repeated id are judged one by one, and returns the numbers of those to leave out.
    A table that isn't simply read from files is stored first.
    """
    as_read = docs._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation"
    numbered = with_row_numbers(docs if as_read else stored(docs, "numbered-rows"))
    out = rejected(numbered.drop("doc_id").withColumnRenamed(ROW, "doc_id")).select(F.col("doc_id").alias(ROW)).distinct()
    return numbered.join(out, ROW, "left_anti").select(*(f"`{c}`" for c in docs.columns))


def map_batches(df: DataFrame, work: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Apply ``work`` to each Arrow batch; it returns the output columns by name."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(work(batch))

    return df.mapInArrow(run, schema)


def process_state() -> dict:
    """A dict that lives as long as the Python worker process.

    Spark reuses workers, so what one task keeps here (a loaded tokenizer, a
    cache) is warm for the next. Everything in it must be safe to lose.
    """
    return sys.modules.setdefault("splitbook_worker_state", types.SimpleNamespace(kept={})).kept
