"""From raw documents to packed training sequences.

Each stage reads what the one before it wrote. The first four return the
documents they keep, with all their columns; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from splitbook.llm import decontamination, quality_rules, queries, simhash, toxicity
from splitbook.llm.frames import stored


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are too short, repetitive or unusual for their language and source."""
    return quality_rules.good_documents(docs)


def harmless(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents."""
    return toxicity.harmless_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.without_near_duplicates(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    return decontamination.clean_documents(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return queries.pack_pieces(docs)


STAGES = [
    ("quality rules", quality),
    ("toxicity", harmless),
    ("near duplicates", distinct),
    ("benchmark decontamination", uncontaminated),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents, each written before the next one reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
