"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from splitbook.llm import (
    decontamination,
    id_store,
    infilling,
    language,
    licences,
    packing,
    page_text,
    quality_rules,
    sharding,
    simhash,
    toxicity,
    url_filter,
)
from splitbook.llm.frames import shared_folder

END_ID = 2
URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int) -> Column:
    """Splits documents into folds by their id; one of them is held out from learning."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts


def token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to a binary store, then read each back by its key."""
    docs = _table(spark, data_dir, "documents")
    folder = shared_folder(spark, "token-store")
    id_store.write_store(docs, folder, _tokenizer("byte_bpe_50k.json"), END_ID)
    found = id_store.read_store(spark, folder, docs.select("doc_id"))
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in the documents."""
    return licences.licences(_table(spark, data_dir, "documents"))


def pack_pieces(docs: DataFrame) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.packed(docs, _tokenizer("word_bpe_49k.json"), END_ID)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return pack_pieces(_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of equally many documents that are alike in language, source and size."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, data_dir, "documents").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "lang",
        "source",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return sharding.sharded(docs, ["lang", "source", "size"], 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return url_filter.judged_urls(_table(spark, data_dir, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark passages, verbatim or reworded."""
    return decontamination.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from learning."""
    docs = _table(spark, data_dir, "documents")
    chain = toxicity.train(docs, _table(spark, data_dir, "labels").filter(_fold(5) != 0))
    return toxicity.scored(docs, chain).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from learning."""
    docs = _table(spark, data_dir, "documents")
    models = language.train(docs.filter(_fold(4) != 2))
    return language.identified(docs, models).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "bits_per_char", "doubtful"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document, and whether the quality rules keep it."""
    return quality_rules.judged(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))


def infilled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for filling the middle, with checksums of the output and of the text restored from it."""
    return infilling.digests(infilling.fill_in_middle(_table(spark, data_dir, "documents")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page."""
    return page_text.main_text(_table(spark, data_dir, "pages"))
