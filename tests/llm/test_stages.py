"""Filter stages on odd tables, and rules, shards and languages against direct counts; all texts are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from splitbook.llm import decontamination, language, quality_rules, sharding, simhash, toxicity, url_filter
from splitbook.llm.frames import with_row_numbers

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `a.b` string, __path string"


def prose(n, seed, stems=("ka", "lo", "mi", "ren", "tus", "vo", "sha", "pel")):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(stems, k=draw.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def stages(spark):
    """The four filters, each with a text that it rejects."""
    labelled = spark.createDataFrame([(i, prose(80, i) + (" grumbel " * 3 if i % 2 else "")) for i in range(80)], "doc_id long, text string")
    labels = labelled.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    chain = toxicity.train(labelled, labels)
    leak = prose(40, 999)
    benchmark = spark.createDataFrame([(1, leak)], "item_id long, text string")
    toxic = lambda docs: toxicity.without_rows(docs, lambda rows: toxicity.scored(rows, chain).filter("score >= 0.5"))
    return {
        "quality": (quality_rules.good_documents, "too short"),
        "toxicity": (toxic, prose(80, 500) + " grumbel grumbel"),
        "near duplicates": (simhash.without_near_duplicates, None),
        "decontamination": (lambda docs: decontamination.clean_documents(docs, benchmark), f"{prose(60, 1)} {leak}"),
    }


@pytest.mark.parametrize("name", ["quality", "toxicity", "near duplicates", "decontamination"])
def test_filters_judge_every_row(spark, stages, name):
    keep, bad = stages[name]
    good = [prose(90, 100 + i) for i in range(6)]
    rows = [(i if i % 2 else None, t, "xx", None, 1, "dot", "p") for i, t in enumerate(good)]
    if name == "near duplicates":
        rows += [(7, good[0], "xx", "s", 1, "dot", "p")] * 3 + [(None, good[1], "xx", "s", 1, "dot", "p")]
    else:
        rows += [(i, bad, "xx", "s", 1, "dot", "p") for i in (1, 1, None, None, 50)]
    kept = keep(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == spark.createDataFrame([], SCHEMA).columns
    assert sorted(r["text"] for r in kept.collect()) == sorted(good)
    assert keep(spark.createDataFrame([], SCHEMA)).count() == 0


def test_row_numbers_do_not_depend_on_splits(spark, tmp_path):
    spark.range(0, 4000, 1, 7).withColumnRenamed("id", "doc_id").write.parquet(str(tmp_path / "docs"))
    docs, size = spark.read.parquet(str(tmp_path / "docs")), "spark.sql.files.maxPartitionBytes"
    usual, numbers = spark.conf.get(size), []
    try:
        for split in ("1k", "2k", "64m"):
            spark.conf.set(size, split)
            numbers.append({r["doc_id"]: r["__row"] for r in with_row_numbers(docs).collect()})
    finally:
        spark.conf.set(size, usual)
    assert len(set(numbers[0].values())) == 4000 and numbers[0] == numbers[1] == numbers[2]


def test_stages_name_functions_of_three_arguments(spark):
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "quality rules", "toxicity", "near duplicates", "benchmark decontamination", "packing",
    ]
    docs = spark.createDataFrame([(1, prose(90, 3), "xx", "s", 1, "d", "p"), (2, "short", "xx", "s", 1, "d", "p")], SCHEMA)
    assert [r["doc_id"] for r in dict(corpus_pipeline.STAGES)["quality rules"](spark, docs, "").collect()] == [1]


def test_quality_limits_follow_each_source(spark):
    draw = random.Random(1)

    def text(i, marks):
        return " ".join(w + ("$" if draw.random() < marks else "") for w in prose(100, i).split())

    rows = [(i, text(i, draw.uniform(0, 0.02)), "xx", "news") for i in range(300)]
    rows += [(1000 + i, text(i, draw.uniform(0.2, 0.6)), "xx", "prices") for i in range(300)]
    same = text(5000, 0.7)
    rows += [(9000, same, "xx", "news"), (9001, same, "xx", "prices")]
    found = {r["doc_id"]: r["kept"] for r in quality_rules.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert not found[9000] and found[9001]
    assert sum(found.values()) >= 0.98 * len(rows)


def test_url_rules_agree_with_plain_prefixes_and_with_the_join(spark, monkeypatch):
    draw = random.Random(2)
    labels, segments = ["a", "b", "com", "org"], ["x", "xy", "y", ""]
    rules = {
        ".".join(draw.choices(labels, k=draw.randint(1, 3))) + draw.choice(["", "/", "/"]) + "/".join(draw.choices(segments, k=draw.randint(0, 3)))
        for _ in range(60)
    }
    rules = [(draw.choice(["allow", "block"]), r) for r in sorted(rules)]
    urls = [
        f"http://{'.'.join(draw.choices([*labels, 'COM'], k=draw.randint(1, 4)))}{draw.choice(['', '/'])}{'/'.join(draw.choices(segments, k=draw.randint(0, 4)))}{draw.choice(['', '?q=/x', '#y'])}"
        for _ in range(1500)
    ] + [None, "", "no host", "://", "http:///x"]

    def plain(url):
        host, path = url_filter.split_url(url)
        best = None
        for verdict, rule in rules:
            rule_host, slash, rule_path = rule.partition("/")
            if (host == rule_host or host.endswith("." + rule_host)) and path.startswith(slash + rule_path):
                best = max(best or (0, 0, "", ""), (len(rule), len(rule_host), rule, verdict))
        return (host, path, *(best[2:] if best else (None, "allow")))

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    want = {i: plain(u) for i, u in enumerate(urls)}
    assert {r[0]: tuple(r)[1:] for r in url_filter.judged_urls(pages, rules).collect()} == want
    monkeypatch.setattr(url_filter, "MAX_RULES", 3)
    assert {r[0]: tuple(r)[1:] for r in url_filter.judged_urls(pages, rules).collect()} == want


def test_text_columns_are_ranked_by_their_whole_values(spark):
    names = [f"https://example.org/source-{i:03}" for i in range(64)]
    docs = spark.createDataFrame([(i, names[i % 64]) for i in range(6400)] + [(9999, None)], "doc_id long, source string")
    ranges = {r["value"]: r["range"] for r in sharding.text_ranges(docs, "source", 16).collect()}
    assert ranges == {name: i // 4 for i, name in enumerate(names)}
    shards = sharding.sharded(docs, ["source"], 8).groupBy("source").agg(F.count_distinct("shard").alias("n")).collect()
    assert max(r["n"] for r in shards) <= 2


def test_texts_without_any_known_language(spark):
    docs = spark.createDataFrame([(1, "text", None), (2, None, "xx"), (3, "123", "xx")], "doc_id long, text string, lang string")
    for table in (docs, docs.limit(0)):
        found = language.identified(table, language.train(table)).collect()
        assert len(found) == table.count() and {r["lang_pred"] for r in found} <= {"und"}
