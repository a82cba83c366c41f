"""Connected components against small graphs whose groups are known."""

from __future__ import annotations

from splitbook.functions.graph import connected_components


def groups(spark, edges, kind="long"):
    found = connected_components(spark.createDataFrame(edges, f"src {kind}, dst {kind}"))
    return {r["node"]: r["component"] for r in found.collect()}


def test_long_chain_star_and_pair(spark):
    chain = [(i, i + 1) for i in range(200)]
    star = [(1000, 1000 + i) for i in range(1, 50)]
    got = groups(spark, [*chain, *star, (5001, 5000), (7, 7), (9000, 9000), (None, 3)])
    want = {i: 0 for i in range(201)} | {1000 + i: 1000 for i in range(50)} | {5000: 5000, 5001: 5000}
    assert got == want


def test_names_and_no_edges(spark):
    assert groups(spark, [("b", "c"), ("c", "a"), ("b", "c")], "string") == {"a": "a", "b": "a", "c": "a"}
    assert groups(spark, []) == {}


def test_large_component_is_split_over_tasks(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",  # a split needs several map tasks
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = connected_components(spark.range(1, 20000).selectExpr("0L AS src", "id AS dst"))
        assert len(found.collect()) == 20000
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert "skew=true" in plan
