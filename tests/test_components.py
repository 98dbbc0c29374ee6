"""Connected components against a union-find over the same edges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from raw_tables import data_dir

from starmart import jobs
from starmart.operators import components
from starmart.operators.components import connected_components, with_component_sizes


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_small_graph_with_long_chain_and_self_loop(spark):
    pairs = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)] + [
        ("x", "y"), ("y", "z"), ("q", "q"), ("b", None)]
    edges = spark.createDataFrame(pairs, "src string, dst string")
    got = {r.node: (r.component, r.size)
           for r in with_component_sizes(connected_components(edges)).collect()}
    want = _union_find([p for p in pairs if p[1] is not None and p[0] != p[1]])
    assert got == want


def test_seller_buyer_components_match_union_find(spark):
    sf = data_dir("sf0.01")
    got = {r.node: (r.component, r.size) for r in jobs.seller_buyer_components(spark, sf).collect()}
    fact = jobs.fact_sales(spark, sf).select("customer_id", "seller_id")
    people = jobs.dim_customers(spark, sf).select("customer_id", "customer_unique_id")
    pairs = [("p:" + r.customer_unique_id, "s:" + r.seller_id)
             for r in fact.join(people, "customer_id").collect()
             if r.customer_unique_id is not None and r.seller_id is not None]
    assert got == _union_find(pairs)


def test_random_graph_with_a_hot_node(spark):
    import random
    rng = random.Random(11)
    people = [f"p:{i:04d}" for i in range(600)]
    sellers = [f"s:{i:03d}" for i in range(40)]
    pairs = [(p, "s:hot") for p in people[:200]]
    pairs += [(rng.choice(people), rng.choice(sellers)) for _ in range(500)]
    edges = spark.createDataFrame(pairs, "src string, dst string")
    got = {r.node: (r.component, r.size)
           for r in with_component_sizes(connected_components(edges)).collect()}
    assert got == _union_find(pairs)


@pytest.mark.parametrize("many", [0, 3, 50])
def test_nodes_with_many_neighbours_are_joined_alike(spark, monkeypatch, many):
    monkeypatch.setattr(components, "MANY_ROWS", many)
    test_random_graph_with_a_hot_node(spark)


def test_large_component_stays_in_many_tasks(spark):
    rows = 2 * components.MANY_ROWS
    labels = spark.range(rows, numPartitions=8).selectExpr("id AS node", "0L AS component")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, -1)  # as for tables too large to be sent to every task
    try:
        tasks = with_component_sizes(labels).groupBy(F.spark_partition_id(), "size").count().collect()
    finally:
        spark.conf.set(setting, before)
    assert {r["size"] for r in tasks} == {rows}
    assert sorted(r["count"] for r in tasks) == [rows // 8] * 8
