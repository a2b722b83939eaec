"""Generic operators against brute-force answers on small made-up data."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from contrail.operators.clean import deduplicate
from contrail.operators.graph import bfs_hops, connected_components, pagerank
from contrail.operators.keys import add_surrogate_key, add_surrogate_key_distributed


def test_distributed_keys_equal_dense_rank(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", "c", None]), rnd.randint(0, 40)) for _ in range(500)]
    df = spark.createDataFrame(rows, "s string, n int")
    expected = {
        (r["s"], r["n"]): r["k"]
        for r in df.distinct().withColumn("k", F.dense_rank().over(Window.orderBy(F.col("s").asc_nulls_first(), "n"))).collect()
    }
    for parts in (1, 3, 7):
        got = {(r["s"], r["n"]): r["k"] for r in add_surrogate_key_distributed(df.repartition(parts), ["s", "n"], "k", parts).collect()}
        assert got == expected


def test_global_keys_share_ties(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("c",)], "x string")
    keys = sorted((r["x"], r["k"]) for r in add_surrogate_key(df, ["x"], "k").collect())
    assert keys == [("a", 1), ("b", 2), ("b", 2), ("c", 3)]


def test_deduplicate_is_independent_of_order_and_partitioning(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice([1, 2, None]), rnd.choice(["x", None]), rnd.randint(0, 5), rnd.choice(["p", "q", None])) for _ in range(300)]
    df = spark.createDataFrame(rows, "k1 int, k2 string, v int, w string")
    results = set()
    for parts in (1, 4, 9):
        shuffled = df.repartition(parts).orderBy(F.rand(parts))
        results.add(tuple(sorted(map(tuple, deduplicate(shuffled, ["k1", "k2"]).collect()), key=repr)))
    assert len(results) == 1
    survivors = list(results)[0]
    assert len(survivors) == df.select("k1", "k2").distinct().count()
    assert set(survivors) <= set(map(tuple, df.collect()))


EDGES = [("A", "B"), ("B", "C"), ("C", "A"), ("C", "D"), ("E", "F"), ("G", "G"), ("D", "H"), ("H", "D")]


def _edges(spark, weighted=False):
    rows = [(a, b, i % 3 + 1) for i, (a, b) in enumerate(EDGES)]
    df = spark.createDataFrame(rows, "src string, dst string, w long")
    return df if weighted else df.select("src", "dst")


def test_connected_components(spark):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in EDGES:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    got = {r["v"]: r["component"] for r in connected_components(_edges(spark)).collect()}
    verts = {v for e in EDGES for v in e}
    groups = {}
    for v in verts:
        groups.setdefault(find(v), set()).add(v)
    expected = {v: min(groups[find(v)]) for v in verts}
    assert got == expected


def test_bfs_hops(spark):
    got = {r["v"]: r["hops"] for r in bfs_hops(_edges(spark), "A").collect()}
    assert got == {"A": 0, "B": 1, "C": 2, "D": 3, "H": 4}


def test_pagerank_matches_power_iteration(spark):
    import numpy as np

    verts = sorted({v for e in EDGES for v in e})
    idx = {v: i for i, v in enumerate(verts)}
    n = len(verts)
    w = np.zeros((n, n))
    for i, (a, b) in enumerate(EDGES):
        w[idx[a], idx[b]] += i % 3 + 1
    out = w.sum(axis=1)
    pr = np.full(n, 1 / n)
    for _ in range(2000):
        dangling = pr[out == 0].sum()
        contrib = (pr[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(axis=0)
        pr = 0.15 / n + 0.85 * (contrib + dangling / n)
    got = {r["v"]: r["pagerank"] for r in pagerank(_edges(spark, weighted=True)).collect()}
    assert abs(sum(got.values()) - 1) < 1e-9
    for v in verts:
        assert abs(got[v] - pr[idx[v]]) < 1e-9


def test_graph_loops_run_to_the_end(spark):
    from contrail.operators.graph import bfs_hops, connected_components

    path = spark.createDataFrame([(i, i + 1) for i in range(40)], "src int, dst int")
    assert {r["component"] for r in connected_components(path).collect()} == {0}
    assert [tuple(r) for r in bfs_hops(path.filter("src < 0"), 7).collect()] == [(7, 0)]
