"""Approximate jobs within their stated bounds, checked against exact answers."""

import math

from pyspark.sql import functions as F

from contrail.functions.parsing import present
from contrail.plans.analytics import monthly_tails
from contrail.plans.estimates import (
    approx_monthly_tails,
    approx_origin_quantiles,
    bernoulli_sample,
    frequent_routes,
)
from contrail.plans.silver import silver_flights_frame


def test_approx_tails_within_bound(spark, sf_dir):
    silver = silver_flights_frame(spark, sf_dir)
    exact = {(r[0], r[1], r[2]): r[4] for r in monthly_tails(silver).collect()}
    for r in approx_monthly_tails(silver).collect():
        e = exact[(r[0], r[1], r[2])]
        assert abs(r["approx_tails"] - e) <= max(2, 0.05 * e)


def test_approx_quantiles_rank_error(spark, sf_dir):
    silver = silver_flights_frame(spark, sf_dir)
    values = {}
    for r in silver.select("origin", present(F.col("dep_delay")).alias("d")).collect():
        if r["d"] is not None:
            values.setdefault(r["origin"], []).append(r["d"])
    for r in approx_origin_quantiles(silver).collect():
        vals = sorted(values.get(r["origin"], []))
        assert r["n"] == len(vals)
        if not vals:
            assert r["p50_dep_delay"] is None
            continue
        tol = max(1, 0.01 * len(vals))
        for q, est in ((0.5, r["p50_dep_delay"]), (0.9, r["p90_dep_delay"])):
            assert est in vals
            lo = sum(v < est for v in vals) + 1
            hi = sum(v <= est for v in vals)
            target = q * len(vals)
            assert lo - tol <= target <= hi + tol


def test_sample_is_reproducible_and_partition_free(spark, sf_dir):
    silver = silver_flights_frame(spark, sf_dir)
    a = sorted(map(tuple, bernoulli_sample(silver, 0.01, 5).collect()), key=repr)
    b = sorted(map(tuple, bernoulli_sample(silver.repartition(3), 0.01, 5).collect()), key=repr)
    c = sorted(map(tuple, bernoulli_sample(silver, 0.01, 6).collect()), key=repr)
    assert a == b and a != c
    n = silver.count()
    assert abs(len(a) - 0.01 * n) < 5 * math.sqrt(0.01 * n) + 5


def test_heavy_hitters_complete_and_clean(spark, sf_dir):
    silver = silver_flights_frame(spark, sf_dir)
    f = silver.filter(F.col("origin").isNotNull() & F.col("dest").isNotNull())
    counts = {(r[0], r[1]): r[2] for r in f.groupBy("origin", "dest").count().collect()}
    n = sum(counts.values())
    got = {(r[0], r[1]): r[2] for r in frequent_routes(silver).collect()}
    assert {k for k, c in counts.items() if c >= 0.001 * n} <= set(got)
    assert all(counts[k] >= 0.0005 * n and abs(v - counts[k]) <= 0.0001 * n for k, v in got.items())
