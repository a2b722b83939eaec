"""Approximate answers with stated error bounds, each in one pass with small per-group state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.parsing import finite, present
from contrail.plans.silver import FLIGHT_KEY, silver_flights_frame

# 2^53: hash bits turned into a uniform fraction in [0, 1).
_FRACTION_SCALE = float(1 << 53)


def approx_monthly_tails(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (carrier, year, month): exact flights and a HyperLogLog++ estimate of distinct tails.

    Each group keeps a fixed-size sketch, merged across tasks; at ``rsd=0.01``
    a 5% error is five standard deviations, and small groups are counted
    almost exactly by the sketch's sparse mode.
    """
    return silver.groupBy("carrier", "year", "month").agg(
        F.count(F.lit(1)).alias("flights"),
        F.approx_count_distinct("tailnum", rsd).alias("approx_tails"),
    )


def approx_distinct_tails_by_carrier(spark: SparkSession, source: str) -> DataFrame:
    return approx_monthly_tails(silver_flights_frame(spark, source))


def approx_origin_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per origin: exact count and Greenwald-Khanna estimates of the median and 90th percentile.

    ``percentile_approx`` returns observed values with rank error at most
    n / ``accuracy``, using a summary of bounded size per group.
    """
    g = silver.withColumn("_d", present(F.col("dep_delay"))).groupBy("origin").agg(
        F.count("_d").alias("n"),
        F.percentile_approx("_d", [0.5, 0.9], accuracy).alias("_q"),
    )
    return g.select("origin", "n", F.col("_q")[0].alias("p50_dep_delay"), F.col("_q")[1].alias("p90_dep_delay"))


def approx_delay_quantiles(spark: SparkSession, source: str) -> DataFrame:
    return approx_origin_quantiles(silver_flights_frame(spark, source))


def frequent_routes(silver: DataFrame, support: float = 0.001) -> DataFrame:
    """Routes carrying at least ``support`` of all flights that have both codes.

    Counts are exact: the grouped count is combined map-side, so each task
    holds one counter per route it has seen and spills beyond memory, and
    the exact count meets any approximation bound. N is the sum of the
    route counts, so it needs no pass over the flights of its own.
    """
    f = silver.filter(F.col("origin").isNotNull() & F.col("dest").isNotNull())
    g = f.groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("est_flights"))
    total = g.select(F.sum("est_flights")).scalar()
    return g.filter(F.col("est_flights") >= total * support).select(
        "origin", "dest", "est_flights", (F.col("est_flights") / total).alias("share")
    )


def heavy_hitter_routes(spark: SparkSession, source: str) -> DataFrame:
    return frequent_routes(silver_flights_frame(spark, source))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, by: list[str] | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``, reproducibly from ``seed``.

    The decision is a hash of the seed and the row's values, so the same
    seed and input give the same sample whatever the partitioning or order.
    Rows must be distinct in ``by`` (default: all columns).
    """
    cols: list[Column] = [F.col(c) for c in (by or df.columns)]
    h = F.xxhash64(F.lit(seed), *cols)
    u = F.pmod(h, F.lit(1 << 53).cast("long")).cast("double") / _FRACTION_SCALE
    return df.filter(u < fraction)


def sampled_carrier_estimates(silver: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Per carrier: sampled rows, scaled-up flight estimate and mean finite arrival delay of the sample.

    The flight key decides what is sampled, so Spark drops the other rows before it removes duplicates.
    """
    s = bernoulli_sample(silver, fraction, seed, by=FLIGHT_KEY)
    scale = int(round(1 / fraction))
    return s.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        (F.count(F.lit(1)) * scale).cast("bigint").alias("est_flights"),
        F.avg(F.when(finite(F.col("arr_delay")), F.col("arr_delay"))).alias("est_avg_arr_delay"),
    )


def sampled_carrier_delay(spark: SparkSession, source: str, seed: int = 42) -> DataFrame:
    return sampled_carrier_estimates(silver_flights_frame(spark, source), 0.01, seed)
