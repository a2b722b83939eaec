"""The route network: airports as vertices, flights as edges.

Flights are counted once per pair of codes; everything else starts from that table,
which has at most as many rows as there are routes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.graph import bfs_hops, connected_components, pagerank, rank_desc
from contrail.plans.silver import silver_flights_frame
from contrail.session import stored


def route_counts(silver: DataFrame) -> DataFrame:
    """``(src, dst, w)``: flights per pair of codes, NULL codes included, as a stored table."""
    return stored(silver.groupBy(F.col("origin").alias("src"), F.col("dest").alias("dst")).agg(F.count(F.lit(1)).alias("w")), "routes")


def route_edges(routes: DataFrame) -> DataFrame:
    """Routes with both codes known, self-loops included."""
    return routes.filter(F.col("src").isNotNull() & F.col("dst").isNotNull())


def airport_vertices(routes: DataFrame) -> DataFrame:
    """Every non-NULL origin and dest code."""
    return routes.select(F.col("src").alias("v")).union(routes.select("dst")).filter(F.col("v").isNotNull()).distinct()


def route_components(silver: DataFrame) -> DataFrame:
    """Per airport: its connected group (smallest code) and the group's size."""
    routes = route_counts(silver)
    comp = connected_components(route_edges(routes), airport_vertices(routes))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(F.col("v").alias("airport"), "component", "component_size")


def route_graph_components(spark: SparkSession, source: str) -> DataFrame:
    return route_components(silver_flights_frame(spark, source))


def airport_ranks(silver: DataFrame) -> DataFrame:
    """PageRank of airports over the flight-weighted directed route network."""
    routes = route_counts(silver)
    pr = pagerank(route_edges(routes), airport_vertices(routes))
    return rank_desc(pr.select(F.col("v").alias("airport"), "pagerank"), "pagerank")


def airport_pagerank(spark: SparkSession, source: str) -> DataFrame:
    return airport_ranks(silver_flights_frame(spark, source))


def hub_reach(silver: DataFrame) -> DataFrame:
    """Fewest flights from the busiest hub (ties: smallest code) to each reachable airport."""
    routes = route_counts(silver)
    busiest = routes.filter(F.col("src").isNotNull()).groupBy("src").agg(F.sum("w").alias("n")).orderBy(F.col("n").desc(), "src").limit(1)
    hops = bfs_hops(route_edges(routes).select("src", "dst"), busiest.select("src").scalar())
    return hops.select(F.col("v").alias("airport"), F.col("hops").cast("int"))


def hub_hop_distance(spark: SparkSession, source: str) -> DataFrame:
    return hub_reach(silver_flights_frame(spark, source))
