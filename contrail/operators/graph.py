"""Iterative graph algorithms over edge DataFrames.

Vertices and edges stay DataFrames; each round is a join and an aggregate
that Spark distributes. Each round is written to the session's checkpoint
folder so the plan does not grow with the number of rounds, and a round's
only driver-side result is one number (how much changed).
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import stored


def _vertices(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("v")).union(edges.select(F.col("dst").alias("v"))).distinct()


def connected_components(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """``(v, component)``: the smallest vertex reachable through edges in either direction.

    Each round a vertex takes the smallest label among its neighbours and then
    the label of the vertex its label names, so labels travel twice as far each
    round. Rounds go on until no label changes.
    """
    verts = stored(vertices if vertices is not None else _vertices(edges))
    und = stored(
        edges.select("src", "dst")
        .union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .filter(F.col("src") != F.col("dst"))
        .distinct()
    )
    labels = verts.select("v", F.col("v").alias("label"))
    while True:
        offers = und.join(labels, und["src"] == labels["v"]).groupBy(und["dst"].alias("v")).agg(F.min("label").alias("_offer"))
        near = labels.join(offers, "v", "left").select("v", F.col("label").alias("_old"), F.least("label", "_offer").alias("_near"))
        ahead = labels.select(F.col("v").alias("_near"), F.col("label").alias("_far"))
        step = stored(near.join(ahead, "_near", "left").select("v", "_old", F.least("_near", "_far").alias("label")))
        labels = step.select("v", "label")
        if step.filter(F.col("label") != F.col("_old")).isEmpty():
            return labels.withColumnRenamed("label", "component")


def bfs_hops(edges: DataFrame, start) -> DataFrame:
    """``(v, hops)``: least number of directed edges from ``start`` (a value or scalar Column).

    The start is there with 0 hops even if no edge touches it; unreachable vertices are absent.
    """
    e = stored(edges.select("src", "dst").distinct())
    start_col = start if isinstance(start, Column) else F.lit(start)
    seen = stored(e.sparkSession.range(1).select(start_col.alias("v"), F.lit(0).alias("hops")).filter(F.col("v").isNotNull()))
    frontier = seen
    for k in count(1):
        nxt = stored(
            e.join(frontier, e["src"] == frontier["v"])
            .select(F.col("dst").alias("v"))
            .distinct()
            .join(seen, "v", "left_anti")
            .select("v", F.lit(k).alias("hops"))
        )
        if nxt.isEmpty():
            return seen
        seen = seen.union(nxt)
        frontier = nxt


def pagerank(
    weighted_edges: DataFrame,
    vertices: DataFrame | None = None,
    damping: float = 0.85,
    tol: float = 1e-10,
) -> DataFrame:
    """``(v, pagerank)`` by power iteration over ``(src, dst, w)`` edges; scores sum to 1.

    PR(v) = (1 - d)/N + d * (sum_u PR(u) w(u,v) / W(u) + dangling mass / N),
    where vertices without outgoing weight spread their score evenly.
    Stops when the L1 change of a round is below ``tol``.
    """
    verts = stored(vertices if vertices is not None else _vertices(weighted_edges))
    n = verts.count()
    if n == 0:
        return verts.select("v", F.lit(0.0).alias("pagerank"))
    out_w = weighted_edges.groupBy("src").agg(F.sum("w").alias("_W"))
    trans = stored(weighted_edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("_W")).alias("p")))
    has_out = out_w.select(F.col("src").alias("v"), F.lit(True).alias("_has_out"))
    base = stored(verts.join(has_out, "v", "left").select("v", F.coalesce("_has_out", F.lit(False)).alias("_has_out")))
    ranks = base.select("v", "_has_out", F.lit(1.0 / n).alias("pr"))
    while True:
        dangling = ranks.filter(~F.col("_has_out")).select(F.coalesce(F.sum("pr"), F.lit(0.0))).scalar()
        contrib = trans.join(ranks.select(F.col("v").alias("src"), "pr"), "src").groupBy(F.col("dst").alias("v")).agg(
            F.sum(F.col("pr") * F.col("p")).alias("_in")
        )
        new = stored(ranks.join(contrib, "v", "left").select(
            "v",
            "_has_out",
            F.col("pr").alias("_old"),
            (F.lit((1 - damping) / n) + damping * (F.coalesce("_in", F.lit(0.0)) + dangling / n)).alias("pr"),
        ))
        delta = new.agg(F.sum(F.abs(F.col("pr") - F.col("_old")))).first()[0]
        ranks = new.drop("_old")
        if delta < tol:
            return ranks.select("v", F.col("pr").alias("pagerank"))


def rank_desc(df: DataFrame, score: str, name: str = "rank", digits: int = 14) -> DataFrame:
    """Rank rows by ``score`` descending, equal scores (to ``digits`` decimals) sharing the smaller rank.

    A global window: meant for per-vertex results of a bounded graph.
    """
    w = Window.orderBy(F.round(F.col(score), digits).desc())
    return df.withColumn(name, F.rank().over(w).cast("int"))
