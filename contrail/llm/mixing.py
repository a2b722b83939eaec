"""Mix sources to target weights by water-filling with a cap on repetitions.

Each source has a weight. The total to take is poured over the sources in
proportion to the weights; a source that would have to repeat its documents
more than ``max_epochs`` times stops there, and its excess flows to the others
until none is above its cap. A source's target then becomes repetitions: every
document is taken the whole number of times that fits, and a seeded selection
of documents once more for the fraction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.frames import fresh, word_count
from contrail.operators.keys import add_surrogate_key_distributed

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: Documents that one task orders when a source's fraction is cut off.
_RUN = 4096


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """``(source, source_size, n, target)`` by capped water-filling.

    ``sizes`` has ``source`` and ``size``. Targets sum to ``share`` of all sizes
    (or to ``max_epochs`` times all sizes if that is less). NULL is a source and
    comes last in the order that deals out the weights.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n")).checkpoint()
    named = totals.filter(F.col("source").isNotNull())
    ranks = add_surrogate_key_distributed(named, ["source"], "rank")
    last = totals.filter(F.col("source").isNull()).select("source", F.lit(named.count() + 1).cast("long").alias("rank"))
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    table = (
        totals.join(ranks.union(last).withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
        .select(
            "source", "source_size", "n",
            F.element_at(cycle, ((F.col("rank") - 1) % len(weights) + 1).cast("int")).alias("weight"),
            (F.col("source_size") * max_epochs).alias("cap"),
        )
        .checkpoint()
    )
    whole = table.agg(F.sum("source_size"), F.sum("weight")).first()
    total = share * (whole[0] or 0)
    level = total / whole[1] if whole[1] else 0.0
    while True:
        full = F.col("weight") * level >= F.col("cap")
        capped, open_weight = table.agg(F.sum(F.when(full, F.col("cap"))), F.sum(F.when(~full, F.col("weight")))).first()
        if not open_weight:
            break
        higher = (total - (capped or 0.0)) / open_weight
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return table.select("source", "source_size", "n", F.least("cap", F.col("weight") * level).alias("target"))


def repetition_plan(sizes: DataFrame, seed: int = 0, key: str = "doc_id", **how) -> DataFrame:
    """``(source, source_size, target, copies, cutoff)``: how often each source's documents are taken.

    All documents are taken ``copies`` times, and those whose :func:`draw` is at
    most ``cutoff`` once more. The cutoff is where the drawn documents come
    nearest to the fraction that is left, so a source misses its target by at
    most half a document. Only the run of documents around the cutoff is sorted.
    """
    targets = source_targets(sizes, **how)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = targets.select(
        "source", "source_size", "target",
        F.floor(epochs + 1e-12).alias("copies"),
        F.ceil(F.col("n") / _RUN).alias("runs"),
    ).withColumn("rest", F.greatest(F.col("target") - F.col("copies") * F.col("source_size"), F.lit(0.0))).checkpoint()
    drawn = (
        sizes.select(F.col("source").alias("s"), "size", draw(key, seed).alias("draw"))
        .join(plan.select("source", "runs", "rest"), F.col("s").eqNullSafe(F.col("source")))
        .withColumn("run", F.floor(F.col("draw") * F.col("runs")))
        .groupBy("source", "rest", "run", "draw").agg(F.sum("size").alias("size"))
    )
    runs = drawn.groupBy("source", "run").agg(F.sum("size").alias("run_size"))
    upto = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(F.col("source").alias("s"), F.col("run").alias("r"), "run_size", F.coalesce(F.sum("run_size").over(upto), F.lit(0)).alias("before"))
    at_cut = drawn.join(
        runs, F.col("source").eqNullSafe(F.col("s")) & (F.col("run") == F.col("r"))
        & (F.col("before") <= F.col("rest")) & (F.col("before") + F.col("run_size") >= F.col("rest")),
    )
    inside = Window.partitionBy("source", "run").orderBy("draw")
    reached = F.col("before") + F.sum("size").over(inside)
    cutoffs = (
        at_cut.withColumn("reached", reached)
        .groupBy(F.col("source").alias("s"))
        .agg(
            F.max(F.when(F.col("reached") - F.col("size") / 2 <= F.col("rest"), F.col("draw"))).alias("taken"),
            F.min("draw").alias("first"),
        )
        # Nothing of the run fits: cut just below its first document.
        .select("s", F.coalesce("taken", F.col("first") - F.lit(2.0**-53)).alias("cutoff"))
    )
    return plan.join(cutoffs, F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source", "source_size", "target", "copies",
        F.when(F.col("rest") > 0, F.coalesce("cutoff", F.lit(-1.0))).otherwise(-1.0).alias("cutoff"),
    ).checkpoint()


def draw(key: str, seed: int):
    """A document's seeded draw in [0, 1), from its key alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 11) * F.lit(2.0**-53)


def mix_sizes(sizes: DataFrame, seed: int = 0, key: str = "doc_id", size: str = "size", source: str = "source", **how) -> DataFrame:
    """``sizes`` with ``source_size``, ``target`` and ``times``, the repetitions of each row.

    Rows of size 0 and NULL sources are mixed like others; rows with the same key
    share one draw. An empty input gives an empty result.
    """
    narrow = sizes.select(key, F.col(source).alias("source"), F.col(size).alias("size"))
    plan = repetition_plan(narrow, seed, key, **how)
    s, total, target, copies, cutoff, times = fresh(sizes, "_source", "source_size", "target", "_copies", "_cutoff", "times")
    plan = plan.toDF(s, total, target, copies, cutoff)
    extra = F.when(draw(key, seed) <= F.col(cutoff), 1).otherwise(0)
    return (
        sizes.join(plan, F.col(source).eqNullSafe(F.col(s)))
        .withColumn(times, (F.col(copies) + extra).cast("int"))
        .drop(s, copies, cutoff)
    )


def mix_documents(docs: DataFrame, seed: int = 0, **how) -> DataFrame:
    """The mixed corpus: each document as many times as its source's target asks, sizes in words."""
    size, = fresh(docs, "_size")
    mixed = mix_sizes(docs.withColumn(size, word_count("text")), seed, size=size, **how)
    times = mixed.columns[-1]
    copy, = fresh(mixed, "_copy")
    return (
        mixed.filter(F.col(times) > 0)
        .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(times))))
        .select(*(F.col(f"`{c}`") for c in docs.columns))
    )


def source_mix(docs: DataFrame) -> DataFrame:
    """What the mix takes of every document: its size, its source's size and target, and the words taken."""
    sizes = docs.select("doc_id", "source", word_count("text").alias("size")).checkpoint()
    return mix_sizes(sizes).select(
        "doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).cast("long").alias("taken"), "times", "source",
    )
