"""Surrogate keys: gap-free integers in sorted order.

Two strategies:

* :func:`add_surrogate_key` ranks with ``dense_rank`` over a global window.
  Spark moves the ranked rows to one partition, so it is meant for dimension
  members whose count is bounded by a lookup file or the calendar.
* :func:`add_surrogate_key_distributed` ranks any number of distinct keys:
  it range-partitions them, sorts within partitions, checkpoints (so the
  sampled range bounds are never recomputed), and adds each partition's
  running offset, taken from a per-partition count table whose size is
  bounded by the number of partitions. Its result equals ``dense_rank``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _sort_columns(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]


def add_surrogate_key(df: DataFrame, order_by: Sequence[str | Column], name: str) -> DataFrame:
    """Add ``name`` = dense rank 1..n in ascending order of ``order_by``; ties share a key.

    Uses one global window; keep it for bounded dimension tables.
    """
    w = Window.orderBy(*_sort_columns(order_by))
    return df.withColumn(name, F.dense_rank().over(w))


def add_surrogate_key_distributed(
    df: DataFrame,
    key_cols: Sequence[str],
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Distinct ``key_cols`` with ``name`` = their rank 1..n in ascending order.

    Works at any size: no step holds more than one range partition of keys,
    and the only small table is one row per partition.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _sort_columns(key_cols)
    distinct = df.select(*key_cols).distinct()
    ranged = distinct.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # Materialise the range partitions once, with their sort order, so the
    # sampled bounds and the row order inside each partition are fixed.
    ranged = ranged.withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    ranged = ranged.withColumn("_pos", F.monotonically_increasing_id())
    # One row per partition: its size and the sum of the sizes before it.
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    # monotonically_increasing_id packs the partition id in the upper 31 bits
    # and the row's position inside the partition in the lower 33 bits.
    local_pos = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local_pos + 1).cast("long"))
        .select(*key_cols, name)
    )
