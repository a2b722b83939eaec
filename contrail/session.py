"""Session-level helpers: where shared scratch data lives."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Checkpoints, stream progress and default warehouse folders live below it,
    so every executor can reach them. The setting is read, never changed.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the scratch root (not created here)."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str = "step") -> DataFrame:
    """``df`` written to the scratch folder and read back.

    Use it for results that a loop feeds into its next round. A checkpoint keeps the
    size Spark estimated for its plan, and estimates of joins multiply: after some
    rounds they have millions of digits. A written table has its real size.
    """
    path = new_scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
