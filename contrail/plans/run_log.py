"""A journal of warehouse refreshes: what each run wrote, how long it took and how it ended.

Entries are only ever added, each as one small file, so the journal is right whenever a
run is killed: a run that neither wrote all its tables nor reported an error is running
while it is the newest, and has stopped once a later one began.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans.warehouse import REFRESH_TABLES, refresh_warehouse
from contrail.sources.tables import Warehouse, inline_table, table_exists

_ENTRY = "run_number int, table_name string, rows_written bigint, duration_seconds double, failed boolean"


class JournaledWarehouse(Warehouse):
    """A warehouse that adds a journal entry for every table as soon as it is written."""

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse.spark, warehouse.root, warehouse.layers, warehouse.fmt)
        self.journal = self.path("refresh_journal")
        last = self.entries().agg(F.max("run_number")).first()[0]
        self.run_number = (last or 0) + 1
        self.record(None, None, None)

    def entries(self) -> DataFrame:
        if not table_exists(self.spark, self.journal):
            return self.spark.createDataFrame([], _ENTRY)
        return self.spark.read.schema(_ENTRY).parquet(self.journal)

    def record(self, table: str | None, rows: int | None, seconds: float | None, failed: bool = False) -> None:
        entry = inline_table(self.spark, [(self.run_number, table, rows, seconds, failed)], _ENTRY)
        entry.coalesce(1).write.mode("append").parquet(self.journal)

    def write(self, df: DataFrame, layer: str, table: str) -> None:
        start = time.monotonic()
        super().write(df, layer, table)
        seconds = time.monotonic() - start
        self.record(table, self.read(layer, table).count(), seconds)


def run_log(entries: DataFrame, tables=tuple(t for _, t in REFRESH_TABLES)) -> DataFrame:
    """One row per run and table, also for tables that a run never reached."""
    written = entries.filter(F.col("table_name").isNotNull()).groupBy("run_number", "table_name").agg(
        F.max("rows_written").alias("rows_written"), F.max("duration_seconds").alias("duration_seconds")
    )
    newest = entries.select(F.max("run_number")).scalar()
    runs = entries.groupBy("run_number").agg(F.countDistinct("table_name").alias("done"), F.max("failed").alias("failed"))
    outcome = (
        F.when(F.col("done") == len(tables), "succeeded")
        .when(F.col("failed") | (F.col("run_number") < newest), "stopped")
        .otherwise("running")
    )
    every = runs.select("run_number", outcome.alias("outcome"), F.explode(F.lit(list(tables))).alias("table_name"))
    return every.join(written, ["run_number", "table_name"], "left").select(
        "run_number", "table_name", "rows_written", "duration_seconds", "outcome"
    )


def logged_refresh(spark: SparkSession, source, warehouse: Warehouse) -> DataFrame:
    """Refresh the warehouse, keeping the journal; return the log of all its runs."""
    journaled = JournaledWarehouse(warehouse)
    try:
        refresh_warehouse(spark, source, journaled)
    except BaseException:
        journaled.record(None, None, None, failed=True)
        raise
    return run_log(journaled.entries())


def refresh_run_log(spark: SparkSession, source: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Refresh the warehouse and return the log of its runs."""
    return logged_refresh(spark, source, warehouse or Warehouse.separate(spark))
