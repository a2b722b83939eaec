"""A stored feed of what each load changed in the flight table.

Downstream copies apply the feed instead of reloading all flights. A load is all rows
with one ``file_time``. The feed is partitioned by load, so a reader of the newest
changes opens only their folders, and a load that is written again after a stop
replaces its own folder. A record beside the feed lists the loads that are complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.plans.silver import FLIGHT_KEY, FLIGHT_TYPES, date_rule_filter, typed_raw_flights
from contrail.sources.tables import Warehouse, table_exists

MEASURES = [c for c in FLIGHT_TYPES if c not in FLIGHT_KEY]
#: Load time in microseconds: a partition value that means the same in every session time zone.
_LOAD = "load_micros"


def load_versions(typed: DataFrame) -> DataFrame:
    """One row per load and flight key: of differing rows the one with the smallest measures, missing ones last."""
    ordered = F.struct(*(x for c in MEASURES for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))))
    rows = typed.groupBy(F.unix_micros("file_time").alias(_LOAD), *FLIGHT_KEY).agg(F.min(ordered).alias("_row"))
    return rows.select(_LOAD, *FLIGHT_KEY, F.struct(*(F.col(f"_row.{c}") for c in MEASURES)).alias("measures"))


def changes(versions: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The ``versions`` that differ from the one before, as ``insert`` or ``update``.

    ``known`` has the same columns and holds versions of earlier loads.
    """
    rows = versions.withColumn("new", F.lit(True))
    if known is not None:
        rows = rows.unionByName(known.select(*versions.columns, F.lit(False).alias("new")))
    before = F.lag("measures").over(Window.partitionBy(*FLIGHT_KEY).orderBy(_LOAD))
    change = F.when(F.col("before").isNull(), "insert").otherwise("update")
    moved = rows.withColumn("before", before).filter(F.col("new") & ~F.col("before").eqNullSafe(F.col("measures")))
    return moved.select(_LOAD, change.alias("change"), *FLIGHT_KEY, "measures.*")


def _read(spark: SparkSession, path: str) -> DataFrame:
    types = {**FLIGHT_TYPES, **{c: "string" for c in ("carrier", "origin", "dest")}}
    schema = ", ".join(f"{c} {types[c]}" for c in [*FLIGHT_KEY, *MEASURES])
    return spark.read.schema(f"change string, {schema}, {_LOAD} bigint").parquet(path)


def update_feed(spark: SparkSession, typed: DataFrame, path: str) -> None:
    """Add the changes of all loads in ``typed`` that the feed at ``path`` doesn't have.

    A flight's newest row in the feed is its state, since loads that bring nothing new leave
    no row. Only flights on dates that the new loads touch are looked up. Loads come in
    order of time: one that is older than a load already in the feed raises an error,
    because readers have moved past it.
    """
    done, known = f"{path}_loads", None
    rows = typed.withColumn(_LOAD, F.unix_micros("file_time"))
    if table_exists(spark, done):
        loads = spark.read.parquet(done)
        newest = loads.agg(F.max(_LOAD)).first()[0]
        rows = rows.join(loads.select(_LOAD).distinct(), _LOAD, "left_anti")
        late = rows.filter(F.col(_LOAD) < newest).select("file_time").first()
        if late:
            raise ValueError(f"the load of {late[0]} is older than loads already in the feed")
        dates = rows.select("year", "month", "day").distinct()
        past = _read(spark, path).filter(F.col(_LOAD) <= newest).join(dates, ["year", "month", "day"], "left_semi")
        last = past.groupBy(*FLIGHT_KEY).agg(F.max_by(F.struct(_LOAD, *MEASURES), _LOAD).alias("_row"))
        known = last.select(f"_row.{_LOAD}", *FLIGHT_KEY, F.struct(*(F.col(f"_row.{c}") for c in MEASURES)).alias("measures"))
    found = changes(load_versions(rows), known)
    (
        found.hint("rebalance", F.col(_LOAD))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(_LOAD).parquet(path)
    )
    rows.groupBy(_LOAD).agg(F.count(F.lit(1)).alias("n_rows")).write.mode("append").parquet(done)


def read_changes(spark: SparkSession, path: str, after: str | None = None) -> DataFrame:
    """The feed at ``path``, or only the changes of loads after the time ``after``; apply them in order of ``load_time``."""
    feed = _read(spark, path)
    if after is not None:
        since = spark.range(1).select(F.unix_micros(F.lit(after).cast("timestamp"))).first()[0]
        feed = feed.filter(F.col(_LOAD) > since)
    return feed.select(F.timestamp_micros(_LOAD).alias("load_time"), "change", *FLIGHT_KEY, *MEASURES)


def flight_change_feed(spark: SparkSession, source: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Bring the change feed up to date with the drop files present now; return the whole feed."""
    path = (warehouse or Warehouse.separate(spark)).path("change_feed", "flights")
    update_feed(spark, date_rule_filter(typed_raw_flights(spark, source)), path)
    return read_changes(spark, path)
