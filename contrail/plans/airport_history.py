"""Airport versions: what each airport was called, and in which zone it lay, at any time.

The airport lookup arrives whole, again and again. An unbroken run of deliveries in
which an airport keeps its name and zone is one version, valid from its first delivery
until the first one that no longer agrees.

The history is stored in loads. A load holds the versions that its deliveries closed
and those open after it; an entry in the log makes it count. Closed versions are
therefore never written again, and a load that stopped before its entry is as if it
had not been.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.dates import date_from_parts
from contrail.operators.clean import normalize_nulls, require_not_null
from contrail.operators.lookup import lookup
from contrail.plans.silver import FLIGHT_KEY, date_rule_filter, map_airports, silver_flights_frame, typed_raw_flights
from contrail.sources.raw import read_source_table
from contrail.sources.tables import Warehouse, table_exists

ATTRIBUTES = ["airport_name", "timezone_name", "timezone_num"]
VERSION = "airport_code string, airport_name string, timezone_name string, timezone_num int, valid_from timestamp, valid_to timestamp"


def delivered_airports(deliveries: DataFrame) -> DataFrame:
    """One row per delivery and airport code; where a delivery disagrees with itself, its first name and zone count."""
    clean = normalize_nulls(deliveries)
    mapped = require_not_null(map_airports(clean.withColumnRenamed("file_time", "_time"), keep=["_time"]), ["faa"])
    ordered = F.struct(*(x for c in ATTRIBUTES for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))))
    first = mapped.groupBy("_time", "faa").agg(F.min(ordered).alias("_first"))
    return first.select(F.col("_time").alias("file_time"), F.col("faa").alias("airport_code"), *(f"_first.{c}" for c in ATTRIBUTES))


def airport_versions(airports: DataFrame, times: DataFrame, opened: DataFrame | None = None) -> DataFrame:
    """Versions of the :func:`delivered_airports` at ``times``, continuing those in ``opened``.

    Deliveries are numbered in one window: there are as many rows as deliveries. A code
    then has one row per delivery.
    """
    steps = times.select("file_time", F.row_number().over(Window.orderBy("file_time")).alias("step"))
    seen = airports.join(steps, "file_time").select("airport_code", *ATTRIBUTES, F.col("file_time").alias("since"), "step")
    if opened is not None:
        seen = seen.union(opened.select("airport_code", *ATTRIBUTES, "valid_from", F.lit(0)))
    in_order = Window.partitionBy("airport_code").orderBy("step")
    values = F.struct(*ATTRIBUTES)
    same = F.lag(values).over(in_order).eqNullSafe(values) & (F.lag("step").over(in_order) == F.col("step") - 1)
    marked = seen.withColumn("new", F.when(same, 0).otherwise(1))
    numbered = marked.withColumn("version", F.sum("new").over(in_order))
    runs = numbered.groupBy("airport_code", "version", *ATTRIBUTES).agg(F.min("since").alias("valid_from"), (F.max("step") + 1).alias("step"))
    ends = steps.withColumnRenamed("file_time", "valid_to")
    return runs.join(ends, "step", "left").select("airport_code", *ATTRIBUTES, "valid_from", "valid_to")


def read_airport_history(spark: SparkSession, path: str) -> DataFrame:
    """All versions in the history at ``path``; none if nothing was loaded yet."""
    if not table_exists(spark, f"{path}/log"):
        return spark.createDataFrame([], VERSION)
    log = spark.read.parquet(f"{path}/log")
    last = log.orderBy(F.col("newest").desc()).limit(1).select("load").scalar()
    versions = spark.read.schema(f"{VERSION}, load string").parquet(f"{path}/versions")
    return versions.filter(F.col("valid_to").isNotNull() | (F.col("load") == last)).join(log, "load", "left_semi").drop("load")


def load_airport_deliveries(spark: SparkSession, deliveries: DataFrame, path: str) -> DataFrame:
    """Add the deliveries that are newer than all loaded ones to the history at ``path``; return all versions.

    Loading a delivery again changes nothing. One that is older than the newest loaded
    is left out: it would change closed versions.
    """
    opened = None
    if table_exists(spark, f"{path}/log"):
        deliveries = deliveries.filter(F.col("file_time") > spark.read.parquet(f"{path}/log").select(F.max("newest")).scalar())
        opened = read_airport_history(spark, path).filter(F.col("valid_to").isNull())
    times = deliveries.select("file_time").distinct()
    newest = times.agg(F.max("file_time").alias("newest")).checkpoint()
    if newest.filter("newest is not null").isEmpty():
        return read_airport_history(spark, path)
    load = uuid.uuid4().hex[:12]
    versions = airport_versions(delivered_airports(deliveries), times, opened)
    versions.withColumn("load", F.lit(load)).write.mode("append").partitionBy("load").parquet(f"{path}/versions")
    newest.withColumn("load", F.lit(load)).coalesce(1).write.mode("append").parquet(f"{path}/log")
    return read_airport_history(spark, path)


def airport_dimension_history(spark: SparkSession, source: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load the airport deliveries present now into the warehouse's history; return every version."""
    wh = warehouse or Warehouse.separate(spark)
    return load_airport_deliveries(spark, read_source_table(spark, source, "airport_deliveries"), wh.path("history", "airports"))


def versions_in_force(wanted: DataFrame, versions: DataFrame) -> DataFrame:
    """The version of each ``(code, date)`` that was in force when the date began in UTC.

    Dates and versions of a code are sorted together, so that every date sees the last
    version before it; both are few per code, however many flights it has.
    """
    midnight = F.timestamp_seconds(F.unix_date("date").cast("long") * 86400)
    version = F.struct(*ATTRIBUTES, "valid_to")
    asked = wanted.select("code", "date", midnight.alias("at"), F.lit(None).cast(versions.select(version).schema[0].dataType).alias("version"))
    begun = versions.select(F.col("airport_code").alias("code"), F.lit(None).cast("date").alias("date"), F.col("valid_from").alias("at"), version.alias("version"))
    # At equal times the version comes first.
    before = Window.partitionBy("code").orderBy("at", F.col("date").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    found = asked.union(begun).withColumn("version", F.last("version", ignorenulls=True).over(before)).filter(F.col("date").isNotNull())
    return found.filter(F.col("version.valid_to").isNull() | (F.col("version.valid_to") > F.col("at"))).select("code", "date", "version.*").drop("valid_to")


def _flight_date() -> Column:
    return date_from_parts(F.col("year"), F.col("month"), F.col("day"))


def airports_as_flown(flights: DataFrame, dated_codes: DataFrame, versions: DataFrame) -> DataFrame:
    """``flights`` by key with the airport names and zones in force on their dates.

    ``dated_codes`` has at least every ``(code, date)`` that the flights touch.
    """
    known = versions_in_force(dated_codes.filter(F.col("code").isNotNull() & F.col("date").isNotNull()).distinct(), versions)
    out = flights.select(*FLIGHT_KEY).withColumn("_date", _flight_date())
    for role in ("origin", "dest"):
        take = {f"{role}_name": "airport_name", f"{role}_timezone": "timezone_name"}
        out = lookup(out, known, {role: "code", "_date": "date"}, take, prefix=f"_{role}_")
    return out.drop("_date")


def flight_airports_as_flown(spark: SparkSession, source: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every flight with the names and zones its airports had on its date."""
    versions = airport_dimension_history(spark, source, warehouse)
    # Repeated flights add no codes or dates, so they need not be removed for this.
    rows = date_rule_filter(typed_raw_flights(spark, source))
    codes = rows.select(F.col("origin").alias("code"), _flight_date().alias("date")).union(rows.select("dest", _flight_date()))
    return airports_as_flown(silver_flights_frame(spark, source), codes, versions)
