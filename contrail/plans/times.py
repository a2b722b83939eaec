"""Local clock fields to UTC instants, and aircraft rotations built on them.

An airport's zone is its zone name when the standard time-zone database
knows it, else a fixed offset of its zone number in hours, else unknown.
Wall-clock times are carried as instants whose UTC reading is the local
clock, which Spark's ``to_utc_timestamp`` / ``from_utc_timestamp`` convert
per row; fixed offsets are plain arithmetic.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.dates import clock_minutes, date_from_parts, utc_date, valid_clock
from contrail.functions.parsing import finite
from contrail.plans.bronze import bronze_frames
from contrail.plans.silver import FLIGHT_KEY, clean_airports, silver_flights_frame
from contrail.sources.zones import zone_offsets


def airport_zones(airports: DataFrame, zones: DataFrame) -> DataFrame:
    """``(faa, zone_id, fixed_hours)``: a known zone name, else a fixed hour offset, else both NULL."""
    z = F.broadcast(zones.select("zone_name"))
    j = airports.join(z, airports["timezone_name"] == z["zone_name"], "left")
    return j.select(
        "faa",
        F.col("zone_name").alias("zone_id"),
        F.when(F.col("zone_name").isNull(), F.col("timezone_num")).alias("fixed_hours"),
    )


def wall_clock(date: Column, hhmm: Column) -> Column:
    """The local wall-clock time of a date and an hhmm field, as an instant read in UTC."""
    secs = F.unix_date(date).cast("long") * 86400 + clock_minutes(hhmm).cast("long") * 60
    return F.when(valid_clock(hhmm) & date.isNotNull(), F.timestamp_seconds(secs))


def local_to_utc(wall: Column, zone_id: Column, fixed_hours: Column) -> Column:
    return (
        F.when(zone_id.isNotNull(), F.to_utc_timestamp(wall, zone_id))
        .when(fixed_hours.isNotNull(), F.timestamp_seconds(F.unix_seconds(wall) - fixed_hours.cast("long") * 3600))
    )


def utc_to_local(ts: Column, zone_id: Column, fixed_hours: Column) -> Column:
    return (
        F.when(zone_id.isNotNull(), F.from_utc_timestamp(ts, zone_id))
        .when(fixed_hours.isNotNull(), F.timestamp_seconds(F.unix_seconds(ts) + fixed_hours.cast("long") * 3600))
    )


def plus_minutes(ts: Column, minutes: Column) -> Column:
    return F.when(finite(minutes), F.timestamp_seconds(F.unix_micros(ts) / 1e6 + minutes * 60))


def reads_once(ts: Column, hhmm: Column, zone_id: Column) -> Column:
    """Whether a zone's clock reads ``hhmm`` at an instant and not again when clocks are set back."""
    local_after = lambda s: F.from_utc_timestamp(F.timestamp_seconds(F.unix_seconds(ts) + s), zone_id)
    # Clocks are set back by half an hour, one or two hours. Where the clock ran on evenly for two hours
    # on either side, nothing was skipped or repeated: two conversions then settle nearly every row.
    even = F.unix_seconds(local_after(7200)) - F.unix_seconds(local_after(-7200)) == 14400
    again = reduce(Column.__or__, (local_after(sign * minutes * 60) == local_after(0) for minutes in (30, 60, 120) for sign in (-1, 1)))
    return zone_id.isNull() | even | ((F.unix_seconds(local_after(0)) % 86400 == clock_minutes(hhmm) % 1440 * 60) & ~again)


def flight_times_utc(silver: DataFrame, zones: DataFrame, exact: bool = False, keep=()) -> DataFrame:
    """Scheduled and actual departure and arrival of every silver flight as UTC instants.

    Scheduled arrival is the first instant at or after scheduled departure
    whose local clock at the destination reads ``sched_arr_time``. With ``exact``,
    local times that a change of clocks skips or repeats give NULL. ``keep`` names
    extra flight columns to carry along.
    """
    o = zones.select(F.col("faa").alias("_of"), F.col("zone_id").alias("_oz"), F.col("fixed_hours").alias("_oh"))
    d = zones.select(F.col("faa").alias("_df"), F.col("zone_id").alias("_dz"), F.col("fixed_hours").alias("_dh"))
    f = silver.join(o, silver["origin"] == o["_of"], "left").join(d, silver["dest"] == d["_df"], "left")
    fdate = date_from_parts(F.col("year"), F.col("month"), F.col("day"))
    sched_dep = local_to_utc(wall_clock(fdate, F.col("sched_dep_time")), F.col("_oz"), F.col("_oh"))
    f = f.withColumn("sched_dep_utc", sched_dep)
    if exact:
        f = f.withColumn("sched_dep_utc", F.when(reads_once(F.col("sched_dep_utc"), F.col("sched_dep_time"), F.col("_oz")), F.col("sched_dep_utc")))
    # Each conversion is a column of its own, so that it runs once per flight.
    f = f.withColumn("_day", utc_date(utc_to_local(F.col("sched_dep_utc"), F.col("_dz"), F.col("_dh"))))
    f = f.withColumn("_same_day", local_to_utc(wall_clock(F.col("_day"), F.col("sched_arr_time")), F.col("_dz"), F.col("_dh")))
    next_day = local_to_utc(wall_clock(F.date_add("_day", 1), F.col("sched_arr_time")), F.col("_dz"), F.col("_dh"))
    f = f.withColumn(
        "sched_arr_utc",
        F.when(F.col("sched_dep_utc").isNotNull(),
               F.when(F.col("_same_day") >= F.col("sched_dep_utc"), F.col("_same_day")).otherwise(next_day)),
    )
    if exact:
        f = f.withColumn("sched_arr_utc", F.when(reads_once(F.col("sched_arr_utc"), F.col("sched_arr_time"), F.col("_dz")), F.col("sched_arr_utc")))
    return f.select(
        *FLIGHT_KEY,
        "sched_dep_utc",
        plus_minutes(F.col("sched_dep_utc"), F.col("dep_delay")).alias("dep_utc"),
        "sched_arr_utc",
        plus_minutes(F.col("sched_arr_utc"), F.col("arr_delay")).alias("arr_utc"),
        "tailnum",
        "dep_time",
        *keep,
    )


def _zones_for(spark: SparkSession, source: str) -> DataFrame:
    airports = clean_airports(bronze_frames(spark, source)["airports"])
    return airport_zones(airports, zone_offsets(spark))


def utc_flight_times(spark: SparkSession, source: str) -> DataFrame:
    times = flight_times_utc(silver_flights_frame(spark, source), _zones_for(spark, source))
    return times.select(*FLIGHT_KEY, "sched_dep_utc", "dep_utc", "sched_arr_utc", "arr_utc")


def rotation_breaks(times: DataFrame) -> DataFrame:
    """Per tail: legs, breaks (next leg not leaving from the previous leg's destination), first/last departure.

    Pairs are found in two bounded steps: consecutive legs within one hour
    of one tail (by scheduled departure), then the last leg of each active
    hour against the first leg of the tail's next active hour. Even a tail
    number that holds a large share of all rows splits into hour buckets,
    and the second step sees one row per active hour.
    """
    legs = times.filter(
        F.col("tailnum").isNotNull() & F.col("dep_time").isNotNull() & F.col("sched_dep_utc").isNotNull()
    ).withColumn("_bucket", F.floor(F.unix_seconds(F.col("sched_dep_utc")) / 3600))
    order = ["sched_dep_utc", "origin", "dest", "carrier", "flight"]
    w = Window.partitionBy("tailnum", "_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    prev_dest = F.lag("dest").over(w)
    is_break = F.when(F.row_number().over(w) > 1, F.coalesce(F.col("origin") != prev_dest, F.lit(True)))
    marked = legs.withColumn("_break", is_break)
    packed = F.struct(*[F.col(c) for c in order])
    per_hour = marked.groupBy("tailnum", "_bucket").agg(
        F.count(F.lit(1)).alias("_legs"),
        F.sum(F.when(F.col("_break"), 1).otherwise(0)).alias("_breaks"),
        F.min(F.struct(packed.alias("k"), F.col("origin").alias("v"))).alias("_first"),
        F.max(F.struct(packed.alias("k"), F.col("dest").alias("v"))).alias("_last"),
        F.min("sched_dep_utc").alias("_lo"),
        F.max("sched_dep_utc").alias("_hi"),
    )
    wd = Window.partitionBy("tailnum").orderBy("_bucket")
    prev_last = F.lag(F.col("_last.v")).over(wd)
    boundary = F.when(F.row_number().over(wd) > 1, F.coalesce(F.col("_first.v") != prev_last, F.lit(True)))
    buckets = per_hour.withColumn("_boundary", F.when(boundary, 1).otherwise(0))
    return buckets.groupBy("tailnum").agg(
        F.sum("_legs").cast("bigint").alias("legs"),
        (F.sum("_breaks") + F.sum("_boundary")).cast("bigint").alias("breaks"),
        F.min("_lo").alias("first_dep_utc"),
        F.max("_hi").alias("last_dep_utc"),
    )


def aircraft_rotation_breaks(spark: SparkSession, source: str) -> DataFrame:
    return rotation_breaks(flight_times_utc(silver_flights_frame(spark, source), _zones_for(spark, source)))
