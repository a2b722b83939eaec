"""Where delays come from: the departure, the way, or an aircraft that was late itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.parsing import finite
from contrail.plans.airport_history import delivered_airports
from contrail.plans.silver import FLIGHT_KEY, date_rule_filter, typed_raw_flights
from contrail.plans.times import airport_zones, flight_times_utc
from contrail.session import stored
from contrail.sources.raw import read_raw_airports
from contrail.sources.zones import zone_offsets

_DAY = 86400


VERSION_VALUES = ["dep_delay", "arr_delay", "sched_dep_time", "sched_arr_time", "tailnum"]


def finite_delays(typed: DataFrame) -> DataFrame:
    """``typed`` with delays that are numbers or NULL."""
    return typed.withColumns({c: F.when(finite(F.col(c)), F.col(c)) for c in ("dep_delay", "arr_delay")})


def version_order() -> Column:
    """A struct whose minimum over a key's rows is its current version.

    That is a row of the latest file. Where those differ, the smallest departure delay
    counts, then the smallest arrival delay, scheduled times and tail number; a missing
    value comes last.
    """
    newest_first = (-F.unix_micros("file_time")).alias("age")
    return F.struct(newest_first, *(x for c in VERSION_VALUES for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))))


def current_flights(typed: DataFrame) -> DataFrame:
    """One row per flight key, its current version (:func:`version_order`), with delays that are numbers or NULL."""
    rows = finite_delays(typed).groupBy(*FLIGHT_KEY).agg(F.min(version_order()).alias("_row"))
    return rows.select(*FLIGHT_KEY, *(f"_row.{c}" for c in VERSION_VALUES))


def delay_causes(flights: DataFrame) -> DataFrame:
    """Arrival delay per carrier and month, split at the departure, over flights with both delays."""
    known = flights.filter(F.col("dep_delay").isNotNull() & F.col("arr_delay").isNotNull())
    return known.groupBy("carrier", "year", "month").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("arr_delay").alias("arr_delay_minutes"),
        F.sum("dep_delay").alias("dep_delay_minutes"),
        F.sum(F.col("arr_delay") - F.col("dep_delay")).alias("air_delay_minutes"),
    )


def carrier_delay_causes(spark: SparkSession, source: str) -> DataFrame:
    """How much of each carrier's arrival delay arose before departure, and how much on the way."""
    return delay_causes(current_flights(date_rule_filter(typed_raw_flights(spark, source))))


def inbound_legs(departures: DataFrame, arrivals: DataFrame) -> DataFrame:
    """``departures`` with ``inbound``: the aircraft's latest scheduled leg to the airport, and when it ``arrived``.

    ``departures`` has ``tail``, ``airport``, ``at`` (seconds) and ``leg``, which identifies the
    flight; ``arrivals`` has the same and ``arrived``. The leg is the one scheduled last at
    or before the departure, of several the one that arrived last, then the smallest, and never the
    flight itself. The search runs within a day; only departures without an arrival that day
    look at the last arrival of an earlier one. So a tail number shared by many rows
    is spread over its days.
    """
    spot = ["tail", "airport", "day"]
    day = F.floor(F.col("at") / _DAY).alias("day")
    last_first = F.struct((-F.col("arrived")).alias("order"), "leg", "arrived")
    legs = F.slice(F.sort_array(F.collect_list(last_first)), 1, 2)
    # Dealt out once; the groups per time and per day below both stay within that.
    landed = arrivals.select("*", day).repartition(*spot).groupBy(*spot, "at").agg(legs.alias("legs"))
    kind = landed.schema["legs"].dataType
    mine = departures.select("*", day)
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in departures.schema.fields if f.name not in ("tail", "airport", "at")]
    both = mine.select(*departures.columns, "day", F.lit(None).cast(kind).alias("legs"), F.lit(True).alias("leaves")).unionByName(
        landed.select("tail", "airport", "at", *empty, "day", "legs", F.lit(False).alias("leaves"))
    )
    in_day = Window.partitionBy(*spot).orderBy("at")
    upto, earlier = (F.last("legs", ignorenulls=True).over(in_day.rangeBetween(Window.unboundedPreceding, k)) for k in (0, -1))
    other = F.filter("upto", lambda x: x["leg"] != F.col("leg"))
    seen = both.select("*", upto.alias("upto"), earlier.alias("earlier")).filter("leaves")
    seen = seen.withColumn("inbound", F.coalesce(F.get(other, 0), F.get("earlier", 0)))
    # The last arrival of each day, carried to the days after it.
    last = landed.groupBy(*spot).agg(F.max(F.struct("at", "legs"))["legs"].alias("last"))
    days = last.unionByName(mine.select(*spot, F.lit(None).cast(kind).alias("last")).distinct()).groupBy(*spot).agg(F.max("last").alias("last"))
    past = Window.partitionBy("tail", "airport").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(*spot, F.get(F.last("last", ignorenulls=True).over(past), 0).alias("carried")).filter(F.col("carried").isNotNull())
    return seen.join(carried, spot, "left").select(*departures.columns, F.coalesce("inbound", "carried").alias("inbound"))


def inbound_arrivals(departures: DataFrame, arrivals: DataFrame) -> DataFrame:
    """:func:`inbound_legs` with only the arrival time of the leg in ``inbound``."""
    return inbound_legs(departures, arrivals).withColumn("inbound", F.col("inbound.arrived"))


def flight_times(spark: SparkSession, source: str) -> DataFrame:
    """The current flights of a source folder with their UTC times and departure delay, stored.

    Local times that a change of clocks skips or repeats are missing. Where the lookup
    disagrees about an airport, its first name and zone count.
    """
    flights = current_flights(date_rule_filter(typed_raw_flights(spark, source)))
    lookup = delivered_airports(read_raw_airports(spark, source).withColumn("file_time", F.lit(0).cast("timestamp")))
    zones = airport_zones(lookup.withColumnRenamed("airport_code", "faa"), zone_offsets(spark))
    times = flight_times_utc(flights.withColumn("dep_time", F.lit(None).cast("int")), zones, exact=True, keep=["dep_delay"])
    # Departures, arrivals and monthly sums all start from here, so flights are read and deduplicated once.
    return stored(times, "flight-times")


def aircraft_waits(times: DataFrame) -> DataFrame:
    """Delayed departures that waited for their aircraft: ``leg``, its ``inbound`` leg and the minutes of ``wait``.

    A leg is a struct of the flight key, which sorts by it, missing values last.
    """
    key = F.struct("year", "month", "day", F.col("carrier").isNull().alias("no_carrier"), "carrier", F.col("flight").isNull().alias("no_flight"), "flight", "origin", "dest")
    legs = times.filter(F.col("tailnum").isNotNull()).select("*", key.alias("leg"))
    arrivals = legs.filter(F.col("arr_utc").isNotNull() & F.col("dest").isNotNull()).select(
        F.col("tailnum").alias("tail"), F.col("dest").alias("airport"), F.unix_seconds("sched_arr_utc").alias("at"), "leg",
        (F.unix_micros("arr_utc") / 1e6).alias("arrived"),
    )
    late = legs.filter((F.col("dep_delay") > 0) & F.col("sched_dep_utc").isNotNull() & F.col("origin").isNotNull()).select(
        F.col("tailnum").alias("tail"), F.col("origin").alias("airport"), F.unix_seconds("sched_dep_utc").alias("at"), "leg", "dep_delay"
    )
    # Without an inbound leg, greatest() gives 0.
    wait = F.least(F.greatest((F.col("inbound.arrived") - F.col("at")) / 60, F.lit(0.0)), F.col("dep_delay"))
    return inbound_legs(late, arrivals).select("leg", F.col("inbound.leg").alias("inbound"), wait.alias("wait")).filter("wait > 0")


def knock_on_delay(times: DataFrame) -> DataFrame:
    """Minutes of departure delay per carrier and month, and those spent waiting for the aircraft."""
    waits = aircraft_waits(times).groupBy("leg.carrier", "leg.year", "leg.month").agg(F.count(F.lit(1)), F.sum("wait"))
    months = times.filter("dep_delay > 0").groupBy("carrier", "year", "month").agg(
        F.count(F.lit(1)).alias("delayed_flights"), F.sum("dep_delay").alias("dep_delay_minutes")
    )
    w = waits.toDF("_c", "_y", "_m", "waiting", "waited")
    same = F.col("carrier").eqNullSafe(F.col("_c")) & (F.col("year") == F.col("_y")) & (F.col("month") == F.col("_m"))
    return months.join(w, same, "left").select(
        "carrier", "year", "month", "delayed_flights",
        F.coalesce("waiting", F.lit(0)).cast("bigint").alias("waiting_flights"),
        "dep_delay_minutes",
        F.coalesce("waited", F.lit(0.0)).alias("late_aircraft_minutes"),
    )


def late_aircraft_delay(spark: SparkSession, source: str) -> DataFrame:
    """How much of each carrier's departure delay was waiting for an aircraft still on its way in."""
    return knock_on_delay(flight_times(spark, source))


def delay_roots(waits: DataFrame) -> DataFrame:
    """:func:`aircraft_waits` with ``root``, the first leg up the chain that did not wait itself.

    In each round every flight takes over the pointer of the leg that it points to, so
    chains halve: one of a thousand legs takes ten rounds. Flights whose chain runs in a circle,
    which takes legs of no scheduled duration, have no root. They are what is left once
    a round settles no flight.
    """
    waiting = waits.select(F.col("leg").alias("root"), F.lit(True).alias("waits"))
    pointers = waits.select("leg", "wait", F.col("inbound").alias("root"))
    step = stored(pointers.join(waiting, "root", "left").select("leg", "wait", "root", F.col("waits").isNull().alias("settled")), "delay-roots")
    settled, moving = step.filter("settled"), step.filter("not settled")
    left, before = moving.count(), None
    while left and left != before:
        ahead = settled.union(moving).select(F.col("leg").alias("_leg"), F.col("root").alias("_root"), F.col("settled").alias("_settled"))
        moved = moving.join(ahead, F.col("root") == F.col("_leg")).select("leg", "wait", F.col("_root").alias("root"), F.col("_settled").alias("settled"))
        step = stored(moved, "delay-roots")
        settled, moving = settled.union(step.filter("settled")), step.filter("not settled")
        left, before = moving.count(), left
    return settled.drop("settled").union(moving.select("leg", "wait", F.lit(None).cast(moving.schema["root"].dataType)))


def delay_by_root_airport(roots: DataFrame) -> DataFrame:
    """Per airport: the legs from it that began a chain of late flights, and the flights and minutes that waited."""
    per_root = roots.groupBy("root").agg(F.count(F.lit(1)).alias("flights"), F.sum("wait").alias("minutes"))
    return per_root.groupBy(F.col("root.origin").alias("root_airport")).agg(
        F.count("root").alias("root_flights"),
        F.sum("flights").alias("knock_on_flights"),
        F.sum("minutes").alias("knock_on_minutes"),
    )


def delay_root_airports(spark: SparkSession, source: str) -> DataFrame:
    """Where chains of late flights began, each flight waiting for the aircraft of the one before."""
    waits = aircraft_waits(flight_times(spark, source))
    return delay_by_root_airport(delay_roots(stored(waits, "aircraft-waits")))
