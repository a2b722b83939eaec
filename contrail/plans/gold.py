"""Gold layer: a snowflake of one flight fact and six dimensions.

    fact_flights - date_sk ----------- dim_date -+- month_num ------- dim_month
                 |                               +- day_of_week_num - dim_day_of_week
                 + carrier_code ------ dim_carrier
                 + origin_airport_sk -+
                 + dest_airport_sk ---+ dim_airport - timezone_sk ---- dim_timezone

Surrogate keys are ranks recomputed on every build, so the fact is always
built in the same run as its dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.dates import DAY_NAMES, MONTH_NAMES, WEEKEND_DAYS, date_from_parts, iso_weekday
from contrail.functions.text import flight_key_parts, hash_key
from contrail.operators.keys import add_surrogate_key
from contrail.operators.lookup import (
    dimension_members,
    distinct_values,
    lookup,
    lookup_by_expr,
    lookup_roles,
    lookup_with_defaults,
)
from contrail.plans.silver import silver_frames
from contrail.sources.tables import Warehouse, inline_table

UNKNOWN_ZONE_NAME = "UNKNOWN"
UNKNOWN_ZONE_NUM = -999
ZONE_DEFAULTS = {"timezone_name": UNKNOWN_ZONE_NAME, "timezone_num": UNKNOWN_ZONE_NUM}

GOLD_TABLES = [
    "dim_timezone", "dim_airport", "dim_carrier", "dim_month",
    "dim_day_of_week", "dim_date", "fact_flights",
]

FACT_MEASURES = [
    "dep_time", "sched_dep_time", "dep_delay", "arr_time", "sched_arr_time",
    "arr_delay", "air_time", "distance", "hour", "minute",
]


def build_dim_timezone(airports: DataFrame) -> DataFrame:
    """Distinct (name, number) zone pairs, each part defaulted separately, keyed in sorted order."""
    members = dimension_members(airports, ZONE_DEFAULTS)
    keyed = add_surrogate_key(members, ["timezone_name", "timezone_num"], "timezone_sk")
    return keyed.select(
        F.col("timezone_sk").cast("int"),
        F.col("timezone_name"),
        F.col("timezone_num").cast("int"),
    )


def build_dim_airport(airports: DataFrame, timezones: DataFrame) -> DataFrame:
    """Every silver airport keyed in code order, linked to its zone member."""
    linked = lookup_with_defaults(
        airports,
        timezones,
        on={"timezone_name": "timezone_name", "timezone_num": "timezone_num"},
        defaults=ZONE_DEFAULTS,
        take={"timezone_sk": "timezone_sk"},
    )
    keyed = add_surrogate_key(linked, ["faa"], "airport_sk")
    return keyed.select(
        F.col("airport_sk").cast("int"),
        F.col("faa").alias("airport_code"),
        "airport_name",
        "city",
        "country",
        F.col("timezone_sk").cast("int"),
    )


def build_dim_carrier(airlines: DataFrame) -> DataFrame:
    """Natural-key carrier dimension; the NULL code keeps its row."""
    return airlines.select(F.col("carrier").alias("carrier_code"), "carrier_name")


def build_dim_month(spark: SparkSession) -> DataFrame:
    """Twelve months with English name and calendar quarter."""
    rows = [(i + 1, name, i // 3 + 1) for i, name in enumerate(MONTH_NAMES)]
    return inline_table(spark, rows, "month_num int, month_name string, quarter_num int")


def build_dim_day_of_week(spark: SparkSession) -> DataFrame:
    """Seven ISO weekdays (Monday = 1) with English name and weekend flag."""
    rows = [(i + 1, name, (i + 1) in WEEKEND_DAYS) for i, name in enumerate(DAY_NAMES)]
    return inline_table(spark, rows, "day_of_week_num int, day_name string, is_weekend boolean")


def flight_date(prefix: str = "") -> F.Column:
    c = lambda n: F.col(f"{prefix}{n}")
    return date_from_parts(c("year"), c("month"), c("day"))


def build_dim_date(flights: DataFrame) -> DataFrame:
    """One row per real date flown, keyed chronologically, with parts and ISO weekday."""
    dates = distinct_values(flights, {"flight_date": flight_date()}).filter(
        F.col("flight_date").isNotNull()
    )
    keyed = add_surrogate_key(dates, ["flight_date"], "date_sk")
    d = F.col("flight_date")
    return keyed.select(
        F.col("date_sk").cast("int"),
        d,
        F.year(d).alias("year_num"),
        F.month(d).alias("month_num"),
        F.dayofmonth(d).alias("day_num"),
        iso_weekday(d).cast("int").alias("day_of_week_num"),
    )


def build_fact_flights(
    flights: DataFrame, dates: DataFrame, carriers: DataFrame, airports: DataFrame, keep=()
) -> DataFrame:
    """One row per silver flight: content hash key, four dimension keys and ten measures.

    ``keep`` names extra flight columns to carry after the fact columns.
    """
    keyed = flights.withColumn("flight_key", hash_key(flight_key_parts()))
    with_date = lookup_by_expr(keyed, dates, flight_date(), "flight_date", {"date_sk": "date_sk"})
    with_carrier = lookup(with_date, carriers, {"carrier": "carrier_code"}, {"carrier_code": "carrier_code"})
    with_airports = lookup_roles(
        with_carrier,
        airports.select("airport_code", "airport_sk"),
        "airport_code",
        {"origin_": "origin", "dest_": "dest"},
        {"airport_sk": "airport_sk"},
    )
    return with_airports.select(
        "flight_key",
        "date_sk",
        "carrier_code",
        F.col("origin_airport_sk"),
        F.col("dest_airport_sk"),
        *FACT_MEASURES,
        *keep,
    )


def build_gold(spark: SparkSession, silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All seven gold tables from the three silver tables, lazily."""
    tz = build_dim_timezone(silver["airports"])
    airport = build_dim_airport(silver["airports"], tz)
    carrier = build_dim_carrier(silver["airlines"])
    date = build_dim_date(silver["flights"])
    return {
        "dim_timezone": tz,
        "dim_airport": airport,
        "dim_carrier": carrier,
        "dim_month": build_dim_month(spark),
        "dim_day_of_week": build_dim_day_of_week(spark),
        "dim_date": date,
        "fact_flights": build_fact_flights(silver["flights"], date, carrier, airport),
    }


def gold_frames(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """The gold tables built lazily from a source folder (nothing stored)."""
    return build_gold(spark, silver_frames(spark, source))


def publish_gold(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Build and replace the gold tables from the stored silver tables.

    Each dimension is written before the tables that refer to it and the
    fact reads the stored dimensions, so its keys are the published ones.
    """
    spark = warehouse.spark
    silver_flights = warehouse.read("silver", "flights_silver")
    silver_airlines = warehouse.read("silver", "airlines_silver")
    silver_airports = warehouse.read("silver", "airports_silver")
    warehouse.write(build_dim_timezone(silver_airports), "gold", "dim_timezone")
    warehouse.write(
        build_dim_airport(silver_airports, warehouse.read("gold", "dim_timezone")), "gold", "dim_airport"
    )
    warehouse.write(build_dim_carrier(silver_airlines), "gold", "dim_carrier")
    warehouse.write(build_dim_month(spark), "gold", "dim_month")
    warehouse.write(build_dim_day_of_week(spark), "gold", "dim_day_of_week")
    warehouse.write(build_dim_date(silver_flights), "gold", "dim_date")
    fact = build_fact_flights(
        silver_flights,
        warehouse.read("gold", "dim_date"),
        warehouse.read("gold", "dim_carrier"),
        warehouse.read("gold", "dim_airport"),
    )
    warehouse.write(fact, "gold", "fact_flights")
    return {t: warehouse.read("gold", t) for t in GOLD_TABLES}
