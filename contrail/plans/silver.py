"""Silver layer: typed, filtered and deduplicated flights, airlines and airports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.parsing import parse_double, parse_int
from contrail.functions.text import NULL_MARKERS, null_if_marker, trim_spaces
from contrail.operators.clean import (
    cast_columns,
    deduplicate,
    require_between,
    require_not_null,
    select_renamed,
)
from contrail.plans.bronze import BRONZE_TABLES, bronze_frames, publish_bronze
from contrail.sources.raw import read_raw_flights
from contrail.sources.tables import Warehouse

# Typed columns of silver flights; all others pass through as text.
FLIGHT_TYPES = {
    "year": "int", "month": "int", "day": "int",
    "dep_time": "int", "sched_dep_time": "int", "dep_delay": "double",
    "arr_time": "int", "sched_arr_time": "int", "arr_delay": "double",
    "flight": "int", "air_time": "double", "distance": "double",
    "hour": "int", "minute": "int",
}
FLIGHT_KEY = ["year", "month", "day", "carrier", "flight", "origin", "dest"]
DATE_BOUNDS = {"month": (1, 12), "day": (1, 31)}

SILVER_TABLES = {"flights": "flights_silver", "airlines": "airlines_silver", "airports": "airports_silver"}


def type_flights(bronze: DataFrame, strict: bool = False) -> DataFrame:
    """Bronze flights with the 14 numeric columns parsed in place."""
    return cast_columns(bronze, FLIGHT_TYPES, strict)


def type_raw_flights(raw: DataFrame, markers=NULL_MARKERS) -> DataFrame:
    """Raw flight text straight to typed columns; equal to ``type_flights(normalize_nulls(raw))``.

    Integer parsing never accepts a null marker, so int columns are parsed
    from the raw text directly; double columns drop markers first (because
    'NaN' is a marker); text columns only drop markers. Each column is
    evaluated once, which keeps the projection small enough for Spark's
    generated code.
    """
    exprs = []
    for f in raw.schema.fields:
        c = F.col(f.name)
        kind = FLIGHT_TYPES.get(f.name)
        if kind == "int":
            exprs.append(parse_int(c).alias(f.name))
        elif kind == "double":
            exprs.append(parse_double(null_if_marker(c, markers)).alias(f.name))
        elif f.dataType.typeName() == "string":
            exprs.append(null_if_marker(c, markers).alias(f.name))
        else:
            exprs.append(c)
    return raw.select(*exprs)


def date_rule_filter(typed: DataFrame) -> DataFrame:
    """Rows with a year and with month 1-12 and day 1-31; impossible dates stay."""
    return require_between(require_not_null(typed, ["year"]), DATE_BOUNDS)


def clean_flights(bronze: DataFrame, strict: bool = False) -> DataFrame:
    """Type, filter, and keep one row per (year, month, day, carrier, flight, origin, dest)."""
    return deduplicate(date_rule_filter(type_flights(bronze, strict)), FLIGHT_KEY)


def clean_airlines(bronze: DataFrame) -> DataFrame:
    """Trimmed code and name, one row per code; a NULL code is one of the codes."""
    trimmed = select_renamed(
        bronze,
        {"carrier": trim_spaces(F.col("carrier")), "carrier_name": trim_spaces(F.col("name"))},
    )
    return deduplicate(trimmed, ["carrier"])


def map_airports(bronze: DataFrame, keep=()) -> DataFrame:
    """Bronze airports mapped to silver columns, before filtering and deduplication.

    ``keep`` names extra columns to carry along.
    """
    return select_renamed(
        bronze,
        {
            "faa": trim_spaces(F.col("faa")),
            "airport_name": trim_spaces(F.col("name")),
            "city": F.lit(None).cast("string"),
            "country": F.lit(None).cast("string"),
            "timezone_num": parse_int(trim_spaces(F.col("tz"))),
            "timezone_name": trim_spaces(F.col("tzone")),
            "lat": parse_double(F.col("lat")),
            "lon": parse_double(F.col("lon")),
            "alt": parse_double(F.col("alt")),
            **{c: c for c in keep},
        },
    )


def clean_airports(bronze: DataFrame) -> DataFrame:
    """Trimmed, typed airports with a code, one row per code."""
    return deduplicate(require_not_null(map_airports(bronze), ["faa"]), ["faa"])


def typed_raw_flights(spark: SparkSession, source: str) -> DataFrame:
    """Flights of a source folder, markers removed and numbers parsed, before any filter."""
    return type_raw_flights(read_raw_flights(spark, source))


def silver_frames(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """The three silver tables built lazily from a source folder."""
    b = bronze_frames(spark, source)
    return {
        "flights": deduplicate(date_rule_filter(typed_raw_flights(spark, source)), FLIGHT_KEY),
        "airlines": clean_airlines(b["airlines"]),
        "airports": clean_airports(b["airports"]),
    }


def silver_flights_frame(spark: SparkSession, source: str) -> DataFrame:
    """Silver flights built lazily from a source folder."""
    return deduplicate(date_rule_filter(typed_raw_flights(spark, source)), FLIGHT_KEY)


def _publish(spark: SparkSession, source: str, name: str, warehouse: Warehouse | None) -> DataFrame:
    wh = warehouse or Warehouse.in_session(spark)
    bronze = bronze_frames(spark, source)
    publish_bronze(wh, {name: bronze[name]})
    cleaners = {"flights": clean_flights, "airlines": clean_airlines, "airports": clean_airports}
    stored = wh.read("bronze", BRONZE_TABLES[name])
    wh.write(cleaners[name](stored), "silver", SILVER_TABLES[name])
    return wh.read("silver", SILVER_TABLES[name])


def silver_flights(spark: SparkSession, source: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Publish bronze and silver flights; return silver flights."""
    return _publish(spark, source, "flights", warehouse)


def silver_airlines(spark: SparkSession, source: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Publish bronze and silver airlines; return silver airlines."""
    return _publish(spark, source, "airlines", warehouse)


def silver_airports(spark: SparkSession, source: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Publish bronze and silver airports; return silver airports."""
    return _publish(spark, source, "airports", warehouse)
