"""Bronze layer: raw inputs as text with null markers turned into NULL, nothing filtered."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from contrail.operators.clean import normalize_nulls
from contrail.sources.csv import csv_records, first_header, read_csv, read_csv_lines
from contrail.sources.raw import FLIGHT_TEXT_COLUMNS, read_raw_inputs
from contrail.sources.tables import Warehouse

BRONZE_TABLES = {"flights": "flights_bronze", "airlines": "airlines_bronze", "airports": "airports_bronze"}


def ingest_raw(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    """Read the CSV files named ``flights``, ``airlines`` and ``airports`` as text; null markers become NULL.

    Flight files are read line by line: each line after the first is a record, however
    many fields it has, unless it is empty. Their columns are those of the header, which all
    files share; without a header that names the date, they are the usual ones. The lookups
    are ordinary CSV with a header.
    """
    frames = {name: normalize_nulls(read_csv(spark, path)) for name, path in paths.items() if name != "flights"}
    if "flights" in paths:
        header = first_header(spark, paths["flights"])
        columns = header if {"year", "month", "day"} <= set(header) else FLIGHT_TEXT_COLUMNS
        frames["flights"] = csv_records(read_csv_lines(spark, paths["flights"]), columns).drop("line_no")
    return frames


def bronze_frames(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """The three bronze inputs built lazily from a source folder of raw tables."""
    return {name: normalize_nulls(df) for name, df in read_raw_inputs(spark, source).items()}


def publish_bronze(warehouse: Warehouse, frames: Mapping[str, DataFrame]) -> None:
    """Replace the bronze tables whole."""
    for name, df in frames.items():
        warehouse.write(df, "bronze", BRONZE_TABLES[name])


def bronze_load(spark: SparkSession, source: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Publish flights_bronze, airlines_bronze and airports_bronze; return bronze flights."""
    wh = warehouse or Warehouse.in_session(spark)
    publish_bronze(wh, bronze_frames(spark, source))
    return wh.read("bronze", BRONZE_TABLES["flights"])
