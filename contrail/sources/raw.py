"""The raw inputs of the flights warehouse, as Parquet tables in one folder.

A source folder holds ``flight_rows`` (one row per record of a daily flight
drop, all text plus ``src_file`` and ``file_time``), ``airline_rows`` and
``airport_rows`` (the lookup files, one row per line) and
``flight_csv_lines`` (raw text of CSV drop files, one row per physical line).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The 19 text columns of a flight record, in file order.
FLIGHT_TEXT_COLUMNS = [
    "year", "month", "day", "dep_time", "sched_dep_time", "dep_delay",
    "arr_time", "sched_arr_time", "arr_delay", "carrier", "flight", "tailnum",
    "origin", "dest", "air_time", "distance", "hour", "minute", "time_hour",
]
# Provenance columns added by the landing process.
FLIGHT_FILE_COLUMNS = ["src_file", "file_time"]
FLIGHT_COLUMNS = FLIGHT_TEXT_COLUMNS + FLIGHT_FILE_COLUMNS

FLIGHTS = "flight_rows"
AIRLINES = "airline_rows"
AIRPORTS = "airport_rows"
CSV_LINES = "flight_csv_lines"


def read_source_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_raw_flights(spark: SparkSession, folder: str) -> DataFrame:
    return read_source_table(spark, folder, FLIGHTS)


def read_raw_airlines(spark: SparkSession, folder: str) -> DataFrame:
    return read_source_table(spark, folder, AIRLINES)


def read_raw_airports(spark: SparkSession, folder: str) -> DataFrame:
    return read_source_table(spark, folder, AIRPORTS)


def read_raw_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_source_table(spark, folder, CSV_LINES)


def read_raw_inputs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three raw inputs keyed ``flights``, ``airlines`` and ``airports``."""
    return {
        "flights": read_raw_flights(spark, folder),
        "airlines": read_raw_airlines(spark, folder),
        "airports": read_raw_airports(spark, folder),
    }
