"""Whole-warehouse jobs: full refresh, the gold-table jobs and the validation reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.audit import labelled_count, null_counts, preview, union_all
from contrail.operators.lookup import denormalize
from contrail.plans.bronze import BRONZE_TABLES, bronze_frames, ingest_raw, publish_bronze
from contrail.plans.gold import (
    GOLD_TABLES,
    build_dim_airport,
    build_dim_carrier,
    build_dim_date,
    build_dim_timezone,
    build_gold,
    gold_frames,
    publish_gold,
)
from contrail.plans.silver import (
    SILVER_TABLES,
    clean_airlines,
    clean_airports,
    clean_flights,
    date_rule_filter,
    silver_flights_frame,
    typed_raw_flights,
)
from contrail.sources.tables import Warehouse

# Every table a refresh writes, layer by layer, in build order.
REFRESH_TABLES = [
    ("bronze", BRONZE_TABLES["flights"]),
    ("bronze", BRONZE_TABLES["airlines"]),
    ("bronze", BRONZE_TABLES["airports"]),
    ("silver", SILVER_TABLES["flights"]),
    ("silver", SILVER_TABLES["airlines"]),
    ("silver", SILVER_TABLES["airports"]),
    *[("gold", t) for t in GOLD_TABLES],
]


def publish_silver(warehouse: Warehouse) -> None:
    """Replace the silver tables from the stored bronze tables."""
    warehouse.write(clean_flights(warehouse.read("bronze", BRONZE_TABLES["flights"])), "silver", SILVER_TABLES["flights"])
    warehouse.write(clean_airlines(warehouse.read("bronze", BRONZE_TABLES["airlines"])), "silver", SILVER_TABLES["airlines"])
    warehouse.write(clean_airports(warehouse.read("bronze", BRONZE_TABLES["airports"])), "silver", SILVER_TABLES["airports"])


def refresh_warehouse(
    spark: SparkSession, source: str | Mapping[str, str], warehouse: Warehouse | None = None
) -> Warehouse:
    """Rebuild all 13 tables from the raw inputs, each layer reading the stored layer before.

    ``source`` is a folder of raw Parquet tables, or the paths of the CSV files
    by name: ``{"flights": ..., "airlines": ..., "airports": ...}``.

    Every table is replaced whole, so a rerun, or a rerun after a stop midway,
    leaves the same tables as one clean run.
    """
    wh = warehouse or Warehouse.in_session(spark)
    publish_bronze(wh, bronze_frames(spark, source) if isinstance(source, str) else ingest_raw(spark, source))
    publish_silver(wh)
    publish_gold(wh)
    return wh


def table_row_counts(warehouse: Warehouse, tables=REFRESH_TABLES) -> DataFrame:
    """``(table_name, row_count)`` for stored tables."""
    return union_all([labelled_count(warehouse.read(layer, t), t) for layer, t in tables])


def warehouse_refresh(spark: SparkSession, source: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Refresh the warehouse and report every table written with its row count."""
    return table_row_counts(refresh_warehouse(spark, source, warehouse))


def _airports(spark: SparkSession, source: str) -> DataFrame:
    return clean_airports(bronze_frames(spark, source)["airports"])


def _replaced(warehouse: Warehouse, rows: DataFrame, table: str) -> DataFrame:
    warehouse.write(rows, "gold", table)
    return warehouse.read("gold", table)


# Each of these jobs replaces one dimension. A fact stored beside it may hold keys of the
# old one, so without a warehouse the table goes into a new one.


def dim_timezone(spark: SparkSession, source: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Replace the time zones of the airport lookup."""
    return _replaced(warehouse or Warehouse.separate(spark), build_dim_timezone(_airports(spark, source)), "dim_timezone")


def dim_airport(spark: SparkSession, source: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Replace the airports of the airport lookup, and the time zones that they link to."""
    wh = warehouse or Warehouse.separate(spark)
    return _replaced(wh, build_dim_airport(_airports(spark, source), dim_timezone(spark, source, wh)), "dim_airport")


def dim_carrier(spark: SparkSession, source: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Replace the carriers of the airline lookup."""
    airlines = clean_airlines(bronze_frames(spark, source)["airlines"])
    return _replaced(warehouse or Warehouse.separate(spark), build_dim_carrier(airlines), "dim_carrier")


def dim_date(spark: SparkSession, source: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Replace the dates flown; repeated flights add none, so they are not removed first."""
    dates = build_dim_date(date_rule_filter(typed_raw_flights(spark, source)))
    return _replaced(warehouse or Warehouse.separate(spark), dates, "dim_date")


def fact_flights(spark: SparkSession, source: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Refresh the warehouse and return its fact, whose keys are those of the stored dimensions."""
    return refresh_warehouse(spark, source, warehouse).read("gold", "fact_flights")


# --- validation reports -------------------------------------------------------


def layer_counts(bronze_flights: DataFrame, silver_flights: DataFrame, fact: DataFrame) -> DataFrame:
    """Three rows: bronze flights, silver flights and gold fact row counts (bronze >= silver = fact)."""
    return union_all(
        [
            labelled_count(bronze_flights, "bronze_flights"),
            labelled_count(silver_flights, "silver_flights"),
            labelled_count(fact, "gold_fact_flights"),
        ]
    )


def layer_row_counts(spark: SparkSession, source: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build bronze flights, silver flights and the fact, and count them; no other table is stored."""
    wh = warehouse or Warehouse.separate(spark)
    bronze = bronze_frames(spark, source)
    publish_bronze(wh, {"flights": bronze["flights"]})
    stored_bronze = wh.read("bronze", BRONZE_TABLES["flights"])
    wh.write(clean_flights(stored_bronze), "silver", SILVER_TABLES["flights"])
    silver = wh.read("silver", SILVER_TABLES["flights"])
    gold = build_gold(spark, {"flights": silver, "airlines": clean_airlines(bronze["airlines"]), "airports": clean_airports(bronze["airports"])})
    return layer_counts(stored_bronze, silver, _replaced(wh, gold["fact_flights"], "fact_flights"))


def date_part_null_audit(flights: DataFrame) -> DataFrame:
    """One row: NULL year, month and day counts (NULL, not 0, over no rows)."""
    return null_counts(flights, {"null_years": "year", "null_months": "month", "null_days": "day"})


def silver_null_audit(spark: SparkSession, source: str) -> DataFrame:
    """Post-cleaning NULL check of silver flights' date parts."""
    return date_part_null_audit(silver_flights_frame(spark, source))


def report_rows(gold: dict[str, DataFrame]) -> DataFrame:
    """The full flight report: one row per fact row, every link optional."""
    return denormalize(
        gold["fact_flights"],
        [
            (gold["dim_date"], {"date_sk": "date_sk"}, {"flight_date": "flight_date", "_month": "month_num", "_dow": "day_of_week_num"}),
            (gold["dim_month"], {"_month": "month_num"}, {"month_name": "month_name"}),
            (gold["dim_day_of_week"], {"_dow": "day_of_week_num"}, {"day_name": "day_name"}),
            (gold["dim_carrier"], {"carrier_code": "carrier_code"}, {"carrier_name": "carrier_name"}),
            (gold["dim_airport"], {"origin_airport_sk": "airport_sk"}, {"origin_city": "city"}),
            (gold["dim_airport"], {"dest_airport_sk": "airport_sk"}, {"dest_city": "city"}),
        ],
        ["flight_date", "month_name", "day_name", "carrier_name", "origin_city", "dest_city", "dep_delay", "arr_delay"],
    )


def build_flight_report(gold: dict[str, DataFrame], n: int = 100, order_by=None) -> DataFrame:
    """Up to ``n`` rows of the full report (any ``n`` rows unless ``order_by`` is given)."""
    return preview(report_rows(gold), n, order_by)


def flight_report(spark: SparkSession, source: str, n: int = 100) -> DataFrame:
    """Show up to ``n`` flights with date, month and weekday names, carrier name, cities and delays."""
    return build_flight_report(gold_frames(spark, source), n)


DENORMALIZED_COLUMNS = [
    "flight_key", "flight_date", "month_name", "quarter_num", "day_name", "is_weekend",
    "carrier_code", "carrier_name", "origin_code", "origin_name", "origin_timezone",
    "dest_code", "dest_name", "dest_timezone", "dep_time", "sched_dep_time", "dep_delay",
    "arr_time", "sched_arr_time", "arr_delay", "air_time", "distance", "hour", "minute",
]


def build_flights_denormalized(gold: dict[str, DataFrame]) -> DataFrame:
    """Every fact row with date, month, weekday, carrier and both airports with their zones."""
    airport = gold["dim_airport"]
    tz = gold["dim_timezone"]
    links = [
        (gold["dim_date"], {"date_sk": "date_sk"}, {"flight_date": "flight_date", "_month": "month_num", "_dow": "day_of_week_num"}),
        (gold["dim_month"], {"_month": "month_num"}, {"month_name": "month_name", "quarter_num": "quarter_num"}),
        (gold["dim_day_of_week"], {"_dow": "day_of_week_num"}, {"day_name": "day_name", "is_weekend": "is_weekend"}),
        (gold["dim_carrier"], {"carrier_code": "carrier_code"}, {"carrier_name": "carrier_name"}),
    ]
    for role in ("origin", "dest"):
        links.append(
            (airport, {f"{role}_airport_sk": "airport_sk"},
             {f"{role}_code": "airport_code", f"{role}_name": "airport_name", f"_{role}_tz": "timezone_sk"})
        )
        links.append((tz, {f"_{role}_tz": "timezone_sk"}, {f"{role}_timezone": "timezone_name"}))
    return denormalize(gold["fact_flights"], links, DENORMALIZED_COLUMNS)


def flights_denormalized(spark: SparkSession, source: str) -> DataFrame:
    """Flatten the snowflake into one wide table, one row per fact row."""
    return build_flights_denormalized(gold_frames(spark, source))


# --- integrity -----------------------------------------------------------------


def _gap_free_violations(df: DataFrame, key: str) -> DataFrame:
    """n minus distinct keys in 1..n, plus rows whose key repeats or lies outside 1..n."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
    n = df.select(F.count(F.lit(1))).scalar()
    inside = F.col(key).isNotNull() & (F.col(key) >= 1) & (F.col(key) <= n)
    return per_key.agg(
        (
            n
            - F.coalesce(F.sum(F.when(inside, 1).otherwise(0)), F.lit(0))
            + F.coalesce(F.sum(F.when(~F.coalesce(inside, F.lit(False)), F.col("_c")).when(F.col("_c") > 1, F.col("_c")).otherwise(0)), F.lit(0))
        ).cast("bigint").alias("violations")
    )


def _unresolved(refs: DataFrame, ref_col: str, dim: DataFrame, key: str) -> DataFrame:
    present = refs.select(F.col(ref_col).alias("_ref")).filter(F.col("_ref").isNotNull())
    keys = dim.select(F.col(key).alias("_ref")).distinct()
    return present.join(keys, "_ref", "left_anti").agg(F.count(F.lit(1)).cast("bigint").alias("violations"))


def _check(name: str, violations: DataFrame) -> DataFrame:
    return violations.select(F.lit(name).alias("check_name"), F.col("violations"))


def integrity_checks(
    bronze_flights: DataFrame, silver_flights: DataFrame, gold: dict[str, DataFrame], key_cols
) -> DataFrame:
    """Nine invariant checks of one built warehouse; ``passed`` when violations = 0."""
    fact = gold["fact_flights"]
    nb = bronze_flights.select(F.count(F.lit(1))).scalar()
    ns = silver_flights.select(F.count(F.lit(1))).scalar()
    nf = fact.select(F.count(F.lit(1))).scalar()
    one = silver_flights.sparkSession.range(1)
    dup_keys = (
        silver_flights.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("_c"))
        .agg(F.sum(F.when(F.col("_c") > 1, 1).otherwise(0)).alias("v"))
        .select(F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("violations"))
    )
    airport = gold["dim_airport"]
    refs = fact.select(F.col("origin_airport_sk").alias("_sk")).union(fact.select(F.col("dest_airport_sk").alias("_sk")))
    checks = [
        _check("bronze_ge_silver", one.select(F.greatest(ns - nb, F.lit(0)).cast("bigint").alias("violations"))),
        _check("silver_eq_fact", one.select(F.abs(ns - nf).cast("bigint").alias("violations"))),
        _check("silver_key_unique", dup_keys),
        _check("date_sk_gap_free", _gap_free_violations(gold["dim_date"], "date_sk")),
        _check("airport_sk_gap_free", _gap_free_violations(airport, "airport_sk")),
        _check("timezone_sk_gap_free", _gap_free_violations(gold["dim_timezone"], "timezone_sk")),
        _check("date_sk_resolves", _unresolved(fact, "date_sk", gold["dim_date"], "date_sk")),
        _check("airport_sk_resolves", _unresolved(refs, "_sk", airport, "airport_sk")),
        _check("timezone_sk_resolves", _unresolved(airport, "timezone_sk", gold["dim_timezone"], "timezone_sk")),
    ]
    return union_all(checks).withColumn("passed", F.col("violations") == 0)


def warehouse_integrity_check(spark: SparkSession, source: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Refresh the warehouse, then check its invariants from the stored tables."""
    from contrail.plans.silver import FLIGHT_KEY

    wh = refresh_warehouse(spark, source, warehouse)
    gold = {t: wh.read("gold", t) for t in GOLD_TABLES}
    return integrity_checks(
        wh.read("bronze", BRONZE_TABLES["flights"]), wh.read("silver", SILVER_TABLES["flights"]), gold, FLIGHT_KEY
    )
