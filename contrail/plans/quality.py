"""Data-quality audits: what cleaning drops, merges, cannot parse or cannot link."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.dates import date_from_parts, utc_date
from contrail.functions.parsing import DOUBLE_TEXT, INT_TEXT, parse_int
from contrail.functions.text import (
    MARKER_LOOKALIKES,
    NULL_MARKERS,
    flight_key_parts,
    hash_key,
    key_text,
    trim_ascii_whitespace,
    trim_spaces,
)
from contrail.operators.audit import union_all
from contrail.plans.bronze import bronze_frames
from contrail.plans.gold import build_dim_airport, build_dim_carrier, build_dim_timezone
from contrail.plans.silver import (
    FLIGHT_KEY,
    FLIGHT_TYPES,
    clean_airlines,
    clean_airports,
    date_rule_filter,
    map_airports,
    silver_flights_frame,
    typed_raw_flights,
)
from contrail.sources.raw import FLIGHT_TEXT_COLUMNS, read_raw_flights
from contrail.sources.tables import Warehouse
from contrail.sources.zones import zone_offsets


def _count_if(c: Column) -> Column:
    return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")


def _explode_candidates(df: DataFrame, columns, keep) -> DataFrame:
    """``(column_name, raw_value)`` for each listed column value that passes ``keep``.

    Candidates are filtered inside one array expression before the explode,
    so only matching values become rows.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns])
    picked = F.filter(cells, lambda s: keep(s["column_name"], s["raw_value"]))
    return df.select(F.explode(picked).alias("_c")).select("_c.column_name", "_c.raw_value")


# --- rejected rows and key collisions -----------------------------------------


def reject_reasons(bronze: DataFrame) -> DataFrame:
    """Bronze flights that the silver date filter drops, with the first failed rule."""
    y, m, d = (parse_int(F.col(c)) for c in ("year", "month", "day"))
    reason = (
        F.when(y.isNull(), "null_year")
        .when(m.isNull() | (m < 1) | (m > 12), "bad_month")
        .when(d.isNull() | (d < 1) | (d > 31), "bad_day")
    )
    return bronze.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def rejected_flights(spark: SparkSession, source: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Quarantine bronze flights dropped for date reasons; returns the quarantine table."""
    wh = warehouse or Warehouse.in_session(spark)
    wh.write(reject_reasons(bronze_frames(spark, source)["flights"]), "quarantine", "rejected_flights")
    return wh.read("quarantine", "rejected_flights")


def key_collisions(silver: DataFrame) -> DataFrame:
    """Fact hash keys produced by two or more distinct silver flight keys."""
    keys = silver.select(*FLIGHT_KEY).distinct()
    parts = flight_key_parts()
    return (
        keys.select(hash_key(parts).alias("flight_key"), key_text(parts).alias("key_text"))
        .groupBy("flight_key")
        .agg(F.first("key_text").alias("key_text"), F.count(F.lit(1)).alias("tuples"))
        .filter(F.col("tuples") >= 2)
    )


def hash_key_collisions(spark: SparkSession, source: str) -> DataFrame:
    return key_collisions(silver_flights_frame(spark, source))


# --- profiles of raw values -----------------------------------------------------


def null_profile(bronze: DataFrame) -> DataFrame:
    """Per column: rows, NULLs and distinct non-NULL values; zeros over empty input.

    Cells are counted per column and value first, so only distinct values are
    shuffled. One cell that counts for no rows keeps each column in the result.
    """
    def cells(value, n: int) -> Column:
        return F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), value(f).alias("_value"), F.lit(n).cast("bigint").alias("_n"))
            for f in bronze.schema.fields
        ])).alias("_cell")

    def text(f) -> Column:
        c = F.col(f.name)
        return (F.unix_micros(c) if f.dataType.typeName() == "timestamp" else c).cast("string")

    seeds = bronze.sparkSession.range(1).select(cells(lambda f: F.lit(None).cast("string"), 0))
    values = (
        bronze.select(cells(text, 1)).union(seeds).select("_cell.*")
        .groupBy("column_name", "_value").agg(F.sum("_n").alias("_n"))
    )
    return values.groupBy("column_name").agg(
        F.sum("_n").alias("n_rows"),
        F.sum(F.when(F.col("_value").isNull(), F.col("_n")).otherwise(0)).alias("nulls"),
        F.count("_value").alias("distinct_values"),
    )


def bronze_null_profile(spark: SparkSession, source: str) -> DataFrame:
    return null_profile(bronze_frames(spark, source)["flights"])


def marker_counts(raw: DataFrame, columns=FLIGHT_TEXT_COLUMNS) -> DataFrame:
    """Per column and raw value: each null marker and each near-miss spelling, with counts."""
    def keep(_, v):
        lookalike = F.upper(trim_ascii_whitespace(v)).isin(*MARKER_LOOKALIKES)
        return v.isin(*NULL_MARKERS) | lookalike

    cells = _explode_candidates(raw, columns, keep)
    return cells.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "column_name", "raw_value", F.col("raw_value").isin(*NULL_MARKERS).alias("is_marker"), "n_rows"
    )


def marker_inventory(spark: SparkSession, source: str) -> DataFrame:
    return marker_counts(read_raw_flights(spark, source))


def unparseable_counts(bronze: DataFrame, types=FLIGHT_TYPES) -> DataFrame:
    """Non-NULL raw values that the silver casts turn into NULL, per column, with counts."""
    pattern = {"int": INT_TEXT, "double": DOUBLE_TEXT}
    int_cols = [c for c, t in types.items() if t == "int"]
    dbl_cols = [c for c, t in types.items() if t == "double"]

    def fails(kind):
        def keep(_, v):
            text_ok = v.rlike(pattern[kind])
            if kind == "int":
                return v.isNotNull() & (~text_ok | F.trim(v).try_cast("int").isNull())
            return v.isNotNull() & (~text_ok | F.trim(v).try_cast("double").isNull())
        return keep

    cells = union_all([_explode_candidates(bronze, int_cols, fails("int")),
                       _explode_candidates(bronze, dbl_cols, fails("double"))])
    return cells.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("n_rows"))


def unparseable_values(spark: SparkSession, source: str) -> DataFrame:
    return unparseable_counts(bronze_frames(spark, source)["flights"])


# --- duplicates and redeliveries ------------------------------------------------


def typed_filtered_flights(spark: SparkSession, source: str) -> DataFrame:
    """Bronze flights cast and filtered as silver does, before deduplication."""
    return date_rule_filter(typed_raw_flights(spark, source))


def duplicate_keys(filtered: DataFrame) -> DataFrame:
    """Flight keys shared by two or more rows, with rows, distinct versions and files.

    Equal rows are counted first, so each version is one row when keys are compared.
    """
    versions = filtered.groupBy(*filtered.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy(*FLIGHT_KEY)
        .agg(
            F.sum("_copies").alias("n_rows"),
            F.count(F.lit(1)).alias("versions"),
            F.count_distinct("src_file").alias("files"),
        )
        .filter(F.col("n_rows") >= 2)
    )


def duplicate_flight_keys(spark: SparkSession, source: str) -> DataFrame:
    return duplicate_keys(typed_filtered_flights(spark, source))


def redelivery_changes(filtered: DataFrame) -> DataFrame:
    """Keys delivered in two or more files: arrival delay in the first and the last file."""
    first = F.min(F.struct(F.col("file_time"), F.col("arr_delay")))
    last = F.max(F.struct(F.col("file_time"), F.col("arr_delay")))
    agg = (
        filtered.groupBy(*FLIGHT_KEY)
        .agg(F.min("file_time").alias("_from"), F.max("file_time").alias("_to"), first.alias("_first"), last.alias("_last"))
        .filter(F.col("_from") < F.col("_to"))
    )
    return agg.select(
        *FLIGHT_KEY,
        F.col("_first.file_time").alias("first_file_time"),
        F.col("_last.file_time").alias("last_file_time"),
        F.col("_first.arr_delay").alias("first_arr_delay"),
        F.col("_last.arr_delay").alias("last_arr_delay"),
        (~F.col("_first.arr_delay").eqNullSafe(F.col("_last.arr_delay"))).alias("changed"),
    )


def redelivered_flight_changes(spark: SparkSession, source: str) -> DataFrame:
    return redelivery_changes(typed_filtered_flights(spark, source))


def late_delivery(typed: DataFrame) -> DataFrame:
    """Per drop file: rows, rows older than the day before arrival, worst lateness, undated rows."""
    fdate = date_from_parts(F.col("year"), F.col("month"), F.col("day"))
    gap = F.datediff(utc_date(F.col("file_time")), fdate)
    late = gap > 1
    return typed.groupBy("src_file").agg(
        F.max("file_time").alias("file_time"),
        F.count(F.lit(1)).alias("n_rows"),
        _count_if(late).alias("late_rows"),
        F.max(F.when(late, gap)).cast("int").alias("max_days_late"),
        _count_if(fdate.isNull()).alias("undated_rows"),
    )


def late_rows_by_drop(spark: SparkSession, source: str) -> DataFrame:
    return late_delivery(typed_raw_flights(spark, source))


# --- links to dimensions ----------------------------------------------------------


def orphan_code_counts(silver: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Per role and code: silver flights whose code matches no dimension member exactly.

    Codes are counted first, so only distinct codes meet the dimensions.
    """
    roles = F.array(
        *[F.struct(F.lit(r).alias("role"), F.col(r).alias("code")) for r in ("carrier", "origin", "dest")]
    )
    counts = (
        silver.select(F.explode(roles).alias("r"))
        .select("r.role", "r.code")
        .filter(F.col("code").isNotNull())
        .groupBy("role", "code")
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    members = union_all(
        [
            carriers.select(F.lit("carrier").alias("role"), F.col("carrier_code").alias("code")),
            airports.select(F.lit("origin").alias("role"), F.col("airport_code").alias("code")),
            airports.select(F.lit("dest").alias("role"), F.col("airport_code").alias("code")),
        ]
    ).filter(F.col("code").isNotNull())
    return counts.join(members, ["role", "code"], "left_anti")


def orphan_codes(spark: SparkSession, source: str) -> DataFrame:
    b = bronze_frames(spark, source)
    airports = clean_airports(b["airports"])
    dim_airport = build_dim_airport(airports, build_dim_timezone(airports))
    return orphan_code_counts(silver_flights_frame(spark, source), build_dim_carrier(clean_airlines(b["airlines"])), dim_airport)


def impossible_date_counts(silver: DataFrame) -> DataFrame:
    """Date parts inside the range checks that name no real calendar date."""
    return (
        silver.filter(date_from_parts(F.col("year"), F.col("month"), F.col("day")).isNull())
        .groupBy("year", "month", "day")
        .agg(F.count(F.lit(1)).alias("flights"))
    )


def impossible_dates(spark: SparkSession, source: str) -> DataFrame:
    return impossible_date_counts(silver_flights_frame(spark, source))


# --- lookup conflicts -------------------------------------------------------------


def airline_conflicts(bronze_airlines: DataFrame) -> DataFrame:
    """Trimmed codes carrying two or more distinct trimmed names (NULL counts as a name)."""
    t = bronze_airlines.select(trim_spaces(F.col("carrier")).alias("carrier"), trim_spaces(F.col("name")).alias("name"))
    per_name = t.groupBy("carrier", "name").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_name.groupBy("carrier")
        .agg(
            F.count(F.lit(1)).alias("_names"),
            F.array_sort(F.collect_list("name")).alias("names"),
            F.sum("_n").alias("n_rows"),
        )
        .filter(F.col("_names") >= 2)
        .select("carrier", "names", "n_rows")
    )


def airline_name_conflicts(spark: SparkSession, source: str) -> DataFrame:
    return airline_conflicts(bronze_frames(spark, source)["airlines"])


AIRPORT_ATTRIBUTES = ["airport_name", "timezone_num", "timezone_name", "lat", "lon", "alt"]


def airport_attribute_conflicts(bronze_airports: DataFrame) -> DataFrame:
    """Codes whose raw rows disagree on any silver attribute (NULL equal to NULL)."""
    mapped = map_airports(bronze_airports).filter(F.col("faa").isNotNull())
    return (
        mapped.groupBy("faa")
        .agg(
            F.count_distinct(F.struct(*AIRPORT_ATTRIBUTES)).alias("versions"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .filter(F.col("versions") >= 2)
    )


def airport_conflicts(spark: SparkSession, source: str) -> DataFrame:
    return airport_attribute_conflicts(bronze_frames(spark, source)["airports"])


def zone_issues(airports: DataFrame, zones: DataFrame) -> DataFrame:
    """Airports whose zone number disagrees with their zone name's standard offset, or whose name is unusable."""
    z = F.broadcast(zones)
    joined = airports.join(z, airports["timezone_name"] == z["zone_name"], "left")
    name, num, off = F.col("timezone_name"), F.col("timezone_num"), F.col("zone_offset_hours")
    valid = F.col("zone_name").isNotNull()
    issue = (
        F.when(name.isNull() & num.isNull(), "missing")
        .when(~valid, "invalid_name")
        .when(num.isNull() | (num.cast("double") != off), "offset_mismatch")
    )
    return joined.select("faa", name, num, off.alias("zone_offset_hours"), issue.alias("issue")).filter(
        F.col("issue").isNotNull()
    )


def timezone_consistency_check(spark: SparkSession, source: str) -> DataFrame:
    airports = clean_airports(bronze_frames(spark, source)["airports"])
    return zone_issues(airports, zone_offsets(spark))
