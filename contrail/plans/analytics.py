"""Analyses over silver flights and the gold star.

Every analysis groups first and windows only over the grouped rows, so a
window partition holds at most one row per day, carrier or bucket of its
group, never raw flights. Codes compare as exact text: padded or lower-case
codes are their own groups and a NULL code is a group unless stated.
NULL and NaN measures are missing and left out of means, sums and quantiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.dates import clock_minutes, date_from_parts, iso_weekday, quarter_of_month
from contrail.functions.geo import great_circle_miles
from contrail.functions.parsing import finite, missing, present
from contrail.operators.keys import add_surrogate_key_distributed
from contrail.operators.lookup import lookup
from contrail.plans.gold import gold_frames
from contrail.plans.silver import clean_airports, silver_flights_frame
from contrail.plans.bronze import bronze_frames

ON_TIME_MINUTES = 15


def _count_if(c: Column) -> Column:
    return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")


def with_flight_date(silver: DataFrame) -> DataFrame:
    """Silver flights with their real date; impossible dates are left out."""
    return silver.withColumn(
        "flight_date", date_from_parts(F.col("year"), F.col("month"), F.col("day"))
    ).filter(F.col("flight_date").isNotNull())


def _rated() -> Column:
    return ~missing(F.col("arr_delay"))


def _on_time() -> Column:
    return _rated() & (F.col("arr_delay") <= ON_TIME_MINUTES)


# --- delays ---------------------------------------------------------------------


def monthly_carrier_delays(silver: DataFrame) -> DataFrame:
    """Per (carrier, year, month): flights, mean delays and on-time share of rated flights."""
    g = silver.groupBy("carrier", "year", "month").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg(present(F.col("dep_delay"))).alias("avg_dep_delay"),
        F.avg(present(F.col("arr_delay"))).alias("avg_arr_delay"),
        _count_if(_rated()).alias("rated"),
        _count_if(_on_time()).alias("_on_time"),
    )
    return g.select(
        "carrier", "year", "month", "flights", "avg_dep_delay", "avg_arr_delay", "rated",
        F.when(F.col("rated") > 0, F.col("_on_time") / F.col("rated")).alias("on_time_share"),
    )


def carrier_monthly_delays(spark: SparkSession, source: str) -> DataFrame:
    return monthly_carrier_delays(silver_flights_frame(spark, source))


def route_performance(silver: DataFrame) -> DataFrame:
    """Per directed (origin, dest): flights, rated, on time, on-time share and mean arrival delay."""
    g = silver.groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("flights"),
        _count_if(_rated()).alias("rated"),
        _count_if(_on_time()).alias("on_time"),
        F.avg(present(F.col("arr_delay"))).alias("avg_arr_delay"),
    )
    return g.select(
        "origin", "dest", "flights", "rated", "on_time",
        F.when(F.col("rated") > 0, F.col("on_time") / F.col("rated")).alias("on_time_share"),
        "avg_arr_delay",
    )


def route_on_time_rate(spark: SparkSession, source: str) -> DataFrame:
    return route_performance(silver_flights_frame(spark, source))


def arrival_delay_bucket(d: Column) -> Column:
    """Fixed arrival-delay buckets; NULL and NaN are 'missing', infinities fall outermost."""
    return (
        F.when(missing(d), "missing")
        .when(d < 0, "early")
        .when(d <= 15, "on_time")
        .when(d <= 60, "late_16_60")
        .when(d <= 180, "late_61_180")
        .otherwise("late_over_180")
    )


def monthly_delay_histogram(silver: DataFrame) -> DataFrame:
    """Per (year, month, bucket): flights and their share of the month."""
    g = silver.groupBy("year", "month", arrival_delay_bucket(F.col("arr_delay")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("flights")
    )
    month = Window.partitionBy("year", "month")
    return g.withColumn("share", F.col("flights") / F.sum("flights").over(month))


def delay_histogram_by_month(spark: SparkSession, source: str) -> DataFrame:
    return monthly_delay_histogram(silver_flights_frame(spark, source))


def exact_delay_quantiles(silver: DataFrame) -> DataFrame:
    """Per origin: count and lower nearest-rank median and 90th percentile of dep_delay.

    ``percentile_disc`` keeps a value -> count map per group and merges it
    across tasks, so memory grows with distinct delay values, not flights.
    """
    g = silver.withColumn("_d", present(F.col("dep_delay"))).groupBy("origin").agg(
        F.count("_d").alias("n"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _d)").alias("p50_dep_delay"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY _d)").alias("p90_dep_delay"),
    )
    return g.select("origin", "n", F.col("p50_dep_delay").cast("double"), F.col("p90_dep_delay").cast("double"))


def delay_quantiles_by_origin(spark: SparkSession, source: str) -> DataFrame:
    return exact_delay_quantiles(silver_flights_frame(spark, source))


def worst_arrivals(silver: DataFrame, k: int = 3) -> DataFrame:
    """Per (origin, flight_date): flights ranked by arrival delay, all with rank <= k (ties kept).

    Spark plans a rank filter as a per-task top-k before the shuffle, so a
    busy airport-day sends at most k tied groups per task.
    """
    f = with_flight_date(silver).filter(finite(F.col("arr_delay")) & F.col("origin").isNotNull())
    w = Window.partitionBy("origin", "flight_date").orderBy(F.col("arr_delay").desc())
    ranked = f.withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= k)
    return ranked.select("origin", "flight_date", F.col("rank").cast("int"), "carrier", "flight", "dest", "arr_delay")


def worst_delays_per_airport_day(spark: SparkSession, source: str) -> DataFrame:
    return worst_arrivals(silver_flights_frame(spark, source))


def trailing_origin_delay(silver: DataFrame, days: int = 7) -> DataFrame:
    """Per (origin, flight_date): flights and mean dep_delay over the trailing ``days`` calendar days."""
    daily = with_flight_date(silver).groupBy("origin", "flight_date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(present(F.col("dep_delay"))).alias("_s"),
        F.count(present(F.col("dep_delay"))).alias("_c"),
    )
    w = Window.partitionBy("origin").orderBy(F.unix_date("flight_date")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "origin",
        "flight_date",
        F.sum("_n").over(w).cast("bigint").alias("window_flights"),
        (F.sum("_s").over(w) / F.sum("_c").over(w)).alias("avg_dep_delay_7d"),
    )


def rolling_7day_airport_delay(spark: SparkSession, source: str) -> DataFrame:
    return trailing_origin_delay(silver_flights_frame(spark, source))


def weekday_profile(gold: dict[str, DataFrame]) -> DataFrame:
    """Per ISO weekday with a flight: name, weekend flag, flights and mean arrival delay."""
    fact = gold["fact_flights"].filter(F.col("date_sk").isNotNull())
    with_dow = lookup(fact, gold["dim_date"], {"date_sk": "date_sk"}, {"day_of_week_num": "day_of_week_num"})
    g = with_dow.filter(F.col("day_of_week_num").isNotNull()).groupBy("day_of_week_num").agg(
        F.count(F.lit(1)).alias("flights"), F.avg(present(F.col("arr_delay"))).alias("avg_arr_delay")
    )
    named = lookup(g, gold["dim_day_of_week"], {"day_of_week_num": "day_of_week_num"},
                   {"day_name": "day_name", "is_weekend": "is_weekend"})
    return named.select("day_of_week_num", "day_name", "is_weekend", "flights", "avg_arr_delay")


def weekday_delay_profile(spark: SparkSession, source: str) -> DataFrame:
    return weekday_profile(gold_frames(spark, source))


def monthly_on_time_rank(silver: DataFrame) -> DataFrame:
    """Carriers ranked within each (year, month) by on-time share, dense, best first."""
    g = silver.filter(F.col("carrier").isNotNull() & _rated()).groupBy("year", "month", "carrier").agg(
        F.count(F.lit(1)).alias("rated"), _count_if(_on_time()).alias("_on")
    )
    g = g.withColumn("on_time_share", F.col("_on") / F.col("rated"))
    w = Window.partitionBy("year", "month").orderBy(F.col("on_time_share").desc())
    return g.select("year", "month", "carrier", "rated", "on_time_share", F.dense_rank().over(w).cast("int").alias("rank"))


def carrier_monthly_rank(spark: SparkSession, source: str) -> DataFrame:
    return monthly_on_time_rank(silver_flights_frame(spark, source))


# --- traffic --------------------------------------------------------------------


def busiest_routes(silver: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` directed routes with most flights; ties by origin then dest; rank 1..n."""
    g = silver.filter(F.col("origin").isNotNull() & F.col("dest").isNotNull()).groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("flights")
    )
    order = [F.col("flights").desc(), F.col("origin").asc(), F.col("dest").asc()]
    top = g.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "origin", "dest", "flights")


def top_routes(spark: SparkSession, source: str) -> DataFrame:
    return busiest_routes(silver_flights_frame(spark, source))


def daily_departures(silver: DataFrame) -> DataFrame:
    """Per (origin, flight_date): scheduled, operated and cancelled (NULL dep_time) flights."""
    g = with_flight_date(silver).groupBy("origin", "flight_date").agg(
        F.count(F.lit(1)).alias("scheduled"), _count_if(F.col("dep_time").isNull()).alias("cancelled")
    )
    return g.select("origin", "flight_date", "scheduled", (F.col("scheduled") - F.col("cancelled")).alias("operated"), "cancelled")


def airport_daily_departures(spark: SparkSession, source: str) -> DataFrame:
    return daily_departures(silver_flights_frame(spark, source))


def daily_cancellations(silver: DataFrame) -> DataFrame:
    """Per (carrier, flight_date): flights, cancelled flights and the cancellation rate."""
    g = with_flight_date(silver).groupBy("carrier", "flight_date").agg(
        F.count(F.lit(1)).alias("flights"), _count_if(F.col("dep_time").isNull()).alias("cancelled")
    )
    return g.withColumn("cancel_rate", F.col("cancelled") / F.col("flights"))


def cancellations_by_carrier_day(spark: SparkSession, source: str) -> DataFrame:
    return daily_cancellations(silver_flights_frame(spark, source))


def year_over_year(silver: DataFrame) -> DataFrame:
    """Monthly flights per carrier beside the same month a year earlier (NULL carrier included)."""
    g = silver.groupBy("carrier", "year", "month").agg(F.count(F.lit(1)).alias("flights"))
    prev = g.select(
        F.col("carrier").alias("_c"), (F.col("year").cast("bigint") + 1).alias("_y"), F.col("month").alias("_m"),
        F.col("flights").alias("prev_year_flights"),
    )
    cond = g["carrier"].eqNullSafe(prev["_c"]) & (g["year"] == prev["_y"]) & (g["month"] == prev["_m"])
    j = g.join(prev, cond, "left")
    return j.select(
        "carrier", "year", "month", "flights", "prev_year_flights",
        (F.col("flights") / F.col("prev_year_flights") - 1).alias("growth"),
    )


def carrier_yoy_growth(spark: SparkSession, source: str) -> DataFrame:
    return year_over_year(silver_flights_frame(spark, source))


def quarter_rollup(silver: DataFrame) -> DataFrame:
    """Flights and distance at (carrier, year, quarter), (carrier, year), (year) and total."""
    f = silver.withColumn("quarter", quarter_of_month(F.col("month")))
    g = f.groupingSets(
        [["carrier", "year", "quarter"], ["carrier", "year"], ["year"], []],
        "carrier", "year", "quarter",
    ).agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum(present(F.col("distance"))).alias("total_distance"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "carrier_year_quarter")
        .when(F.col("_gid") == 1, "carrier_year")
        .when(F.col("_gid") == 5, "year")
        .otherwise("total")
    )
    return g.select(level.alias("level"), "carrier", "year", F.col("quarter").cast("int"), "flights", "total_distance")


def carrier_quarter_rollup(spark: SparkSession, source: str) -> DataFrame:
    return quarter_rollup(silver_flights_frame(spark, source))


def origin_carrier_month(silver: DataFrame) -> DataFrame:
    """Flight counts for all 8 grouping sets of (origin, carrier, month), with the 3-bit grouping id."""
    g = silver.cube("origin", "carrier", "month").agg(
        F.grouping_id().alias("grouping_id"), F.count(F.lit(1)).alias("flights")
    )
    return g.select(F.col("grouping_id").cast("int"), "origin", "carrier", "month", "flights")


def origin_carrier_month_cube(spark: SparkSession, source: str) -> DataFrame:
    return origin_carrier_month(silver_flights_frame(spark, source))


def monthly_tails(silver: DataFrame) -> DataFrame:
    """Per (carrier, year, month): flights and exact distinct non-NULL tail numbers."""
    return silver.groupBy("carrier", "year", "month").agg(
        F.count(F.lit(1)).alias("flights"), F.count_distinct("tailnum").alias("tails")
    )


def distinct_tails_by_carrier(spark: SparkSession, source: str) -> DataFrame:
    return monthly_tails(silver_flights_frame(spark, source))


def carrier_shares(silver: DataFrame) -> DataFrame:
    """Each carrier's share of an origin's departures, and the origin's concentration index."""
    g = silver.filter(F.col("origin").isNotNull()).groupBy("origin", "carrier").agg(F.count(F.lit(1)).alias("flights"))
    origin = Window.partitionBy("origin")
    shared = g.withColumn("share", F.col("flights") / F.sum("flights").over(origin))
    return shared.withColumn("origin_hhi", F.sum(F.col("share") * F.col("share")).over(origin))


def carrier_share_by_airport(spark: SparkSession, source: str) -> DataFrame:
    return carrier_shares(silver_flights_frame(spark, source))


def flight_number_stats(silver: DataFrame) -> DataFrame:
    """Per (carrier, flight): flights, distinct real dates, cancellations and mean arrival delay."""
    f = silver.filter(F.col("carrier").isNotNull() & F.col("flight").isNotNull())
    fdate = date_from_parts(F.col("year"), F.col("month"), F.col("day"))
    return f.groupBy("carrier", "flight").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_distinct(fdate).alias("days"),
        _count_if(F.col("dep_time").isNull()).alias("cancelled"),
        F.avg(present(F.col("arr_delay"))).alias("avg_arr_delay"),
    )


def flight_number_reliability(spark: SparkSession, source: str) -> DataFrame:
    return flight_number_stats(silver_flights_frame(spark, source))


def full_calendar(silver: DataFrame) -> DataFrame:
    """Every day from the first to the last real flight date, keyed in order, with a flights flag.

    The key is the day offset from the first date, so no window is needed;
    the one generated row list is as long as the calendar span.
    """
    dated = with_flight_date(silver)
    flown = dated.select("flight_date").distinct().withColumn("has_flights", F.lit(True))
    span = dated.agg(F.min("flight_date").alias("lo"), F.max("flight_date").alias("hi")).filter(F.col("lo").isNotNull())
    days = span.select(F.col("lo"), F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("calendar_date"))
    d = F.col("calendar_date")
    cal = days.join(flown, days["calendar_date"] == flown["flight_date"], "left")
    return cal.select(
        (F.datediff(d, F.col("lo")) + 1).cast("int").alias("date_sk"),
        d,
        F.year(d).alias("year_num"),
        F.month(d).alias("month_num"),
        F.dayofmonth(d).alias("day_num"),
        iso_weekday(d).cast("int").alias("day_of_week_num"),
        F.quarter(d).alias("quarter_num"),
        F.coalesce(F.col("has_flights"), F.lit(False)).alias("has_flights"),
    )


def calendar_dimension_full(spark: SparkSession, source: str) -> DataFrame:
    return full_calendar(silver_flights_frame(spark, source))


def fact_surrogate_keys(fact: DataFrame) -> DataFrame:
    """Every distinct fact hash key with a gap-free rank in text order, at any size."""
    return add_surrogate_key_distributed(fact, ["flight_key"], "flight_sk")


def flight_surrogate_keys(spark: SparkSession, source: str) -> DataFrame:
    return fact_surrogate_keys(gold_frames(spark, source)["fact_flights"])


# --- aircraft and airports ------------------------------------------------------


def tail_day_utilization(silver: DataFrame) -> DataFrame:
    """Per (tailnum, flight_date): legs, operated legs, air minutes and distinct airports touched.

    Each leg becomes an origin row carrying its measures and a dest row
    carrying none, so one aggregate with a single distinct count does all.
    """
    f = with_flight_date(silver).filter(F.col("tailnum").isNotNull())
    ends = F.array(
        F.struct(F.lit(True).alias("leg"), F.col("origin").alias("code")),
        F.struct(F.lit(False).alias("leg"), F.col("dest").alias("code")),
    )
    e = f.select("tailnum", "flight_date", "dep_time", "air_time", F.explode(ends).alias("_e"))
    leg = F.col("_e.leg")
    return e.groupBy("tailnum", "flight_date").agg(
        _count_if(leg).alias("legs"),
        _count_if(leg & F.col("dep_time").isNotNull()).alias("operated_legs"),
        F.sum(F.when(leg, present(F.col("air_time")))).alias("air_minutes"),
        F.count_distinct(F.col("_e.code")).alias("airports"),
    )


def aircraft_daily_utilization(spark: SparkSession, source: str) -> DataFrame:
    return tail_day_utilization(silver_flights_frame(spark, source))


def route_distance_check(silver: DataFrame, airports: DataFrame) -> DataFrame:
    """Reported route distances beside the great-circle distance of the airports' coordinates.

    Routes are aggregated first (|d - gc| is largest at the smallest or the
    largest reported d), so only one row per route meets the airport table.
    """
    dist = F.when(finite(F.col("distance")), F.col("distance"))
    routes = silver.groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("flights"), F.min(dist).alias("min_distance"), F.max(dist).alias("max_distance")
    )
    coords = airports.filter(finite(F.col("lat")) & finite(F.col("lon"))).select("faa", "lat", "lon")
    o = coords.select(F.col("faa").alias("_o"), F.col("lat").alias("_olat"), F.col("lon").alias("_olon"))
    d = coords.select(F.col("faa").alias("_d"), F.col("lat").alias("_dlat"), F.col("lon").alias("_dlon"))
    j = routes.join(o, routes["origin"] == o["_o"]).join(d, routes["dest"] == d["_d"])
    gc = great_circle_miles(F.col("_olat"), F.col("_olon"), F.col("_dlat"), F.col("_dlon"))
    j = j.withColumn("great_circle_miles", gc)
    worst = F.greatest(F.abs(F.col("min_distance") - gc), F.abs(F.col("max_distance") - gc))
    return j.select(
        "origin", "dest", "flights", "min_distance", "max_distance", "great_circle_miles",
        F.when(gc != 0, worst / gc).alias("max_rel_error"),
    )


def great_circle_distance_check(spark: SparkSession, source: str) -> DataFrame:
    airports = clean_airports(bronze_frames(spark, source)["airports"])
    return route_distance_check(silver_flights_frame(spark, source), airports)


def busiest_origin(silver: DataFrame) -> Column:
    """The origin with the most flights (ties: smallest code), as a scalar subquery."""
    counts = silver.filter(F.col("origin").isNotNull()).groupBy("origin").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("origin").asc()).limit(1).select("origin").scalar()


def hub_connection_counts(silver: DataFrame, min_gap: int = 45, max_gap: int = 180) -> DataFrame:
    """Same-carrier inbound-then-outbound pairs at the busiest hub, per (carrier, flight_date).

    Pairs are counted, never formed: arrivals and departures are counted
    per minute of the day, and a range window over minutes sums, for each
    departure minute, the arrivals ``min_gap``..``max_gap`` minutes earlier.
    A window partition holds at most two rows per minute of one day.
    """
    hub = busiest_origin(silver)
    f = with_flight_date(silver).filter(F.col("carrier").isNotNull() & F.col("dep_time").isNotNull())
    inbound = f.filter(F.col("dest") == hub).groupBy("carrier", "flight_date", clock_minutes(F.col("sched_arr_time")).alias("minute")).agg(
        F.count(F.lit(1)).alias("_in"))
    outbound = f.filter(F.col("origin") == hub).groupBy("carrier", "flight_date", clock_minutes(F.col("sched_dep_time")).alias("minute")).agg(
        F.count(F.lit(1)).alias("_out"))
    events = inbound.withColumn("_out", F.lit(0).cast("bigint")).unionByName(
        outbound.withColumn("_in", F.lit(0).cast("bigint"))
    ).filter(F.col("minute").isNotNull())
    w = Window.partitionBy("carrier", "flight_date").orderBy("minute").rangeBetween(-max_gap, -min_gap)
    paired = events.withColumn("_pairs", F.col("_out") * F.coalesce(F.sum("_in").over(w), F.lit(0)))
    g = paired.groupBy("carrier", "flight_date").agg(F.sum("_pairs").cast("bigint").alias("connections"))
    return g.filter(F.col("connections") > 0).select(hub.alias("hub"), "carrier", "flight_date", "connections")


def hub_connections(spark: SparkSession, source: str) -> DataFrame:
    return hub_connection_counts(silver_flights_frame(spark, source))
