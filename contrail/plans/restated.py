"""Monthly figures as first reported and as they stand now."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans.delay_causes import finite_delays, version_order
from contrail.plans.silver import FLIGHT_KEY, date_rule_filter, typed_raw_flights

#: Day of the following month on which a month is reported, at 00:00 UTC.
REPORT_DAY = 5


def report_time(day: int = REPORT_DAY) -> Column:
    """When the month of a flight is reported; NULL for years that no calendar has."""
    months = F.col("year").cast("bigint") * 12 + F.col("month")
    year, month = F.floor(months / 12).try_cast("int"), (F.pmod(months, F.lit(12)) + 1).cast("int")
    return F.try_make_timestamp(year, month, F.lit(day), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def restated_months(typed: DataFrame, day: int = REPORT_DAY) -> DataFrame:
    """Flights and mean arrival delay per carrier and month, as reported and now, and what changed between.

    Both versions of a flight come from one grouping by key. A flight whose rows all
    arrived after the report is an added one.
    """
    known = F.col("file_time") < report_time(day)
    versions = finite_delays(typed).groupBy(*FLIGHT_KEY).agg(
        F.min(version_order())["arr_delay"].alias("now"),
        F.min(F.when(known, version_order())).alias("_reported"),
    )
    reported, then = F.col("_reported").isNotNull(), F.col("_reported.arr_delay")
    count = lambda condition: F.count(F.when(condition, 1))
    return versions.groupBy("carrier", "year", "month").agg(
        count(reported).alias("reported_flights"),
        count(~reported).alias("added_flights"),
        count(reported & ~then.eqNullSafe(F.col("now"))).alias("corrected_flights"),
        F.avg(then).alias("reported_arr_delay"),
        F.avg("now").alias("current_arr_delay"),
    )


def restated_monthly_figures(spark: SparkSession, source: str) -> DataFrame:
    """How each carrier's monthly figures moved after they were first reported."""
    return restated_months(date_rule_filter(typed_raw_flights(spark, source)))
