"""Refreshes that readers see only once they have passed validation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans.bronze import publish_bronze
from contrail.plans.gold import GOLD_TABLES, publish_gold
from contrail.plans.silver import SILVER_TABLES
from contrail.plans.warehouse import publish_silver
from contrail.sources.tables import Warehouse, qualified, table_exists

#: Share of its published rows that every gold table must keep.
LEAST_SHARE = 0.9


def _log(warehouse: Warehouse) -> str:
    return warehouse.path("guarded", "published")


def read_published(spark: SparkSession, warehouse: Warehouse) -> dict[str, DataFrame] | None:
    """All gold tables of the version published last, or None before the first."""
    if not table_exists(spark, _log(warehouse)):
        return None
    newest = spark.read.parquet(_log(warehouse)).orderBy(F.desc("refresh_number")).first()
    return {t: spark.table(qualified(newest["namespace"], t)) for t in GOLD_TABLES}


def _sizes(tables: Mapping[str, DataFrame] | None) -> dict[str, int]:
    return {t: df.count() for t, df in (tables or {}).items()}


def guarded_refresh(
    spark: SparkSession, bronze: Mapping[str, DataFrame], warehouse: Warehouse, refresh_number: int, least_share: float = LEAST_SHARE,
) -> DataFrame:
    """Build all tables from ``bronze`` apart from the published ones, and publish them if they are sound.

    They are if the fact has a row for each silver flight, no silver flight lacks a year,
    month or day, and no gold table has fewer than ``least_share`` of its published rows.
    One appended log entry publishes all gold tables at once; without it readers keep the
    version before, and a refresh that stops midway leaves none. Refresh numbers ascend.

    Returns a row per gold table: rows built, whether it shrank too far, whether the refresh
    was published, and the rows that readers find now.
    """
    built = Warehouse.separate(spark, warehouse.fmt)
    publish_bronze(built, bronze)
    publish_silver(built)
    publish_gold(built)
    new = _sizes({t: built.read("gold", t) for t in GOLD_TABLES})
    before = _sizes(read_published(spark, warehouse))
    shrunk = {t: new[t] < least_share * before.get(t, 0) for t in GOLD_TABLES}

    dateless = F.greatest(*(F.col(c).isNull() for c in ("year", "month", "day")))
    flights = built.read("silver", SILVER_TABLES["flights"])
    silver, undated = flights.agg(F.count(F.lit(1)), F.count(F.when(dateless, 1))).first()
    published = silver == new["fact_flights"] and not undated and not any(shrunk.values())
    if published:
        entry = [(refresh_number, built.namespace("gold"))]
        spark.createDataFrame(entry, "refresh_number int, namespace string").coalesce(1).write.mode("append").parquet(_log(warehouse))
    visible = new if published else before
    return spark.createDataFrame(
        [(refresh_number, t, new[t], shrunk[t], published, visible.get(t, 0)) for t in GOLD_TABLES],
        "refresh_number int, table_name string, new_rows bigint, shrunk boolean, published boolean, visible_rows bigint",
    )
