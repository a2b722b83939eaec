"""Gold tables that users define as SQL text over the warehouse's tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from contrail.plans.gold import GOLD_TABLES
from contrail.plans.silver import SILVER_TABLES
from contrail.plans.warehouse import refresh_warehouse
from contrail.sources.tables import Warehouse, replace_table_as

ROUTE_TRAFFIC = """
SELECT o.airport_code AS origin_code, d.airport_code AS dest_code, COUNT(*) AS flights
FROM fact_flights f
LEFT JOIN dim_airport o ON f.origin_airport_sk = o.airport_sk
LEFT JOIN dim_airport d ON f.dest_airport_sk = d.airport_sk
GROUP BY o.airport_code, d.airport_code
"""

AIRPORT_BALANCE = """
SELECT airport_code, SUM(departures) AS departures, SUM(arrivals) AS arrivals
FROM (
  SELECT origin_code AS airport_code, flights AS departures, 0 AS arrivals FROM route_traffic
  UNION ALL
  SELECT dest_code, 0, flights FROM route_traffic
)
GROUP BY airport_code
"""


def define_tables(warehouse: Warehouse, definitions: Sequence[tuple[str, str]]) -> dict[str, DataFrame]:
    """Store the result of each ``(table name, SQL text)`` as a gold table, in order; return them by name.

    A query names silver and gold tables, and tables defined before it, without their
    namespace. Names resolve in a session of their own, so the caller's views neither
    change nor take part. A definition cannot take the name of a table it may read.
    """
    session = warehouse.spark.newSession()
    built_in = {**{t: "silver" for t in SILVER_TABLES.values()}, **{t: "gold" for t in GOLD_TABLES}}
    for table, layer in built_in.items():
        session.table(warehouse.name(layer, table)).createOrReplaceTempView(table)
    out = {}
    for table, query in definitions:
        if table.lower() in built_in or table in out:
            raise ValueError(f"{table} is already a table of this warehouse")
        name = warehouse.name("gold", table)
        replace_table_as(session, name, query, warehouse.fmt)
        session.table(name).createOrReplaceTempView(table)
        out[table] = warehouse.read("gold", table)
    return out


def sql_defined_tables(spark: SparkSession, source: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Refresh the warehouse and add the traffic of its routes and the departures and arrivals of its airports."""
    wh = refresh_warehouse(spark, source, warehouse or Warehouse.separate(spark))
    return define_tables(wh, [("route_traffic", ROUTE_TRAFFIC), ("airport_balance", AIRPORT_BALANCE)])["airport_balance"]
