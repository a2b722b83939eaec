"""Relink fact rows whose carrier or airport code differs from the dimension's only in padding or case."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.lookup import lookup
from contrail.plans.gold import build_dim_airport, build_dim_carrier, build_dim_date, build_dim_timezone, build_fact_flights
from contrail.plans.silver import silver_frames

_PADDING = "[ \\t\\u00A0]+"


def plain_code(code: Column) -> Column:
    """A code without spaces, tabs and no-break spaces around it, a-z as A-Z; NULL if nothing is left."""
    bare = F.translate(F.regexp_replace(code, f"^{_PADDING}|{_PADDING}$", ""), string.ascii_lowercase, string.ascii_uppercase)
    return F.when(bare != "", bare)


def unique_codes(dim: DataFrame, code: str, link: str) -> DataFrame:
    """``(plain, link)`` for every plain code that exactly one member of a dimension has."""
    named = dim.select(plain_code(F.col(code)).alias("plain"), F.col(link).alias("link")).filter(F.col("plain").isNotNull())
    return named.groupBy("plain").agg(F.count(F.lit(1)).alias("n"), F.min("link").alias("link")).filter("n = 1").drop("n")


def repair_links(fact: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """``fact`` with its missing links found by plain code, and ``repaired_links``, how many were.

    ``fact`` carries the flights' own ``carrier``, ``origin`` and ``dest``. A link that is
    there stays. A code that several members share, once plain, is not guessed at.
    """
    roles = {
        "carrier_code": ("carrier", unique_codes(carriers, "carrier_code", "carrier_code")),
        "origin_airport_sk": ("origin", unique_codes(airports, "airport_code", "airport_sk")),
        "dest_airport_sk": ("dest", unique_codes(airports, "airport_code", "airport_sk")),
    }
    out, repaired = fact, F.lit(0)
    for link, (code, codes) in roles.items():
        plain, found = f"_plain_{code}", f"_found_{code}"
        out = lookup(out.withColumn(plain, F.when(F.col(link).isNull(), plain_code(F.col(code)))), codes, {plain: "plain"}, {found: "link"}, f"_{code}_")
        repaired = repaired + F.when(F.col(found).isNotNull(), 1).otherwise(0)
    return out.withColumns({"repaired_links": repaired, **{link: F.coalesce(link, f"_found_{code}") for link, (code, _) in roles.items()}}).select(
        *fact.columns, "repaired_links"
    )


def fact_link_repair(spark: SparkSession, source: str) -> DataFrame:
    """The links of every fact row after the repair, and how many it mended."""
    silver = silver_frames(spark, source)
    carriers = build_dim_carrier(silver["airlines"])
    airports = build_dim_airport(silver["airports"], build_dim_timezone(silver["airports"]))
    fact = build_fact_flights(silver["flights"], build_dim_date(silver["flights"]), carriers, airports, keep=["carrier", "origin", "dest"])
    return repair_links(fact, carriers, airports).select("flight_key", "carrier_code", "origin_airport_sk", "dest_airport_sk", "repaired_links")
