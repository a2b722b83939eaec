"""Cleaning operators: null markers, typing, renaming, filters and deduplication."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from contrail.functions.parsing import parse_as
from contrail.functions.text import NULL_MARKERS, null_if_marker


def normalize_nulls(df: DataFrame, markers: Sequence[str] = NULL_MARKERS) -> DataFrame:
    """Turn whole-value null markers into NULL in every string column.

    Matching is exact and case-sensitive, before any trimming, so ' NA ' or
    'na' stay as they are. Other columns pass through untouched.
    """
    exprs = [
        null_if_marker(F.col(f.name), markers).alias(f.name)
        if isinstance(f.dataType, StringType)
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*exprs)


def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Parse the named text columns as ``int`` or ``double`` in place; others pass through.

    Unparseable text becomes NULL, or raises with ``strict=True``.
    """
    return df.withColumns({name: parse_as(F.col(name), t, strict) for name, t in types.items()})


def select_renamed(df: DataFrame, mapping: Mapping[str, Column | str]) -> DataFrame:
    """Keep, order and rename columns: ``{new_name: column or expression}``."""
    return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()])


def add_constants(df: DataFrame, constants: Mapping[str, tuple[object, str]]) -> DataFrame:
    """Add literal columns, ``{name: (value, type)}``; a None value gives a typed NULL."""
    return df.withColumns({k: F.lit(v).cast(t) for k, (v, t) in constants.items()})


def require_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows in which all listed columns are non-NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def require_between(df: DataFrame, bounds: Mapping[str, tuple[object, object]]) -> DataFrame:
    """Keep rows inside all inclusive ranges; a NULL value fails its range."""
    cond = F.lit(True)
    for c, (lo, hi) in bounds.items():
        cond = cond & F.col(c).between(lo, hi)
    return df.filter(F.coalesce(cond, F.lit(False)))


def deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] | None = None,
    keep: str = "max",
) -> DataFrame:
    """One whole row per key (NULL keys count as equal), chosen deterministically.

    The survivor is the row whose ``order_by`` columns (default: all non-key
    columns in schema order) are largest (``keep="max"``) or smallest
    (``keep="min"``) in Spark's struct ordering. The choice does not depend on
    input order or partitioning. It is a plain grouped aggregate, so Spark
    combines rows map-side before the shuffle and a hot key cannot pile up
    in one task.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order = list(order_by) if order_by is not None else rest
    payload = order + [c for c in rest if c not in order]
    if not payload:
        return df.select(*keys).distinct()
    pick = F.max if keep == "max" else F.min
    packed = F.struct(*[F.col(c).alias(f"_{i}") for i, c in enumerate(payload)])
    agg = df.groupBy(*keys).agg(pick(packed).alias("_row"))
    return agg.select(
        *[F.col(c) for c in keys],
        *[F.col(f"_row._{payload.index(c)}").alias(c) for c in rest],
    ).select(*df.columns)
