"""Dimension lookups and dimension-member extraction.

Every lookup is a left outer equi-join to a side that is unique on its key,
so the left row count is preserved. No broadcast is forced: Spark broadcasts
a dimension when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``
and otherwise shuffles, and adaptive execution revises the choice at run time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _prefixed(dim: DataFrame, prefix: str) -> DataFrame:
    return dim.select(*[F.col(c).alias(f"{prefix}{c}") for c in dim.columns])


def lookup(
    df: DataFrame,
    dim: DataFrame,
    on: Mapping[str, str],
    take: Mapping[str, str],
    prefix: str = "_d_",
) -> DataFrame:
    """Add ``take`` columns (``{new_name: dim_column}``) by matching ``on`` (``{df_col: dim_col}``).

    An unmatched or NULL key gives NULLs.
    """
    d = _prefixed(dim.select(*sorted(set(on.values()) | set(take.values()))), prefix)
    cond = None
    for left, right in on.items():
        c = df[left] == d[f"{prefix}{right}"]
        cond = c if cond is None else cond & c
    joined = df.join(d, cond, "left")
    return joined.select(
        *[df[c] for c in df.columns],
        *[F.col(f"{prefix}{src}").alias(new) for new, src in take.items()],
    )


def lookup_with_defaults(
    df: DataFrame,
    dim: DataFrame,
    on: Mapping[str, str],
    defaults: Mapping[str, object],
    take: Mapping[str, str],
    prefix: str = "_d_",
) -> DataFrame:
    """Composite-key lookup in which NULL key parts become sentinels first.

    ``defaults`` maps a left key column to its sentinel, so a NULL part
    reaches the dimension's 'unknown' member. Parts are defaulted one by
    one: this is not null-safe equality.
    """
    d = _prefixed(dim.select(*sorted(set(on.values()) | set(take.values()))), prefix)
    cond = None
    for left, right in on.items():
        lhs = F.coalesce(df[left], F.lit(defaults[left])) if left in defaults else df[left]
        c = lhs == d[f"{prefix}{right}"]
        cond = c if cond is None else cond & c
    joined = df.join(d, cond, "left")
    return joined.select(
        *[df[c] for c in df.columns],
        *[F.col(f"{prefix}{src}").alias(new) for new, src in take.items()],
    )


def lookup_by_expr(
    df: DataFrame,
    dim: DataFrame,
    expr: Column,
    key: str,
    take: Mapping[str, str],
    prefix: str = "_d_",
) -> DataFrame:
    """Lookup on a computed key, such as a date built from three columns."""
    tmp = f"{prefix}expr_key"
    keyed = df.withColumn(tmp, expr)
    out = lookup(keyed, dim, {tmp: key}, take, prefix)
    return out.drop(tmp)


def lookup_roles(
    df: DataFrame,
    dim: DataFrame,
    key: str,
    roles: Mapping[str, str],
    take: Mapping[str, str],
) -> DataFrame:
    """Join one dimension once per role, e.g. origin and destination airport.

    ``roles`` maps a role prefix to the left key column; output columns are
    ``{role}{new_name}`` for each ``take`` entry. Every role reads the same
    dimension columns, so Spark can reuse one exchange or broadcast for all.
    """
    out = df
    for role, left in roles.items():
        out = lookup(
            out,
            dim,
            {left: key},
            {f"{role}{new}": src for new, src in take.items()},
            prefix=f"_{role}_",
        )
    return out


def denormalize(
    fact: DataFrame,
    links: Sequence[tuple[DataFrame, Mapping[str, str], Mapping[str, str]]],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Follow fact -> dimension -> sub-dimension links into one wide table.

    ``links`` is an ordered list of ``(dim, on, take)``; a later link may use
    columns taken by an earlier one, which is how a sub-dimension is reached.
    Only the links given are joined, and ``columns`` picks the output.
    """
    out = fact
    for i, (dim, on, take) in enumerate(links):
        out = lookup(out, dim, on, take, prefix=f"_l{i}_")
    return out.select(*columns) if columns else out


def distinct_values(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Distinct values of computed expressions, ``{name: expression}``."""
    return df.select(*[e.alias(n) for n, e in exprs.items()]).distinct()


def dimension_members(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Distinct attribute combinations with each NULL attribute replaced by its sentinel."""
    return df.select(*[F.coalesce(F.col(c), F.lit(v)).alias(c) for c, v in defaults.items()]).distinct()
