"""Strict text-to-number parsing.

Spark's own casts accept more than a data contract usually wants: they trim
tabs, read '1d' or '0x1p3' as doubles, and raise under ANSI mode. These
expressions first check the text against a plain pattern and only then cast,
so the result never depends on the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed decimal integer with optional surrounding ASCII spaces.
INT_TEXT = r"^ *[+-]?[0-9]+ *\z"

# A decimal or exponent number, or a NaN / infinity spelling in any case.
DOUBLE_TEXT = (
    r"^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|[+-]?(?i:inf|infinity)|(?i:nan)) *\z"
)


def parse_int(col: Column, strict: bool = False) -> Column:
    """32-bit integer from text, else NULL ('5.0', '1e3', 'abc', '3000000000' give NULL).

    With ``strict=True`` a non-NULL value that does not parse raises an error.
    """
    parsed = F.when(col.rlike(INT_TEXT), F.trim(col).try_cast("int"))
    if strict:
        return F.when(
            col.isNotNull() & parsed.isNull(),
            F.raise_error(F.concat(F.lit("not an int: "), col)).cast("int"),
        ).otherwise(parsed)
    return parsed


def parse_double(col: Column, strict: bool = False) -> Column:
    """Double from decimal, exponent or NaN/Infinity text in any case, else NULL."""
    parsed = F.when(col.rlike(DOUBLE_TEXT), F.trim(col).try_cast("double"))
    if strict:
        return F.when(
            col.isNotNull() & parsed.isNull(),
            F.raise_error(F.concat(F.lit("not a double: "), col)).cast("double"),
        ).otherwise(parsed)
    return parsed


def parse_as(col: Column, type_name: str, strict: bool = False) -> Column:
    """Dispatch to :func:`parse_int` or :func:`parse_double` by type name."""
    if type_name in ("int", "integer"):
        return parse_int(col, strict)
    if type_name == "double":
        return parse_double(col, strict)
    raise ValueError(f"unsupported type {type_name!r}")


def missing(col: Column) -> Column:
    """True for NULL or NaN, the two ways a measured value can be absent."""
    return col.isNull() | F.isnan(col)


def present(col: Column) -> Column:
    """The value when it is neither NULL nor NaN, else NULL (for averages and sums)."""
    return F.when(~missing(col), col)


def finite(col: Column) -> Column:
    """True when the value is a real number: not NULL, NaN or infinite."""
    return (
        col.isNotNull()
        & ~F.isnan(col)
        & (col != F.lit(float("inf")))
        & (col != F.lit(float("-inf")))
    )
