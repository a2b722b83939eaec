"""Text expressions: null markers, trimming, defaults, key text and hashes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text values a raw drop uses for a missing value. Matched against the
# whole value, case-sensitively and before any trimming.
NULL_MARKERS: tuple[str, ...] = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")

# Upper-cased, trimmed spellings whose raw forms are either markers or near misses
# of them (such as " NA ", "na" or "NAN").
MARKER_LOOKALIKES: tuple[str, ...] = ("NA", "N/A", "NULL", "NAN")

_ASCII_WHITESPACE = "[ \\t\\n\\r\\f\\u000B]"


def null_if_marker(col: Column, markers: Sequence[str] = NULL_MARKERS) -> Column:
    """NULL when the whole value equals one of ``markers``, else the value unchanged.

    One call looks through all markers. A comparison with each makes the code that Spark
    generates for wide rows so large that the JVM interprets it instead of compiling it.
    """
    if not markers or any("," in m for m in markers):
        return F.when(~col.isin(*markers), col)
    return F.when(F.find_in_set(col, F.lit(",".join(markers))) == 0, col)


def trim_spaces(col: Column) -> Column:
    """Strip leading and trailing ASCII spaces only; tabs and no-break spaces stay."""
    return F.trim(col)


def trim_ascii_whitespace(col: Column) -> Column:
    """Strip leading and trailing ASCII white space (space, tab, CR, LF, FF, VT)."""
    return F.regexp_replace(col, f"^{_ASCII_WHITESPACE}+|{_ASCII_WHITESPACE}+$", "")


def with_default(col: Column, value) -> Column:
    """Replace NULL with a sentinel such as 'UNKNOWN', -999 or ''."""
    return F.coalesce(col, F.lit(value))


def null_flag(col: Column) -> Column:
    """1 when the value is NULL, else 0."""
    return F.when(col.isNull(), 1).otherwise(0)


def key_text(parts: Sequence[Column], sep: str = "||") -> Column:
    """Cast the parts to text and join them with ``sep``; NULL parts are skipped."""
    return F.concat_ws(sep, *[p.cast("string") for p in parts])


def hash_key(parts: Sequence[Column], sep: str = "||") -> Column:
    """SHA-256 of :func:`key_text`, as 64 lower-case hex digits."""
    return F.sha2(key_text(parts, sep), 256)


def flight_key_parts(prefix: str = "") -> list[Column]:
    """Parts of the flight hash key: year, month, day, carrier, flight, origin, dest.

    A NULL carrier, origin or dest becomes ''; a NULL flight number is left
    out together with its separator, because ``concat_ws`` skips NULLs.
    """
    c = lambda name: F.col(f"{prefix}{name}")
    return [
        c("year"),
        c("month"),
        c("day"),
        F.coalesce(c("carrier"), F.lit("")),
        c("flight"),
        F.coalesce(c("origin"), F.lit("")),
        F.coalesce(c("dest"), F.lit("")),
    ]
