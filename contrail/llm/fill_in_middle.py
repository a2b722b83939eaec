"""Rearrange documents so that a model learns to fill in a missing middle.

A document is cut at two places between its units (a word of letters, or any other
single character) into prefix, middle and suffix, and written with the middle last.
The places, and whether a document is rearranged at all, follow from its key alone.
The number of units is counted with one regular expression; a second one, written for
each row with that row's counts, then captures all three parts in a single match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.frames import fresh

#: A run of letters, or one other character. It never gives back letters it has taken.
UNIT = "(?:[A-Za-z]++|[^A-Za-z])"
#: What stands before each part of a rearranged document.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Units counted as one match, so that a very long text makes few matches.
_RUN = 1024


def unit_count(text: Column) -> Column:
    """The units of a text as ``bigint``."""
    runs = F.lit(rf"\G{UNIT}{{{_RUN}}}+")
    rest = F.regexp_replace(text, runs, F.lit(""))
    return F.regexp_count(text, runs).cast("long") * _RUN + F.regexp_count(rest, F.lit(UNIT))


def _draw(key: str, seed: int, k: int) -> Column:
    """The ``k``-th number below 2**32 that the seed and a row's key give."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")


def rearrange(
    docs: DataFrame, seed: int = 1, rate: int = 90, suffix_first: int = 20, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` with ``n`` (units), ``form`` and ``output``.

    ``rate`` percent of the documents are rearranged, and ``suffix_first`` percent of
    those begin with the suffix: form ``psm`` is prefix, suffix, middle and ``spm``
    suffix, prefix, middle. The others stay ``plain``, as do empty texts and texts
    that contain a marker. A NULL text counts as empty; rows with the same key are cut
    alike, and a NULL key is a key like any other. New columns get a trailing
    underscore where ``docs`` has the name already.
    """
    whole, n, form, output, a, b = fresh(docs, "_whole", "n", "form", "output", "_a", "_b")
    counted = docs.withColumn(whole, F.coalesce(F.col(text), F.lit(""))).withColumn(n, unit_count(F.col(whole)))
    cuts = [_draw(key, seed, k) % (F.col(n) + 1) for k in (0, 1)]
    marked = F.col(whole).rlike("|".join((PREFIX, SUFFIX, MIDDLE)))
    plain = (F.col(whole) == "") | marked | (_draw(key, seed, 2) % 100 >= rate)
    chosen = counted.withColumns({
        a: F.least(*cuts), b: F.greatest(*cuts),
        form: F.when(plain, "plain").when(_draw(key, seed, 3) % 100 < suffix_first, "spm").otherwise("psm"),
    })
    # Possessive groups take their units once and for all, so a match needs no stack however long the text.
    parts = F.format_string(f"(?s)^((?:{UNIT}){{%d}}+)((?:{UNIT}){{%d}}+)(.*+)$", F.col(a), F.col(b) - F.col(a))
    order = F.when(F.col(form) == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    made = F.when(F.col(form) == "plain", F.col(whole)).otherwise(F.regexp_replace(F.col(whole), parts, order))
    return chosen.withColumn(output, made).drop(whole, a, b)


def parts_of(output: Column, form: Column) -> Column:
    """``array(prefix, middle, suffix)`` of a rearranged document; NULL for a plain one."""
    p = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    return F.when(form == "psm", F.array(p[1], p[3], p[2])).when(form == "spm", F.array(p[2], p[3], p[1]))


def restore(output: Column, form: Column) -> Column:
    """The text that :func:`rearrange` made ``output`` of."""
    return F.when(form == "plain", output).otherwise(F.concat_ws("", parts_of(output, form)))


def rearranged_documents(docs: DataFrame) -> DataFrame:
    """What was cut where in every document, with digests of the result and of the text restored from it."""
    done = rearrange(docs.select("doc_id", "text"))
    parts = done.withColumn("parts", parts_of(F.col("output"), F.col("form")))
    return parts.select(
        "doc_id", "n", "form",
        F.char_length(F.col("parts")[0]).cast("long").alias("prefix_chars"),
        F.char_length(F.col("parts")[1]).cast("long").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
