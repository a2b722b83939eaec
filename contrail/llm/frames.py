"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What separates words: the space and the ASCII controls from tab to carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fresh(df: DataFrame, *stems: str) -> list[str]:
    """Names that start with the given stems and clash with no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    out = []
    for stem in stems:
        name = stem
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def id_remainder(key: str, buckets: int) -> Column:
    """``crc32`` of the key's text modulo ``buckets``; NULL for a NULL key."""
    return F.crc32(F.col(key).cast("string")) % buckets


def word_count(text: str) -> Column:
    """Words of a text column as ``bigint``; NULL text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def window_hashes(tokens: str, width: int) -> Column:
    """A hash of every run of ``width`` elements of an array column; none if it is shorter."""
    runs = f"transform(sequence(0, size({tokens}) - {width}), i -> xxhash64(slice({tokens}, i + 1, {width})))"
    return F.expr(f"if(size({tokens}) >= {width}, {runs}, cast(array() as array<bigint>))")
