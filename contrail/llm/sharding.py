"""Pack documents into shards by extendible hashing.

A document's hash is a path of bits. The directory starts with few bits; a
bucket whose documents exceed the byte limit is split on the next bit, and only
that one, until every shard fits. A new document therefore changes at most the
shard it falls in.

The directory is found without moving documents: bytes are summed per hash
prefix, and the sums of shorter prefixes follow from those of longer ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.frames import fresh

#: Bits of a path: first those of the key's hash, then those that tell rows with one key apart.
BITS, _KEY_BITS = 62, 40
SHARD_BYTES = 32 << 20
#: Bits by which one pass over the prefixes looks beyond the expected depth.
_AHEAD = 5


def hash_path(key: str) -> Column:
    """The path of a row as a non-negative ``bigint`` of :data:`BITS` bits."""
    head = F.shiftrightunsigned(F.xxhash64(F.col(key)), 64 - _KEY_BITS)
    tail = F.floor(F.rand(17) * (1 << (BITS - _KEY_BITS)))
    return F.shiftleft(head, BITS - _KEY_BITS).bitwiseOR(tail)


def _prefix(path: str, depth) -> Column:
    return F.expr(f"shiftrightunsigned({path}, {BITS} - ({depth}))")


def directory(paths: DataFrame, limit: int = SHARD_BYTES) -> list[tuple[int, DataFrame]]:
    """The shards as ``(bits, cells)`` levels; ``cells`` maps a prefix of that many bits to its shard.

    ``paths`` has ``path`` and ``bytes``. A row belongs to the first level that
    lists its prefix. ``cells`` has ``cell``, ``depth`` (the shard's number of
    bits), ``prefix`` and ``shard_bytes``. A single row above the limit, which
    no split can shorten, is a shard of its own.
    """
    total = paths.agg(F.sum("bytes")).first()[0] or 0
    bits = min(BITS, max(0, math.ceil(math.log2(max(1, total / limit)))) + _AHEAD)
    floor, levels, rest = 0, [], paths
    while True:
        cells = rest.groupBy(_prefix("path", bits).alias("cell")).agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("n")).checkpoint()
        at = F.explode(F.sequence(F.lit(floor), F.lit(bits)))
        shorter = cells.select("cell", "bytes", "n", at.alias("depth")).withColumn("prefix", F.expr(f"shiftrightunsigned(cell, {bits} - depth)"))
        sums = shorter.groupBy("depth", "prefix").agg(F.sum("bytes").alias("shard_bytes"), F.sum("n").alias("rows"))
        fits = (F.col("shard_bytes") <= limit) | (F.col("rows") == 1) | (F.col("depth") == BITS)
        found = (
            shorter.drop("bytes", "n")
            .join(sums.filter(fits).drop("rows"), ["depth", "prefix"])
            .groupBy("cell")
            .agg(F.min_by(F.struct("depth", "prefix", "shard_bytes"), "depth").alias("shard"))
            .select("cell", "shard.*")
            .checkpoint()
        )
        levels.append((bits, found))
        if bits == BITS or found.count() == cells.count():
            return levels
        full = cells.join(found, "cell", "left_anti").select(F.col("cell").alias("_full"))
        rest = rest.join(full, _prefix("path", bits) == F.col("_full"), "left_semi")
        floor, bits = bits + 1, min(BITS, bits + 2 * _AHEAD)


def place(df: DataFrame, levels: list[tuple[int, DataFrame]], path: str) -> DataFrame:
    """``df`` with ``shard`` (the shard's bits as text), ``shard_depth`` and ``shard_bytes``."""
    names = fresh(df, "shard", "shard_depth", "shard_bytes")
    found = []
    for k, (bits, cells) in enumerate(levels):
        cell, depth, prefix, size = (f"_{c}_{k}" for c in ("cell", "depth", "prefix", "size"))
        df = df.join(cells.toDF(cell, depth, prefix, size), _prefix(f"`{path}`", bits) == F.col(cell), "left")
        found.append((cell, depth, prefix, size))
    first = lambda i: F.coalesce(*(F.col(f[i]) for f in found))
    bits = F.when(first(1) > 0, F.lpad(F.bin(first(2)), first(1), F.lit("0"))).otherwise("")
    return df.withColumns({names[0]: bits, names[1]: first(1), names[2]: first(3)}).drop(*(c for f in found for c in f))


def shard_documents(docs: DataFrame, limit: int = SHARD_BYTES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the shard of each row; a shard's texts have at most ``limit`` bytes.

    NULL texts have no bytes. Rows that share a key share a shard unless that
    shard alone would exceed the limit. An empty table needs no shard.
    """
    path, size = fresh(docs, "_path", "_bytes")
    docs = docs.withColumn(path, hash_path(key))
    sizes = docs.select(F.col(path).alias("path"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("bytes"))
    return place(docs, directory(sizes, limit), path).drop(path)


def document_shards(docs: DataFrame) -> DataFrame:
    """The shard of every document, with the document's and the shard's bytes."""
    sizes = docs.select(
        "doc_id", hash_path("doc_id").alias("path"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"),
    ).checkpoint()
    return place(sizes, directory(sizes), "path").select("doc_id", F.col("bytes").alias("n_bytes"), "shard", "shard_depth", "shard_bytes")
