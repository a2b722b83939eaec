"""Pick the documents that look most like a target, by importance resampling.

Texts become bags of hashed word n-grams. A bucket that is more frequent in the target
than in the corpus has a positive gain; a document's weight is the sum of its features'
gains. Adding seeded Gumbel noise to the weights and taking the highest draws documents
without replacement, each with a probability that grows with its weight.

Features are hashed by the CRC-32 of their UTF-8 bytes. A CRC is linear: every byte
contributes a value that depends only on the byte and its distance from the end, and all
contributions are combined with exclusive or. One table look-up per byte and one
reduction over spans therefore hash all features of a block of texts at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm import textbytes as tb
from contrail.llm.frames import fresh

#: The CRC-32 polynomial, lowest power first.
POLYNOMIAL = 0xEDB88320
#: Longest piece that the position table covers; longer spans are folded from several.
REACH = 64

BUCKETS, LONGEST = 10_000, 1


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Contributions by distance from the end and byte, and the register after 0 to ``REACH`` zero bytes."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, (step >> 1) ^ np.uint32(POLYNOMIAL), step >> 1)
    rows, register = [step], [np.uint32(0xFFFFFFFF)]
    for _ in range(REACH):
        rows.append((rows[-1] >> np.uint32(8)) ^ step[rows[-1] & 255])
        register.append((register[-1] >> np.uint32(8)) ^ step[register[-1] & 255])
    return np.stack(rows[:REACH]), np.array(register, np.uint32)


_BY_DISTANCE, _EMPTY = _tables()


def _shift(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Registers moved past as many zero bytes as ``table`` stands for."""
    return table[0][values & 255] ^ table[1][(values >> 8) & 255] ^ table[2][(values >> 16) & 255] ^ table[3][values >> 24]


def _past(values: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """Registers moved past ``pieces`` times ``REACH`` zero bytes each."""
    table, left, out = _BY_DISTANCE[REACH - 1 : REACH - 5 : -1], pieces.copy(), values.copy()
    while left.any():
        odd = (left & 1).astype(bool)
        out[odd] = _shift(out[odd], table)
        left >>= 1
        table = np.stack([_shift(row, table) for row in table])
    return out


def crc32_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each span of ``data``; no span is empty."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    sizes = ends - starts
    pieces = -(-sizes // REACH)
    first = np.cumsum(pieces) - pieces
    # Pieces of a span are counted from its end, so that all but its first one are full.
    after = np.repeat(first + pieces - 1, pieces) - np.arange(pieces.sum())
    stop = np.repeat(ends, pieces) - after * REACH
    begin = np.maximum(stop - REACH, np.repeat(starts, pieces))
    lengths = stop - begin
    at = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(at, lengths)
    distance = np.repeat(lengths, lengths) - 1 - place
    parts = np.bitwise_xor.reduceat(_BY_DISTANCE[distance, data[np.repeat(begin, lengths) + place]], at)
    if len(parts) > len(sizes):
        parts = np.bitwise_xor.reduceat(_past(parts, after), first)
    return parts ^ _past(_EMPTY[sizes % REACH], sizes // REACH) ^ np.uint32(0xFFFFFFFF)


def _features(block: tb.Block, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, bucket)`` of every n-gram of a block, and the words of each row.

    Words are runs of digits, letters and characters beyond ASCII; A to Z count as a to z.
    """
    data = block.data
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    inside = (data >= 128) | ((data >= 97) & (data <= 122)) | ((data >= 48) & (data <= 57))
    spaced = np.where(inside, data, 32).astype(np.uint8)
    words = tb.words(tb.Block(block.first, spaced, block.offsets))
    counts = np.bincount(words.rows, minlength=len(block))
    if longest == 1:
        return words.rows, crc32_spans(spaced, words.starts, words.ends) % buckets, counts
    # Joined by one space, an n-gram is one span.
    sizes = words.ends - words.starts
    starts = np.cumsum(sizes + 1) - sizes - 1
    joined = np.full(int((sizes + 1).sum()), 32, np.uint8)
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    joined[np.repeat(starts, sizes) + place] = spaced[np.repeat(words.starts, sizes) + place]
    rows, found = [], []
    for n in range(1, longest + 1):
        last = np.arange(n - 1, len(words))
        last = last[words.rows[last] == words.rows[last - n + 1]]
        rows.append(words.rows[last])
        found.append(crc32_spans(joined, starts[last - n + 1], starts[last] + sizes[last]) % buckets)
    return np.concatenate(rows), np.concatenate(found), counts


def feature_counts(texts: DataFrame, text: str = "text", longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for block in tb.blocks(batch.column(0)):
                total += np.bincount(_features(block, longest, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = texts.select(text).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for bucket, n in counts.collect():
        out[bucket] = n
    return out


def gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed shares in target and corpus, in thousandths, rounded down."""
    whole_target, whole_corpus, buckets = float(target.sum()), float(corpus.sum()), len(target)
    return np.array([
        math.floor(1000 * math.log((t + 1.0) * (whole_corpus + buckets) / ((s + 1.0) * (whole_target + buckets))))
        for t, s in zip(target.tolist(), corpus.tolist())
    ], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, key: str = "doc_id", text: str = "text", longest: int = LONGEST) -> DataFrame:
    """``(key, n_words, n_features, weight)`` of every row; a NULL text has no words."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in tb.blocks(batch.column(1)):
                rows, found, words = _features(block, longest, len(gain))
                weight = np.zeros(len(block), np.int64)
                np.add.at(weight, rows, gain[found])
                keys = batch.column(0).slice(block.first, len(block))
                features = np.bincount(rows, minlength=len(block))
                yield pa.RecordBatch.from_arrays([keys, *map(pa.array, (words, features, weight))], ["key", "n_words", "n_features", "weight"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(score, f"key {kind}, n_words bigint, n_features bigint, weight bigint").withColumnRenamed("key", key)


def _ranked(rows: DataFrame, order: list, rank: str) -> DataFrame:
    """``rows`` with their place 1, 2, 3 ... in ``order``: ranges are sorted apart and know how many rows lie before them."""
    part, = fresh(rows, "_part")
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    held = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn(part, F.spark_partition_id()).checkpoint()
    sizes = held.groupBy(F.col(part).alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("_p", (F.sum("_n").over(Window.orderBy("_p")) - F.col("_n")).alias("_before"))
    # The lower 33 bits count the rows of a partition.
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    numbered = held.withColumn(rank, place)
    return numbered.join(F.broadcast(before), F.col(part) == F.col("_p")).withColumn(rank, F.col(rank) + F.col("_before") + 1).drop(part, "_p", "_before")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024,
    key: str = "doc_id", text: str = "text", longest: int = LONGEST, buckets: int = BUCKETS,
) -> DataFrame:
    """``(key, n_words, n_features, weight, score, rank)`` of every row of ``docs``.

    Of the documents with at least ``least_words`` words, ``percent`` per cent are drawn:
    those with the highest scores, ties to the smaller key. ``rank`` is their order and
    NULL for all others. Rows that share a key share their noise and are ranked one by
    one; an empty target or corpus gives every feature the smoothed share alone.
    """
    gain = gains(feature_counts(target, text, longest, buckets), feature_counts(docs, text, longest, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = weigh(docs, gain, key, text, longest).withColumn("score", F.col("weight") + noise)
    enough = F.col("n_words") >= least_words
    # Short documents come last, so the ranges before them hold exactly those that can be drawn.
    ranked = _ranked(scored, [enough.desc(), F.col("score").desc(), F.col(key).asc()], "rank")
    drawn = ranked.filter(enough).count() * percent // 100
    return ranked.withColumn("rank", F.when(enough & (F.col("rank") <= drawn), F.col("rank")))


def resampled_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents most like the benchmark: every document's features, weight, score and, if drawn, rank."""
    return resample(docs, benchmark).select("doc_id", "n_features", "weight", "score", "rank", "n_words")
