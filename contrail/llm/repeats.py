"""Remove long passages that occur more than once anywhere in a corpus.

Every string of ``width`` bytes has one anchor, the short string in it with the least
hash, so equal strings have equal anchors at the same place. Strings that follow each
other mostly share their anchor and travel as one piece of text. An anchor that occurs
once ends the search; pieces that are equal as a whole are repeated as a whole.

What is left are pieces that surround one anchor and agree only in part. They come
together from all partitions and are merged as Burrows-Wheeler transforms are: their
order is refined round by round by the byte that precedes what was compared so far,
without sorting any suffix anew. The same refinement towards the right gives common
prefixes. Members of one interval on both sides share the whole string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm import textbytes as tb
from contrail.session import stored

#: Bytes of a string that counts as repeated.
WIDTH = 200
#: Strings in a row that can share an anchor; an anchor is ``width - REACH + 1`` bytes long.
REACH = 160
#: Different pieces around one anchor that one task merges; beyond, their strings are counted one by one.
MERGED = 1 << 12
#: Pieces that one task merges at a time.
_BUCKET = 1 << 13

_CHUNK = 20  # bits of a position inside a chunk of text


def _pieces(data: np.ndarray, ends: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``(start, anchor, stop, anchor hash, piece hash)`` of all pieces of some texts' bytes.

    ``ends`` is, for each byte, where its text ends. ``start`` to ``stop`` are the places at which the strings begin.
    """
    size, step = width - REACH + 1, (1 << _CHUNK) - 2 * width
    for low in range(0, len(data) - width + 1, step):
        part = data[low : low + step + width - 1]
        n = len(part) - width + 1
        prefix = tb.rolling(part)
        at = np.arange(len(part) - size + 1)
        hashes = tb.span_hash(prefix, at, at + size)
        # The least hash of a string; of equal ones the leftmost.
        least = (hashes >> np.uint64(_CHUNK) << np.uint64(_CHUNK)) | at.astype(np.uint64)
        span = 1
        while span < REACH:
            more = min(span, REACH - span)
            least = np.minimum(least[: len(least) - more], least[more:])
            span += more
        anchor = (least & np.uint64((1 << _CHUNK) - 1)).astype(np.int64)
        inside = np.arange(low + width, low + width + n) <= ends[low : low + n]
        new = np.ones(n + 1, bool)
        new[1:-1] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])
        edges = np.flatnonzero(new)
        start, stop = edges[:-1], edges[1:]
        start, stop = start[inside[start]], stop[inside[start]]
        middle = anchor[start]
        whole = tb.mix(tb.span_hash(prefix, start, stop + width - 1) + (middle - start).astype(np.uint64))
        yield start + low, middle + low, stop + low, hashes[middle], whole


def _cutter(width: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in tb.blocks(batch.column(1)):
                ends = np.repeat(block.offsets[1:], np.diff(block.offsets))
                for start, anchor, stop, name, whole in _pieces(block.data, ends, width):
                    rows = block.row_of(start)
                    place = ((start - block.offsets[rows]) << 16) | ((anchor - start) << 8) | (stop - start)
                    ids = batch.column(0).take(pa.array(block.first + rows))
                    yield pa.RecordBatch.from_arrays([ids, *map(pa.array, (place, name.view(np.int64), whole.view(np.int64)))], ["doc", "place", "anchor", "piece"])

    return cut


def _refined(blocks: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Interval numbers after one more byte is compared."""
    return np.unique(blocks * 256 + following, return_inverse=True)[1]


def merge_pieces(anchor: np.ndarray, start: np.ndarray, count: np.ndarray, texts: list[bytes], width: int) -> np.ndarray:
    """Which strings of each piece occur in another piece: ``[piece, place before the anchor]``.

    A piece has ``start`` bytes before its anchor and ``count`` strings, the first at its beginning.
    """
    n = len(texts)
    ends = np.cumsum([len(t) for t in texts])
    begin = np.concatenate(([0], ends[:-1]))
    data = np.frombuffer(b"".join(texts), np.uint8)
    at = begin + start
    right = [np.unique(anchor, return_inverse=True)[1]]
    for k in range(REACH - 1):
        right.append(_refined(right[-1], data[np.minimum(at + width - REACH + 1 + k, ends - 1)]))
    left, found = right[0], np.zeros((n, REACH), bool)
    for k in range(REACH):
        if k:
            left = _refined(left, data[np.maximum(at - k, begin)])
        here = np.flatnonzero((start - k >= 0) & (start - k < count))
        found[here, k] = tb.repeated(left[here] * n + right[REACH - 1 - k][here])
    return found


def _merger(width: int):
    def merge(table: pa.Table) -> pa.Table:
        doc, place, anchor = (table.column(k).to_numpy() for k in ("doc", "place", "anchor"))
        start = (place >> 8) & 255
        found = merge_pieces(anchor, start, place & 255, table.column("text").to_pylist(), width)
        piece, before = np.nonzero(found)
        return pa.table({"doc": doc[piece], "place": (((place >> 16) + start)[piece] - before) << 16 | 1})

    return merge


def _spelled(width: int):
    """Adds the text of the pieces that a row of ``(doc, text, pieces)`` lists."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, texts, wanted = (batch.column(k) for k in range(3))
            for i in range(len(batch)):
                text, places = texts[i].as_py().encode(), wanted[i].values
                place = places.field("place").to_numpy()
                parts = [text[p >> 16 : (p >> 16) + (p & 255) + width - 1] for p in place.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(docs[i], len(place)), places.field("place"), places.field("anchor"), places.field("kinds"), pa.array(parts, pa.binary())],
                    ["doc", "place", "anchor", "kinds", "text"],
                )

    return spell


def _one_by_one(pieces: DataFrame, width: int) -> DataFrame:
    """``(doc, place)`` of each string that occurs in several pieces, for anchors with any number of them."""
    each = pieces.select("doc", "place", "anchor", "text", F.explode(F.sequence(F.lit(0), F.expr("cast(place & 255 as int) - 1"))).alias("k"))
    string = F.substring("text", F.col("k") + 1, F.lit(width))
    strings = each.select("doc", ((F.shiftright("place", 16) + F.col("k")) * 65536 + 1).alias("place"), F.xxhash64("anchor", string).alias("a"), F.xxhash64(string, "anchor").alias("b"))
    often = stored(strings.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))
    return strings.join(often, ["a", "b"], "left_semi").select("doc", "place")


def repeated_strings(texts: DataFrame, width: int = WIDTH, merged: int = MERGED) -> DataFrame:
    """``(doc, place)`` for runs of repeated strings of ``texts``, which has ``doc`` and ``text``.

    ``place >> 16`` is the byte at which the first string of a run begins, ``place & 255`` how many begin in a row.
    """
    pieces = texts.filter(F.octet_length("text") >= width).select("doc", "text").mapInArrow(_cutter(width), "doc bigint, place bigint, anchor bigint, piece bigint")
    # What is counted is stored before it is joined: Spark then splits the rows of a frequent key.
    shared = stored(pieces.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("anchor"))
    # A checkpoint keeps the many partitions that let Spark split a frequent piece.
    found = pieces.join(shared, "anchor").checkpoint()
    kinds = stored(found.groupBy("anchor", "piece").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "place")).alias("first")))
    whole = found.join(kinds.filter("n > 1").select("anchor", "piece"), ["anchor", "piece"], "left_semi").select("doc", "place")
    mixed = stored(kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1"))
    wanted = kinds.join(mixed, "anchor").groupBy("first.doc").agg(F.collect_list(F.struct("first.place", "anchor", "kinds")).alias("pieces"))
    spelled = stored(
        texts.join(wanted, "doc").dropDuplicates(["doc"]).select("doc", "text", "pieces")
        .mapInArrow(_spelled(width), "doc bigint, place bigint, anchor bigint, kinds bigint, text binary")
    )
    buckets = spelled.count() // _BUCKET + 1
    few = spelled.filter(F.col("kinds") <= merged).groupBy(F.pmod("anchor", F.lit(buckets))).applyInArrow(_merger(width), "doc bigint, place bigint")
    return whole.union(few).union(_one_by_one(spelled.filter(F.col("kinds") > merged), width))


def _remover(width: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in tb.blocks(batch.column(1)):
                lists = batch.column(2).slice(block.first, len(block))
                place = lists.flatten().to_numpy().astype(np.int64)
                counts = np.array([len(x) if x.is_valid else 0 for x in lists], np.int64)
                start = np.repeat(block.offsets[:-1], counts) + (place >> 16)
                depth = np.zeros(len(block.data) + 1, np.int64)
                np.add.at(depth, start, 1)
                np.add.at(depth, start + (place & 255) + width - 1, -1)
                gone = np.cumsum(depth)[:-1] > 0
                first = gone.copy()
                first[1:] &= ~gone[:-1]
                edges = block.offsets[:-1][np.diff(block.offsets) > 0]
                first[edges] = gone[edges]
                removed, sizes = block.per_row(gone), np.diff(block.offsets)
                kept = np.concatenate(([0], np.cumsum(sizes - removed)))
                texts = pa.Array.from_buffers(pa.large_binary(), len(block), [None, pa.py_buffer(kept), pa.py_buffer(block.data[~gone])]).cast(pa.binary())
                keys = batch.column(0).slice(block.first, len(block))
                yield pa.RecordBatch.from_arrays([keys, *map(pa.array, (sizes, removed, block.per_row(first))), texts], ["key", "n_bytes", "n_removed", "n_spans", "kept"])

    return remove


def remove_repeats(docs: DataFrame, width: int = WIDTH, merged: int = MERGED, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_bytes, n_removed, n_spans, kept)`` of every row of ``docs``.

    ``kept`` is the text's UTF-8 bytes without those inside a string of ``width`` bytes
    that also begins anywhere else, in another text or the same one; ``n_spans`` counts
    the runs removed. A character may lose some of its bytes. A NULL text is empty.
    Every copy of a repeated row counts, so texts that occur twice vanish if they are
    ``width`` bytes long.
    """
    if width - REACH < 8:
        raise ValueError(f"width must be at least {REACH + 8}")
    name = lambda: F.xxhash64(F.col(key), F.col(text)).alias("doc")
    strings = repeated_strings(docs.select(name(), F.col(text).alias("text")), width, merged)
    places = strings.groupBy("doc").agg(F.collect_set("place").alias("places"))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), name()).join(places, "doc", "left").select("key", "text", "places")
    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(_remover(width), f"key {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary").withColumnRenamed("key", key)


def unrepeated_documents(docs: DataFrame) -> DataFrame:
    """What :func:`remove_repeats` takes from every document, with a digest of what stays."""
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
