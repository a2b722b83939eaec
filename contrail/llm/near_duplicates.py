"""Near-duplicate documents by consistent weighted sampling.

A document is a weighted set of five-word shingles, weighted by TF-IDF. Improved
consistent weighted sampling keeps one shingle per bin, so that two documents
keep the same one with a probability equal to their weighted Jaccard similarity.
Documents that agree on all samples of a band meet in a bucket. Each bucket names
one hub, the member that meets most other documents in all its buckets, and the
others are compared with it. Where members are in different groups afterwards, they
meet again in buckets of their rarest shingles: every two documents that are similar
enough share one of those, while versions of one text that have drifted apart seldom
do. These buckets go on with more hubs, until every two members are in one group or
were compared. Work therefore grows with the number of documents, not with the pairs
in a group.

Sampling in bins follows Li, Li and Zhang, "Re-randomized densification for one
permutation hashing and bin-wise consistent weighted sampling" (2019).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm import textbytes as tb
from contrail.llm.frames import fresh
from contrail.operators.graph import connected_components
from contrail.session import stored

SHINGLE, SIMILARITY = 5, 0.8
#: Samples of a text, bands, and samples in a band. Of two texts with a similarity of 0.8
#: 99 % meet in some band, of those with 0.6 four in ten and of those with 0.5 one in ten.
BINS, BANDS, ROWS = 120, 60, 9
#: Document frequencies are counted per hashed shingle.
DF_BITS = 16
#: Added to a shingle's share of documents: those in far fewer documents weigh about the
#: same, so a group of copies does not make its own text look common.
DF_FLOOR = 0.1
#: Samples that must agree, as a share, before two texts are compared word by word.
LIKELY = 0.62
#: How many times more hubs a bucket has in each round.
MORE_HUBS = 16
#: Texts to compare are picked without a shuffle of all texts if there are at most this many.
BROADCAST_NODES = 1 << 20

_ID_BITS = 44


def shingles(block: tb.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, shingle, times)`` for each distinct shingle of each row, in order.

    A text of one to four words is a single shingle.
    """
    words = tb.words(block)
    h = tb.span_hash(tb.rolling(block.data), words.starts, words.ends)
    at, found = tb.windows(h, words.rows, SHINGLE)
    rows = words.rows[at]
    n = np.bincount(words.rows, minlength=len(block))
    short = (n > 0) & (n < SHINGLE)
    if short.any():
        total = np.zeros(len(block), np.uint64)
        place = np.arange(len(words)) - np.searchsorted(words.rows, words.rows)
        np.add.at(total, words.rows, tb.mix(h + place.astype(np.uint64)))
        rows = np.concatenate((rows, np.flatnonzero(short)))
        found = np.concatenate((found, tb.mix(total[short])))
    keys = np.sort((rows.astype(np.uint64) << np.uint64(_ID_BITS)) | (found >> np.uint64(64 - _ID_BITS)))
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    times = np.diff(np.concatenate((first, [len(keys)])))
    keys = keys[first]
    return (keys >> np.uint64(_ID_BITS)).astype(np.int64), keys & np.uint64((1 << _ID_BITS) - 1), times


def _df_slot(ids: np.ndarray) -> np.ndarray:
    return (ids >> np.uint64(_ID_BITS - DF_BITS)).astype(np.int64)


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, texts = np.zeros(1 << DF_BITS, np.int64), 0
    for batch in batches:
        for block in tb.blocks(batch.column(0)):
            rows, ids, _ = shingles(block)
            total += np.bincount(_df_slot(ids), minlength=len(total))
            texts += len(np.unique(rows))
    used = np.flatnonzero(total)
    if texts:
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(total[used], texts))], ["slot", "n"])


def shingle_weights(texts: DataFrame, text: str = "text") -> np.ndarray:
    """Inverse document frequency by hashed shingle, from all texts."""
    counts = texts.select(text).mapInArrow(_count_shingles, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    slots, n = counts["slot"].to_numpy(np.int64), counts["n"].to_numpy(np.float64)
    df = np.zeros(1 << DF_BITS)
    df[slots[slots >= 0]] = n[slots >= 0]
    return np.log1p(1 / (df / max(1.0, n[slots < 0].sum()) + DF_FLOOR))


def _uniform(ids: np.ndarray, salt: int) -> np.ndarray:
    h = tb.mix(ids + np.uint64(salt * 0x632BE59BD9B4E019 % (1 << 64)))
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def samples(n: int, rows: np.ndarray, ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One consistent weighted sample per row and bin, as hashes.

    ``rows`` is in order. An empty bin draws from all shingles of its row with
    random numbers of its own, so that few shingles still give independent
    samples. Rows without shingles are all 0.
    """
    r = -np.log(_uniform(ids, 1) * _uniform(ids, 2))
    c = -np.log(_uniform(ids, 3) * _uniform(ids, 4))
    beta = _uniform(ids, 5)
    t = np.floor(np.log(weights) / r + beta)
    rank = np.log(c) - r * (t - beta + 1)
    cell = rows * BINS + (tb.mix(ids) % np.uint64(BINS)).astype(np.int64)
    least = np.full(n * BINS, np.inf)
    np.minimum.at(least, cell, rank)
    won = rank == least[cell]
    out = np.zeros(n * BINS, np.uint64)
    out[cell[won]] = tb.mix(ids[won] + t[won].astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    out = out.reshape(n, BINS)
    empty = out == 0
    sparse = empty.any(1)[rows]
    rows, ids, weights = rows[sparse], ids[sparse], weights[sparse]
    for k in range(BINS):
        own = np.flatnonzero(empty[rows, k])
        if len(own):
            # The first arrival at rates equal to the weights: it agrees at least as often as the weighted sets overlap.
            arrival = -np.log(_uniform(ids[own], 6 + k)) / weights[own]
            first = np.flatnonzero(np.diff(rows[own], prepend=-1))
            won = own[arrival == np.repeat(np.minimum.reduceat(arrival, first), np.diff(first, append=len(own)))]
            out[rows[won], k] = tb.mix(ids[won]) | np.uint64(1)
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """Bucket keys of each row, one per band. Each band has a selection of samples of its own."""
    choose = np.random.RandomState(0)
    keys = []
    for band in range(BANDS):
        total = np.full(len(signature), band + 1, np.uint64)
        for at in choose.permutation(BINS)[:ROWS]:
            total = tb.mix(total * np.uint64(0x9E3779B97F4A7C15) + signature[:, at])
        keys.append(total)
    return np.stack(keys, axis=1)


def _signer(idf: np.ndarray):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in tb.blocks(batch.column(1)):
                rows, ids, times = shingles(block)
                filled = np.unique(rows)
                if not len(filled):
                    continue
                signature = samples(len(filled), np.searchsorted(filled, rows), ids, times * idf[_df_slot(ids)])
                keys = band_keys(signature)
                lists = pa.ListArray.from_arrays(np.arange(len(filled) + 1, dtype=np.int32) * keys.shape[1], pa.array(keys.astype(np.int64).ravel()))
                short = np.ascontiguousarray((signature >> np.uint64(8)).astype(np.uint8))
                packed = pa.Array.from_buffers(pa.binary(), len(filled), [None, pa.py_buffer(np.arange(len(filled) + 1, dtype=np.int32) * BINS), pa.py_buffer(short)])
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(block.first + filled)), lists, packed], ["node", "keys", "signature"])

    return sign


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of signatures that agree often enough to be worth a comparison of the texts."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, BINS) for k in (2, 3))
        likely = pa.array((a == b).mean(1) >= LIKELY)
        yield pa.RecordBatch.from_arrays([batch.column(0).filter(likely), batch.column(1).filter(likely)], ["node", "hub"])


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Similarity of two weighted sets given as sorted ids and their weights."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = np.minimum(a[1][i], b[1][j]).sum()
    return float(common / (a[1].sum() + b[1].sum() - common))


def _comparer(idf: np.ndarray, similarity: float):
    def sets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for block in tb.blocks(column):
            rows, ids, times = shingles(block)
            weights = times * idf[_df_slot(ids)]
            edges = np.searchsorted(rows, np.arange(len(block) + 1))
            for i in range(len(block)):
                part = slice(edges[i], edges[i + 1])
                yield ids[part], weights[part]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.array([weighted_jaccard(a, b) for a, b in zip(sets(batch.column(2)), sets(batch.column(3)))])
            near = pa.array(score >= similarity, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(near), batch.column(1).filter(near)], ["src", "dst"])

    return compare


def _unsettled(members: DataFrame) -> DataFrame:
    """The rows of buckets whose members are in several parts, with the bucket's size ``n``."""
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("part").alias("least"), F.max("part").alias("most"))
    return stored(members.join(sizes.filter("least != most").select("key", "n"), "key"))


def _lister(idf: np.ndarray):
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in tb.blocks(batch.column(2)):
                rows, ids, times = shingles(block)
                weights = times * idf[_df_slot(ids)]
                total = np.bincount(rows, weights, len(block))[rows]
                text = batch.select([0, 1]).take(pa.array(block.first + rows))
                yield pa.RecordBatch.from_arrays([*text.columns, pa.array(total), pa.array(ids.astype(np.int64)), pa.array(weights)], ["node", "part", "weight", "key", "own"])

    return spell


def _texts_of(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """One row of each text in ``nodes``, with the other columns of ``nodes``."""
    if nodes.count() <= BROADCAST_NODES:
        nodes = F.broadcast(nodes)
    return texts.join(nodes, "node").dropDuplicates(["node"])


def _needed(other: str, similarity: float) -> Column:
    """What two texts of the weights ``weight`` and ``other`` must share to be similar enough."""
    return (F.col("weight") + F.col(other)) * (similarity / (1 + similarity) * (1 - 1e-9))


def _by_rare_shingles(members: DataFrame, texts: DataFrame, idf: np.ndarray, similarity: float) -> DataFrame:
    """The texts of ``members`` in a bucket for each of their rarest shingles; ``rest`` is what it and later ones weigh.

    If two texts list their shingles in the same order, all they share is in the rest from
    the first common one on. So similar texts meet in a bucket where both have enough left.
    With the rarest first, few others do.
    """
    nodes = stored(members.select("node", "part").distinct())
    listed = stored(_texts_of(texts, nodes).select("node", "part", "text").mapInArrow(_lister(idf), "node bigint, part bigint, weight double, key bigint, own double"))
    spread = listed.groupBy("key").agg(F.count(F.lit(1)).alias("spread"))
    later = Window.partitionBy("node").orderBy(F.desc("spread"), F.desc("key"))
    rare = listed.join(spread, "key").withColumn("rest", F.sum("own").over(later)).filter((F.col("spread") > 1) & (F.col("rest") >= F.col("weight") * (similarity - 1e-9)))
    rare = stored(rare.select("key", "node", "part", "weight", "rest"))
    # A text needs a partner that is small enough for what is left of it.
    least = rare.groupBy("key").agg(F.min("weight").alias("least_weight"))
    return _unsettled(rare.join(least, "key").filter(F.col("rest") >= _needed("least_weight", similarity)).drop("least_weight"))


def _hubs(members: DataFrame, many: int) -> DataFrame:
    """The member of each bucket that meets most others, or about ``many`` drawn by hash; columns but ``key`` are named for the hub."""
    if many > 1:
        hubs = members.filter(F.pmod(F.xxhash64("node", "key"), F.col("n")) < many)
    else:
        fame = members.groupBy("node").agg(F.sum(F.log2("n")).alias("fame"))
        hubs = members.join(fame, "node").groupBy("key").agg(F.max(F.struct("fame", "node", "part", "weight", "rest")).alias("_hub")).select("key", "_hub.*")
    return hubs.select("key", F.col("node").alias("hub"), *(F.col(c).alias(f"hub_{c}") for c in ("part", "weight", "rest")))


def similar_texts(texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(v, component)`` of every text that is like another; ``texts`` has ``node`` and ``text``.

    A hub leaves its bucket once it was compared with all members of other parts.
    A bucket is done when the rest of it is in one part.
    """
    idf = shingle_weights(texts)
    signed = texts.mapInArrow(_signer(idf), "node bigint, keys array<bigint>, signature binary").dropDuplicates(["node"]).checkpoint()
    signatures = signed.select("node", "signature")
    members = _unsettled(signed.select(F.explode("keys").alias("key"), "node", F.col("node").alias("part")))
    # Nothing is known yet of what the members of a bucket share.
    members = members.withColumns({"weight": F.lit(0.0), "rest": F.lit(0.0)})
    parts, many = None, 1
    while True:
        hubs = stored(_hubs(members, many))
        near = (F.col("part") != F.col("hub_part")) & (F.least("rest", "hub_rest") >= _needed("hub_weight", similarity))
        pairs = members.join(hubs, "key").filter(near).select(F.least("node", "hub").alias("node"), F.greatest("node", "hub").alias("hub")).distinct()
        likely = stored(
            pairs.join(signatures, "node")
            .join(signatures.toDF("hub", "other"), "hub")
            .select("node", "hub", "signature", "other")
            .mapInArrow(_agreeing, "node bigint, hub bigint")
        )
        own = _texts_of(texts, stored(likely.select("node").union(likely.select("hub")).distinct())).checkpoint()
        found = stored(
            likely.join(own, "node")
            .join(own.toDF("hub", "other"), "hub")
            .select("node", "hub", "text", "other")
            .mapInArrow(_comparer(idf, similarity), "src bigint, dst bigint")
        )
        parts = connected_components(found if parts is None else parts.toDF("src", "dst").union(found))
        others = members.join(hubs.select("key", F.col("hub").alias("node")), ["key", "node"], "left_anti")
        members = _unsettled(others.join(parts, F.col("node") == F.col("v"), "left").select("key", "node", F.coalesce("component", "node").alias("part"), "weight", "rest"))
        if many == 1 and not members.isEmpty():
            members = _by_rare_shingles(members, texts, idf, similarity)
        if members.isEmpty():
            return parts
        many *= MORE_HUBS


def _parts(docs: DataFrame, similarity: float, key: str, text: str) -> DataFrame:
    """``(key, node, part)`` of every row: the hash of its text, and a number that near copies share; both NULL for a NULL text."""
    nodes = docs.select(F.col(key).alias("key"), F.when(F.col(text).isNotNull(), F.xxhash64(text)).alias("node"), F.col(text).alias("text"))
    parts = similar_texts(nodes.filter(F.col("text").isNotNull()).select("node", "text"), similarity)
    return nodes.select("key", "node").join(parts, F.col("node") == F.col("v"), "left").select("key", "node", F.coalesce("component", "node").alias("part")).checkpoint()


def group_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, group_id, group_size)`` of every row: near copies share a group, named by its smallest key.

    Equal texts are one text. Texts of equal words are near copies whatever
    separates the words. A NULL text is like no other, and such rows are groups of one.
    """
    rows = _parts(docs, similarity, key, text)
    groups = rows.filter(F.col("part").isNotNull()).groupBy(F.col("part").alias("_part")).agg(F.min("key").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return rows.join(groups, F.col("part") == F.col("_part"), "left").select(
        F.col("key").alias(key), F.coalesce("group_id", "key").alias("group_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group, one with the group's smallest key.

    Rows with a NULL key stay. Of rows with the same key and text, NULL texts included, one is kept.
    """
    owner, own = fresh(docs, "_owner", "_own")
    rows = _parts(docs, similarity, key, text).filter(F.col("key").isNotNull())
    kept = rows.filter(F.col("part").isNotNull()).groupBy(F.col("part").alias("_part")).agg(F.min(F.struct("key", "node")).alias("kept"))
    # Most documents are neither an extra copy nor repeated: only the others are looked up.
    marks = (
        rows.groupBy("key", "node", "part").agg(F.count(F.lit(1)).alias("n"))
        .join(kept, F.col("part") == F.col("_part"), "left")
        .select(F.col("key").alias(owner), F.col("node").alias(own), F.coalesce(F.col("kept") != F.struct("key", "node"), F.lit(False)).alias("extra"), "n")
        .filter("extra or n > 1")
        .checkpoint()
    )
    same = (F.col(key) == F.col(owner)) & F.when(F.col(text).isNotNull(), F.xxhash64(text)).eqNullSafe(F.col(own))
    repeated = docs.join(marks.filter("not extra"), same, "left_semi").dropDuplicates([key, text])
    return docs.join(marks, same, "left_anti").union(repeated)
