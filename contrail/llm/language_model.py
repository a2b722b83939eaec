"""Score documents with a word model that backs off to a subword lattice.

Words seen in training are counted. The rest of the probability goes to words
spelled from the pieces of an existing subword vocabulary, summed over all splits
(:mod:`contrail.llm.lattice`). How often each piece is used is learnt from the
training corpus's distinct words; the vocabulary itself stays as it is.

The most frequent words, a bounded number, are broadcast, so most of a text is
scored where it lies; only its rarer words are joined with the counts.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm import textbytes as tb
from contrail.llm.frames import id_remainder
from contrail.llm.lattice import Pieces, expected_counts, word_logs

#: Words that are broadcast at most.
HEAD_WORDS = 1 << 17
#: Passes over the distinct words that fit the use of the pieces.
PASSES = 2


def vocabulary_path(folder: str | None = None) -> str:
    """The SentencePiece model in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _words(block: tb.Block) -> tuple[np.ndarray, tb.Spans, np.ndarray]:
    """Lower-cased (A to Z) bytes, the words in them, and the words' hashes."""
    data = block.data + np.where((block.data >= 65) & (block.data <= 90), 32, 0).astype(np.uint8)
    spans = tb.words(block)
    return data, spans, tb.span_hash(tb.rolling(data), spans.starts, spans.ends)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        learn = batch.column(0).to_numpy(zero_copy_only=False).astype(bool)
        keys, texts, seen, taught = [], [], [], []
        for block in tb.blocks(batch.column(1)):
            data, spans, h = _words(block)
            found, first, which = np.unique(h, return_index=True, return_inverse=True)
            keys.append(found)
            texts.append(tb.cut(data, spans.starts[first], spans.ends[first]))
            seen.append(np.bincount(which, minlength=len(found)))
            taught.append(np.bincount(which, learn[block.first + spans.rows], len(found)))
        if not keys:
            continue
        found, first, which = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        total = lambda parts: pa.array(np.bincount(which, np.concatenate(parts), len(found)).astype(np.int64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.view(np.int64)), pa.concat_arrays(texts).take(pa.array(first)), total(seen), total(taught)],
            ["hash", "word", "seen", "count"],
        )


def count_words(texts: DataFrame) -> DataFrame:
    """``(hash, word, seen, count)`` of all words of ``(learn, text)`` rows; ``count`` covers the rows to learn from."""
    return (
        texts.mapInArrow(_count, "hash bigint, word binary, seen bigint, count bigint")
        .groupBy("hash", "word").agg(F.sum("seen").alias("seen"), F.sum("count").alias("count"))
    )


def fit_pieces(pieces: Pieces, words: DataFrame, passes: int = PASSES) -> Pieces:
    """Piece probabilities by expectation maximisation over the distinct words of training."""
    for _ in range(passes):

        def use(batches: Iterator[pa.RecordBatch], pieces: Pieces = pieces) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(pieces.logs))
            for batch in batches:
                total += expected_counts(pieces, batch.column(0))
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "n"])

        counts = words.filter("count > 0").select("word").mapInArrow(use, "piece bigint, n double").groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
        total = np.zeros(len(pieces.logs))
        total[counts["piece"].to_numpy(np.int64)] = counts["n"]
        pieces = pieces.reweighted(total)
    return pieces


def _frequent(words: DataFrame, most: int) -> DataFrame:
    """The most frequent words, cut at a power of the fourth root of two so that at most ``most`` remain."""
    level = F.floor(F.log2("seen") * 4)
    sizes = sorted(((r[0], r[1]) for r in words.groupBy(level).count().collect()), reverse=True)
    total, least = 0, math.inf
    for at, n in sizes:
        total += n
        if total > most:
            break
        least = at
    return words.filter(level >= F.lit(float(least)))


def score_texts(docs: DataFrame, learn: Column, pieces: Pieces, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every text under a model learnt from the rows where ``learn`` holds.

    Returns ``(key, n_tokens, n_known, train_tokens, base_score, score)``. Each text
    is its words and an end; NULL reads as empty. ``base_score`` is the same text
    under add-one smoothing. With nothing to learn from, all words are spelled.
    """
    words = count_words(docs.select(F.coalesce(learn, F.lit(False)), text)).checkpoint()
    taught = docs.filter(learn).count()
    in_words, types = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.when(F.col("count") > 0, 1))).first()
    tokens, types = in_words + taught, types + (taught > 0)
    pieces = fit_pieces(pieces, words)
    # As many spelled words as there are types: the Witten-Bell estimate of unseen mass.
    spelled = max(1, types)

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = batch.column(2).to_numpy().astype(np.float64)
            seen = np.log(count, out=np.full(len(count), -np.inf), where=count > 0)
            # In log space throughout: spelling a long word falls below the smallest number.
            spelt = math.log(spelled * spelled / (spelled + 1)) + word_logs(pieces, batch.column(1))
            score = (np.logaddexp(seen, spelt) - math.log(tokens + spelled)) / math.log(10)
            base = np.log10((count + 1) / (tokens + types + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(3), pa.array(count > 0), pa.array(base), pa.array(score)],
                ["hash", "seen", "known", "base", "score"],
            )

    prices = words.select("hash", "word", "count", "seen").mapInArrow(price, "hash bigint, seen bigint, known boolean, base double, score double").checkpoint()
    head = _frequent(prices, HEAD_WORDS).select("hash", "known", "base", "score").toPandas()
    hashes = head["hash"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    hashes, values = hashes[order], head[["known", "base", "score"]].to_numpy(np.float64)[order]

    def price_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in tb.blocks(batch.column(1)):
                _, spans, h = _words(block)
                n = len(block)
                at = np.minimum(np.searchsorted(hashes, h), max(0, len(hashes) - 1))
                common = hashes[at] == h if len(hashes) else np.zeros(len(h), bool)
                sums = [np.bincount(spans.rows[common], values[at[common], k], n) for k in range(3)]
                rare = h[~common].view(np.int64)
                edges = np.searchsorted(spans.rows[~common], np.arange(n + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.first, n), pa.array(np.bincount(spans.rows, minlength=n) + 1),
                        *map(pa.array, sums), pa.ListArray.from_arrays(edges, pa.array(rare)),
                    ],
                    ["key", "n_tokens", "known", "base", "score", "rare"],
                )

    kind = docs.schema[key].dataType.simpleString()
    texts = (
        docs.select(key, text)
        .mapInArrow(price_texts, f"key {kind}, n_tokens bigint, known double, base double, score double, rare array<bigint>")
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )
    rare = (
        texts.select("row", F.explode("rare").alias("hash"))
        .join(prices.select("hash", F.col("known").alias("k"), F.col("base").alias("b"), F.col("score").alias("s")), "hash")
        .groupBy("row").agg(F.count(F.when(F.col("k"), 1)).alias("k"), F.sum("b").alias("b"), F.sum("s").alias("s"))
    )
    end_base = math.log10((taught + 1) / (tokens + types + 1))
    end = math.log10((taught + spelled / (spelled + 1)) / (tokens + spelled))
    more = lambda a, b, c: F.col(a) + F.coalesce(b, F.lit(0)) + c
    return texts.drop("rare").join(rare, "row", "left").select(
        F.col("key").alias(key), "n_tokens", more("known", "k", int(taught > 0)).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), more("base", "b", end_base).alias("base_score"), more("score", "s", end).alias("score"),
    )


def document_likelihoods(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Log10 probability of every document, learnt from six sevenths of them."""
    held_out = id_remainder("doc_id", 7) == 2
    scored = score_texts(docs, ~held_out, Pieces.load(vocabulary))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
