"""Supervised subword embeddings that classify document quality.

A document is the average of the learned vectors of its hashed words plus the
average of those of its hashed character n-grams; a softmax layer turns that sum
into class probabilities. numpy trains it by stochastic gradient descent on a
bounded sample of labelled documents; all documents are scored where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm import textbytes as tb
from contrail.llm.frames import id_remainder

WORD_BITS, GRAM_BITS, GRAM = 15, 15, 4
WORD_ROWS, ROWS = 1 << WORD_BITS, (1 << WORD_BITS) + (1 << GRAM_BITS)
#: Labelled documents of each class that training reads at most.
SAMPLE = 2000
#: A word that repeats the one before it counts as this word.
_AGAIN = WORD_ROWS - 1


def features(block: tb.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows of the embedding table that a block's words and n-grams have, each with its document."""
    found = tb.words(block)
    h = tb.span_hash(tb.rolling(block.data), found.starts, found.ends)
    words = (h >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    again = np.flatnonzero((h[1:] == h[:-1]) & (found.rows[1:] == found.rows[:-1])) + 1
    words[again] = _AGAIN
    n = max(0, len(block.data) - GRAM + 1)
    code = np.zeros(n, np.uint32)
    for k in range(GRAM):
        code = (code << np.uint32(8)) | block.data[k : k + n]
    grams = ((code * np.uint32(2654435769)) >> np.uint32(32 - GRAM_BITS)).astype(np.int64) + WORD_ROWS
    rows = np.repeat(np.arange(len(block)), np.diff(block.offsets))
    inside = rows[:n] == rows[GRAM - 1 :] if n else np.zeros(0, bool)
    return words, found.rows, grams[inside], rows[:n][inside]


@dataclass
class QualityModel:
    """Vectors, output layer and the log-odds that undo the balanced sample."""

    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, block: tb.Block) -> np.ndarray:
        """Probability of class 1 for each row; a text without features has the class's prior."""
        words, word_rows, grams, gram_rows = features(block)
        # Averaging and the output layer are both linear, so each vector meets the layer once.
        pull = self.vectors @ (self.weights[:, 1] - self.weights[:, 0])
        n = len(block)
        logit = np.full(n, self.bias[1] - self.bias[0], np.float64)
        for rows, of in ((words, word_rows), (grams, gram_rows)):
            logit += np.bincount(of, pull[rows], n) / np.maximum(1, np.bincount(of, minlength=n))
        return 1 / (1 + np.exp(-np.clip(logit, -500, 500)))


def train(examples: pa.Table, prior: float, dim: int = 8, steps: int = 300, batch: int = 64, rate: float = 0.5, seed: int = 1) -> QualityModel:
    """Fit by stochastic gradient descent with a falling rate.

    ``examples`` has ``label`` (0 or 1), ``rows`` and ``shares``: the table rows
    of a document and the share each has of its average. ``prior`` is the share of label 1 among all labelled documents.
    With one class only, every text gets a probability near that class.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dim, 1 / dim, (ROWS, dim))
    weights, bias = rng.normal(0, 0.5, (dim, 2)), np.zeros(2)
    labels = examples["label"].to_numpy()
    if len(np.unique(labels)) < 2:
        return QualityModel(np.zeros((ROWS, dim)), weights, np.array([0.0, np.log((prior + 1e-3) / (1 - prior + 1e-3))]))
    lists = examples["rows"].combine_chunks(), examples["shares"].combine_chunks()
    edges, (all_rows, all_shares) = lists[0].offsets.to_numpy(), (x.values.to_numpy() for x in lists)
    groups = [np.flatnonzero(labels == k) for k in (0, 1)]
    momentum = np.zeros_like(vectors)
    for step in range(steps):
        pick = np.concatenate([rng.choice(g, batch // 2) for g in groups])
        own = np.concatenate([np.arange(edges[i], edges[i + 1]) for i in pick])
        rows, shares = all_rows[own], all_shares[own].astype(np.float64)
        of = np.repeat(np.arange(len(pick)), edges[pick + 1] - edges[pick])
        hidden = np.stack([np.bincount(of, vectors[rows, k] * shares, len(pick)) for k in range(dim)], 1)
        logits = hidden @ weights + bias
        p = np.exp(logits - logits.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        error = (p - np.eye(2)[labels[pick]]) / len(pick)
        pull = error @ weights.T
        used, where = np.unique(rows, return_inverse=True)
        slope = np.stack([np.bincount(where, shares * pull[of, k], len(used)) for k in range(dim)], 1)
        # Rare rows see few examples: scale each row's step by the slopes it has met.
        momentum[used] += slope**2
        fall = rate * (1 - step / steps)
        vectors[used] -= fall * slope / np.sqrt(momentum[used] + 1e-8)
        weights -= fall * hidden.T @ error
        bias -= fall * error.sum(0)
    odds = np.log((prior + 1e-6) / (1 - prior + 1e-6))
    return QualityModel(vectors, weights, bias + np.array([0.0, odds]))


def _averages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, shares = [], []
        for block in tb.blocks(batch.column(1)):
            words, word_docs, grams, gram_docs = features(block)
            for i in range(len(block)):
                parts = [p[np.searchsorted(d, i) : np.searchsorted(d, i, "right")] for p, d in ((words, word_docs), (grams, gram_docs))]
                counted = [np.unique(p, return_counts=True) for p in parts]
                rows.append(np.concatenate([u for u, _ in counted]).astype(np.int32))
                shares.append(np.concatenate([c / max(1, c.sum()) for _, c in counted]).astype(np.float32))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(rows, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))],
            ["label", "rows", "shares"],
        )


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, key: str = "doc_id", text: str = "text", label: str = "quality") -> QualityModel:
    """Learn from at most ``sample`` documents of each class, chosen by the hash of their key.

    ``labels`` has ``key`` and ``label``. Keys with NULL or contradicting labels teach nothing.
    """
    known = (
        labels.filter(F.col(key).isNotNull())
        .groupBy(key).agg(F.min(label).alias("label"), F.max(label).alias("_most"))
        .filter((F.col("label") == F.col("_most")) & F.col("label").isin(0, 1)).select(key, F.col("label").cast("int"))
    )
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    prior = counts.get(1, 0) / sum(counts.values()) if counts else 0.5
    picked = [known.filter(F.col("label") == k).orderBy(F.xxhash64(key), key).limit(sample) for k in (0, 1)]
    chosen = picked[0].union(picked[1])
    texts = docs.filter(F.col(text).isNotNull()).select(key, text).join(F.broadcast(chosen), key).dropDuplicates([key])
    examples = texts.select("label", text).mapInArrow(_averages, "label int, rows array<int>, shares array<float>")
    return train(examples.toArrow(), prior)


def score_quality(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, score)`` of every document: the probability of label 1. NULL reads as an empty text."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [model.scores(b) for b in tb.blocks(batch.column(1))]
            if parts:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(parts))], [key, "score"])

    return docs.select(key, text).mapInArrow(score, f"`{key}` {docs.schema[key].dataType.simpleString()}, score double")


#: Documents below this probability of good quality are rejected.
THRESHOLD = 0.3


def held_out(key: str = "doc_id") -> Column:
    """Documents whose labels the registered model never sees."""
    return F.coalesce(id_remainder(key, 5) == 0, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """The model from all labelled documents that are not held out."""
    return fit_quality(docs, labels.filter(~held_out()))


def document_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality score and verdict of every document."""
    return score_quality(docs, learn_quality(docs, labels)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def with_quality(docs: DataFrame, model: QualityModel, name: str, text: str = "text") -> DataFrame:
    """``docs`` with the score of each row in column ``name``; all other columns stay as they are."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        column = pa.array(texts, pa.large_string(), from_pandas=True)
        return pd.Series(np.concatenate([model.scores(b) for b in tb.blocks(column)] or [np.zeros(0)]))

    return docs.withColumn(name, score(text))
