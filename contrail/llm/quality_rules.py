"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one bit per failed rule, so a new policy, or the question what a rule costs,
needs no second look at the texts: both are bitwise arithmetic on the ledger.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm import textbytes as tb

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_upper", "n_lower",
)


def _rules() -> dict[str, Column]:
    """Failure conditions by name; a rule's bit is its position, so new rules go last."""
    c = F.col
    return {
        "few_words": c("n_words") < 50,
        "repeated_windows": 100 * c("n_repeat_words") > 50 * c("n_words"),
        "symbols": 10 * c("n_symbols") > c("n_words"),
        "short_words": c("word_chars") < 2 * c("n_words"),
        "long_words": c("word_chars") > 15 * c("n_words"),
        "repeated_lines": 100 * c("n_dup_lines") > 30 * c("n_lines"),
        "capitals": c("n_upper") > c("n_lower"),
    }


RULES = ("few_words", "repeated_windows", "symbols", "short_words", "long_words", "repeated_lines", "capitals")


@dataclass(frozen=True)
class Policy:
    """A named choice of rules; a document that fails any of them is rejected."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << RULES.index(r) for r in self.rules)


BASE = Policy("base", ("few_words", "repeated_windows"))
STANDARD = Policy("standard-1", RULES)

_SYMBOLS = np.zeros(256, np.uint8)
_SYMBOLS[list(b"#*$%&|<>")] = 1


def measure_block(block: tb.Block) -> dict[str, np.ndarray]:
    """The measurements of each row of a block."""
    n, data = len(block), block.data
    words = tb.words(block)
    prefix = tb.rolling(data)
    count = lambda rows: np.bincount(rows, minlength=n).astype(np.int64)
    chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    out = {
        "n_words": count(words.rows),
        "word_chars": np.bincount(words.rows, chars[words.ends] - chars[words.starts], n).astype(np.int64),
        "n_symbols": block.per_row(_SYMBOLS[data]),
        "n_upper": block.per_row((data >= 65) & (data <= 90)),
        "n_lower": block.per_row((data >= 97) & (data <= 122)),
    }
    lines = tb.lines(block)
    filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    rows = lines.rows[filled]
    keys = tb.in_row(tb.span_hash(prefix, lines.starts[filled], lines.ends[filled]), rows)
    _, first = np.unique(keys, return_index=True)
    out["n_lines"] = count(rows)
    out["n_dup_lines"] = count(rows) - count(rows[first])
    at, hashes = tb.windows(tb.span_hash(prefix, words.starts, words.ends), words.rows, 3)
    at = at[tb.repeated(tb.in_row(hashes, words.rows[at]))]
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[at + k] = True
    out["n_repeat_words"] = count(words.rows[covered])
    return out


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [measure_block(b) for b in tb.blocks(batch.column(1))]
        if parts:
            made = [np.concatenate([p[m] for p in parts]) for m in MEASURES]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, made)], [batch.schema.names[0], *MEASURES])


def rule_ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, all measurements and ``failed``, a bit per failed rule.

    NULL and empty texts have no words and no lines. Repeated rows each get a
    row; other columns of ``docs`` are left out.
    """
    kind = docs.schema[key].dataType.simpleString()
    schema = ", ".join([f"`{key}` {kind}", *(f"{m} bigint" for m in MEASURES)])
    measured = docs.select(key, text).mapInArrow(_measure, schema)
    bits = sum((F.when(fails, F.lit(1 << k)).otherwise(0) for k, fails in enumerate(_rules().values())), F.lit(0))
    return measured.withColumn("failed", bits.cast("long"))


def passes(policy: Policy) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failed").bitwiseAND(policy.mask) == 0


def rule_costs(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """What each rule of a policy costs: ``(rule, n_failed, n_only)``.

    ``n_only`` counts the documents that only this rule rejects, so dropping the
    rule alone would bring back that many.
    """
    seen = F.col("failed").bitwiseAND(policy.mask)
    per_mask = ledger.groupBy(seen.alias("failed")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << RULES.index(r)).cast("long").alias("bit")) for r in policy.rules)))
    hit = F.col("failed").bitwiseAND(F.col("r.bit")) != 0
    return (
        per_mask.withColumn("r", rules)
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only"),
        )
    )


def policy_outcomes(ledger: DataFrame, policies: Mapping[str, Policy] | None = None) -> DataFrame:
    """``(version, n_kept, n_documents)`` of each policy over one ledger."""
    chosen = list((policies or {p.version: p for p in (BASE, STANDARD)}).values())
    per_mask = ledger.groupBy("failed").agg(F.count(F.lit(1)).alias("n"))
    versions = F.explode(F.array(*(F.struct(F.lit(p.version).alias("version"), F.lit(p.mask).cast("long").alias("mask")) for p in chosen)))
    kept = F.col("failed").bitwiseAND(F.col("p.mask")) == 0
    return (
        per_mask.withColumn("p", versions)
        .groupBy("p.version")
        .agg(F.sum(F.when(kept, F.col("n")).otherwise(0)).alias("n_kept"), F.sum("n").alias("n_documents"))
    )


def document_quality_rules(docs: DataFrame) -> DataFrame:
    """Measurements of every document, whether it fails the base rules, and whether the standard policy keeps it."""
    return rule_ledger(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE)).alias("base_failed"), passes(STANDARD).alias("kept"), "failed",
    )
