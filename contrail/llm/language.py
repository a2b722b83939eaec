"""Language identification with bit-sliced Bloom filters of character n-grams.

One Bloom filter per language would need one probe per language. Here the
filters lie side by side: each slot holds one bit per language, so ANDing an
n-gram's slots yields the set of all languages that contain it. A text's hits per
language, corrected for the false positives that the filter's fill predicts,
decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm import textbytes as tb
from contrail.llm.frames import id_remainder

GRAM = 5
#: An n-gram belongs to a language if it makes up this share of the language's n-grams,
#: so a language has at most 1 / SHARE of them, whatever the corpus.
SHARE = 2e-5
#: Documents of a language that training reads at most.
SAMPLE = 2000
SLOT_BITS, PROBES = 20, 2
UNKNOWN = "und"


def letters(text: str):
    """Lower-case letters of a text, every run of other characters one space, one at each end."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{M}]+", " ")), F.lit(" "))


def grams(block: tb.Block) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a block, as numbers, and the row of each."""
    n = max(0, len(block.data) - GRAM + 1)
    code = np.zeros(n, np.uint64)
    for k in range(GRAM):
        code = (code << np.uint64(8)) | block.data[k : k + n]
    rows = np.repeat(np.arange(len(block)), np.diff(block.offsets))
    inside = rows[:n] == rows[GRAM - 1 :] if n else np.zeros(0, bool)
    return code[inside], rows[:n][inside]


def _slots(codes: np.ndarray) -> list[np.ndarray]:
    h = tb.mix(codes)
    return [(h >> np.uint64(k * SLOT_BITS)) & np.uint64((1 << SLOT_BITS) - 1) for k in range(PROBES)]


@dataclass
class LanguageFilter:
    """``slots[i]`` has bit ``k`` set if language ``k`` of this plane of up to 64 uses slot ``i``."""

    languages: list[str]
    planes: list[np.ndarray]

    @classmethod
    def build(cls, languages: list[str], codes: list[np.ndarray]) -> LanguageFilter:
        planes = [np.zeros(1 << SLOT_BITS, np.uint64) for _ in range(0, len(languages), 64)]
        for k, own in enumerate(codes):
            for at in _slots(own):
                planes[k // 64][at] |= np.uint64(1 << k % 64)
        return cls(languages, planes)

    def corrected(self, codes: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
        """Per row and language, the n-grams that the language really contains."""
        total = np.bincount(rows, minlength=n)
        out = np.zeros((n, len(self.languages)))
        slots = _slots(codes)
        for p, plane in enumerate(self.planes):
            mask = plane[slots[0]]
            for at in slots[1:]:
                mask &= plane[at]
            for k in range(p * 64, min(len(self.languages), p * 64 + 64)):
                bit = np.uint64(1 << k % 64)
                hits = np.bincount(rows[(mask & bit) != 0], minlength=n)
                wrong = np.mean((plane & bit) != 0) ** PROBES
                out[:, k] = np.maximum(0, hits - wrong * total) / (1 - wrong)
        return out

    def decide(self, block: tb.Block) -> tuple[np.ndarray, np.ndarray]:
        """Index of each row's language and its share of all languages' hits."""
        codes, rows = grams(block)
        hits = self.corrected(codes, rows, len(block))
        best = hits.argmax(1)
        top = hits[np.arange(len(block)), best]
        return best, np.where(top > 0, top / np.maximum(hits.sum(1), 1e-300), 1 / len(self.languages))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch.column(0).dictionary_encode()
        names, index = languages.dictionary, languages.indices.to_numpy(zero_copy_only=False)
        for block in tb.blocks(batch.column(1), 8 * tb.BLOCK_BYTES):
            codes, rows = grams(block)
            of = index[block.first + rows]
            for k in np.unique(of):
                found, times = np.unique(codes[of == k], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(names[int(k)], len(found)), pa.array(found.astype(np.int64)), pa.array(times.astype(np.int64))],
                    ["lang", "gram", "n"],
                )


def fit_languages(docs: DataFrame, sample: int = SAMPLE, share: float = SHARE, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageFilter:
    """Learn the filters from about ``sample`` labelled documents of each language, chosen by the hash of their key."""
    known = docs.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = known.groupBy(F.col(lang).alias("_lang")).agg(F.count(F.lit(1)).alias("_n"))
    part = F.shiftrightunsigned(F.xxhash64(key), 11) * F.lit(2.0**-53)
    # One row per language is broadcast, so no text is shuffled to meet its language's size.
    chosen = known.join(F.broadcast(sizes), F.col(lang) == F.col("_lang")).filter(part * F.col("_n") <= sample)
    counts = (
        chosen.select(F.col(lang).alias("lang"), letters(text).alias("text"))
        .mapInArrow(_count, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .checkpoint()
    )
    totals = counts.groupBy(F.col("lang").alias("_lang")).agg(F.sum("n").alias("_total"))
    frequent = counts.join(totals, F.col("lang") == F.col("_lang")).filter(F.col("n") >= F.col("_total") * share).select("lang", "gram").toPandas()
    found = {name: own.gram.to_numpy().astype(np.uint64) for name, own in frequent.groupby("lang")}
    return LanguageFilter.build(sorted(found), [found[k] for k in sorted(found)])


def identify_languages(docs: DataFrame, filters: LanguageFilter, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, lang_pred, score)`` of every document from its whole text.

    Texts without a letter (marks and digits are none), and all texts if no language
    was learnt, are ``und`` with score 0. Equal hits go to the language that sorts first.
    Repeated rows are each answered.
    """
    names = pa.array([*filters.languages, UNKNOWN])
    unknown = len(filters.languages)

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lettered = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            for block in tb.blocks(batch.column(1)):
                blank = ~lettered[block.first : block.first + len(block)]
                if unknown:
                    best, score = filters.decide(block)
                else:
                    best, score, blank = np.zeros(len(block), np.int64), np.zeros(len(block)), np.ones(len(block), bool)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.first, len(block)),
                        names.take(pa.array(np.where(blank, unknown, best))),
                        pa.array(np.where(blank, 0.0, score)),
                    ],
                    [key, "lang_pred", "score"],
                )

    kind = docs.schema[key].dataType.simpleString()
    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return docs.select(key, letters(text).alias("text"), lettered.alias("lettered")).mapInArrow(decide, f"`{key}` {kind}, lang_pred string, score double")


def document_languages(docs: DataFrame) -> DataFrame:
    """The language of every document, learnt from two thirds of the labelled ones."""
    out = F.coalesce(id_remainder("doc_id", 3) == 1, F.lit(False))
    filters = fit_languages(docs.filter(id_remainder("doc_id", 3) != 1))
    return identify_languages(docs, filters).select("doc_id", out.alias("held_out"), "lang_pred", "score")
