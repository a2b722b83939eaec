"""Find licence notices with a paragraph classifier and confirm them by template.

A multinomial logistic regression over word n-grams is trained on paragraphs of
known licences and on ordinary paragraphs of the corpus, which form the class
``unknown``. Its penalty leaves few n-grams with a weight. Paragraphs without any
of those have the constant score of ``unknown``, so the scan joins n-grams with
the few weights and sums them per paragraph. A prediction counts if it is surer
than held-out ordinary paragraphs ever are and a template of its family agrees.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.frames import window_hashes
from contrail.llm.licence_texts import LICENCE_PARAGRAPHS

UNKNOWN = "unknown"
#: Words in an n-gram: single words are too common to carry a weight.
SIZES = (2, 3)
#: Ordinary paragraphs that training and calibration read at most.
BACKGROUND = 4000
#: Words in the pieces of longer templates that training also sees.
PIECE = 12
#: Share of a template's weighted n-grams that a paragraph must have.
AGREEMENT = 0.5
#: Words in a line that can be part of a wrapped paragraph, and lines that such a paragraph has at most.
WRAPPED_WORDS, WRAPPED_LINES = 30, 16
#: The start of a line up to the end of its second word, whatever indents it.
_TWO_WORDS = r"^[^\p{L}\p{M}\p{N}]*+[\p{L}\p{M}\p{N}]++(?:[^\p{L}\p{M}\p{N}]++[\p{L}\p{M}\p{N}]++)?"
#: Share of held-out ordinary paragraphs that may look like a licence.
FALSE_ALARMS = 0.001


def paragraph_words(text: str) -> Column:
    """Lower-case words of letters and digits."""
    return F.filter(F.split(F.lower(F.col(text)), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


def ngrams(words: str) -> Column:
    """Distinct hashed n-grams of an array of words."""
    return F.array_distinct(F.concat(*(window_hashes(words, n) for n in SIZES)))


def _grams_of(lines: DataFrame, line: str = "line") -> DataFrame:
    """``lines`` with the hashed n-grams of a text column in its place."""
    words = lines.withColumn("words", paragraph_words(line)).drop(line)
    return words.withColumn("grams", ngrams("words"))


def licence_templates(spark: SparkSession, paragraphs: Sequence[tuple[str, str]] = LICENCE_PARAGRAPHS) -> DataFrame:
    """``(family, words, grams)`` of the known licence paragraphs."""
    return _grams_of(spark.createDataFrame(list(paragraphs), "family string, line string"))


def ordinary_paragraphs(docs: DataFrame, known: DataFrame, most: int = BACKGROUND, key: str = "doc_id", text: str = "text") -> DataFrame:
    """At most ``most`` paragraphs of documents chosen by the hash of their key, less those made of licence n-grams."""
    draw = F.shiftrightunsigned(F.xxhash64(key), 11) * F.lit(2.0**-53)
    chosen = docs.filter(draw * docs.count() < most / 2)
    lines = chosen.select(F.explode(F.split(text, "\n")).alias("line")).limit(most)
    licence = known.select(F.array_distinct(F.flatten(F.collect_set("grams"))).alias("licence"))
    mostly = F.size(F.array_intersect("grams", "licence")) * 2 >= F.size("grams")
    return _grams_of(lines).join(F.broadcast(licence)).filter(~mostly).select("words", "grams")


@dataclass
class LicenceModel:
    """Families with ``unknown`` last, their biases, the n-grams that carry weights, and the least probability of a licence."""

    families: list[str]
    biases: list[float]
    weights: DataFrame
    cutoff: float = 0.5


def fit_licences(known: DataFrame, ordinary: DataFrame) -> LicenceModel:
    """Train on the known paragraphs, pieces of them, and half of the ordinary ones; calibrate on the other half."""
    spark = known.sparkSession
    starts = f"sequence(0, greatest(size(words) - {PIECE}, 0), 4)"
    pieces = known.select("family", F.explode(F.expr(f"transform({starts}, i -> slice(words, i + 1, {PIECE}))")).alias("words"))
    learnt = F.pmod(F.xxhash64("words"), F.lit(2)) == 0
    families = [*(r[0] for r in known.select("family").distinct().orderBy("family").collect()), UNKNOWN]
    rows = (
        known.select("family", "grams")
        .union(pieces.select("family", ngrams("words")))
        .union(ordinary.filter(learnt).select(F.lit(UNKNOWN), "grams"))
        .select((F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1).cast("double").alias("label"), F.col("grams").cast("array<string>").alias("grams"))
        .coalesce(1)
        .checkpoint()
    )
    # Only n-grams of licences can speak for one; ordinary paragraphs show which of those do not.
    vocabulary = [str(r[0]) for r in known.select(F.explode("grams").alias("gram")).distinct().orderBy("gram").collect()]
    vectors = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="grams", outputCol="features")
    vectors.setBinary(True)
    fitted = LogisticRegression(family="multinomial", regParam=1e-4, elasticNetParam=0.5, maxIter=50).fit(vectors.transform(rows))
    columns = fitted.coefficientMatrix.toArray().T.tolist()
    table = [(int(gram), own) for gram, own in zip(vocabulary, columns) if any(own)]
    model = LicenceModel(families, fitted.interceptVector.toArray().tolist(), spark.createDataFrame(table, "gram bigint, weights array<double>"))
    unseen = ordinary.filter(~learnt).select(F.monotonically_increasing_id().alias("row"), "words").checkpoint()
    alarms = [r[0] for r in family_scores(unseen, model).select("probability").orderBy(F.desc("probability")).collect()]
    allowed = int(FALSE_ALARMS * unseen.count())
    model.cutoff = max(model.cutoff, alarms[allowed] if len(alarms) > allowed else 0.0)
    return model


def family_scores(paragraphs: DataFrame, model: LicenceModel) -> DataFrame:
    """``paragraphs``, rows of ``words``, with ``family``, ``probability`` and ``found`` where an n-gram has a weight.

    ``found`` lists those n-grams. All other paragraphs are ``unknown``.
    """
    keys = [c for c in paragraphs.columns if c != "words"]
    return _judged(paragraphs.select(*keys, F.explode(ngrams("words")).alias("gram")).join(F.broadcast(model.weights), "gram"), model, keys)


def _judged(weighted: DataFrame, model: LicenceModel, keys: list[str]) -> DataFrame:
    """Family and probability of each of ``keys`` from the ``weights`` of its distinct n-grams."""
    sums = [F.sum(F.col("weights")[k]).alias(f"_{k}") for k in range(len(model.families))]
    summed = weighted.groupBy(*keys).agg(*sums, F.collect_set("gram").alias("found"))
    logits = F.array(*(F.col(f"_{k}") + b for k, b in enumerate(model.biases)))
    return (
        summed.select(*keys, "found", logits.alias("logits"))
        .withColumn("top", F.array_max(F.slice("logits", 1, len(model.families) - 1)))
        .select(
            *keys, "found",
            F.element_at(F.array(*map(F.lit, model.families)), F.array_position("logits", F.col("top")).cast("int")).alias("family"),
            (1 / F.aggregate("logits", F.lit(0.0), lambda total, z: total + F.exp(z - F.col("top")))).alias("probability"),
        )
    )


def find_licences(docs: DataFrame, model: LicenceModel, known: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, paragraph, family, probability, agreement)`` of every licence paragraph.

    Paragraphs are the lines of a text, counted from 0. A notice wrapped over
    several short lines is reported at the first that has a part of it and is no notice itself. ``agreement`` is the share
    of the closest template's weighted n-grams that the paragraph has. NULL and
    empty texts have none; repeated rows are reported each.
    """
    # Each line beside the next, in one pass: looking the next up by its number would split the text for every line.
    lines = F.split(text, "\n")
    follow = F.zip_with(lines, F.slice(lines, 2, 1 << 30), lambda line, after: F.struct(line.alias("line"), F.regexp_substr(after, F.lit(_TWO_WORDS)).alias("next")))
    words = (
        # The row's number comes first: beside the lines, each of them would get its own.
        docs.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"), follow.alias("lines"))
        # The outer form: the other one would test the lines twice, once in a filter of its own.
        .select("key", "row", F.posexplode_outer("lines").alias("paragraph", "at"))
        .select("key", "row", "paragraph", F.col("at.line").alias("line"), F.col("at.next").alias("next"))
        .select("key", "row", "paragraph", paragraph_words("line").alias("words"), F.coalesce(paragraph_words("next"), F.array().cast("array<string>")).alias("next"))
        .withColumn("short", F.size("words") <= WRAPPED_WORDS)
    )
    # N-grams that run on into the next line count for wrapped paragraphs only.
    over = F.concat(F.expr("slice(words, greatest(size(words) - 1, 1), 2)"), F.slice("next", 1, 2))
    grams = words.select("key", "row", "paragraph", "short", ngrams("words").alias("own"), F.when(F.col("short"), over).otherwise(F.array().cast("array<string>")).alias("over"))
    hits = (
        grams.select("key", "row", "paragraph", "short", F.size("own").alias("n"), F.posexplode(F.concat("own", F.array_except(ngrams("over"), "own"))).alias("at", "gram"))
        .join(F.broadcast(model.weights), "gram")
        .checkpoint()
    )
    single = confirmed(_judged(hits.filter("at < n"), model, ["key", "row", "paragraph"]), model, known).checkpoint()
    # Each line is in two windows, so that every run of up to WRAPPED_LINES lines is whole in one.
    near = (
        hits.filter("short").join(single.select("row", "paragraph"), ["row", "paragraph"], "left_anti")
        .withColumn("window", F.explode(F.array(F.floor(F.col("paragraph") / WRAPPED_LINES), F.floor(F.col("paragraph") / WRAPPED_LINES) - 1)))
        .groupBy("key", "row", "window", "gram").agg(F.min("paragraph").alias("first"), F.first("weights").alias("weights"))
        .checkpoint()
    )
    firsts = near.groupBy("row", "window").agg(F.min("first").alias("paragraph"))
    wrapped = (
        confirmed(_judged(near, model, ["key", "row", "window"]), model, known).join(firsts, ["row", "window"])
        .groupBy("key", "row", "paragraph", "family").agg(F.max("probability").alias("probability"), F.max("agreement").alias("agreement"))
    )
    columns = [F.col("key").alias(key), "paragraph", "family", "probability", "agreement"]
    return single.select(*columns).union(wrapped.select(*columns))


def confirmed(scored: DataFrame, model: LicenceModel, known: DataFrame) -> DataFrame:
    """The rows of ``scored`` that are sure enough and agree with a template of their family, with ``agreement``."""
    scored = scored.filter(F.col("probability") >= model.cutoff)
    weighted = model.weights.select(F.collect_set("gram").alias("weighted"))
    forms = (
        known.join(F.broadcast(weighted))
        .select(F.col("family").alias("_family"), F.array_intersect("grams", "weighted").alias("form"))
        .filter(F.size("form") > 0)
        .groupBy("_family").agg(F.collect_list("form").alias("forms"))
    )
    closest = F.array_max(F.transform("forms", lambda form: F.size(F.array_intersect(form, F.col("found"))) / F.size(form)))
    return (
        scored.join(F.broadcast(forms), F.col("family") == F.col("_family"))
        .withColumn("agreement", closest).drop("_family", "forms", "found")
        .filter(F.col("agreement") >= AGREEMENT)
    )


def document_licences(docs: DataFrame) -> DataFrame:
    """Every licence notice in the documents, by family."""
    known = licence_templates(docs.sparkSession)
    return find_licences(docs, fit_licences(known, ordinary_paragraphs(docs, known)), known)
