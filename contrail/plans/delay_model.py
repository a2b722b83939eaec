"""A model of late arrival: the chance that a flight arrives more than 15 minutes late.

Features are schedule attributes known before departure: carrier, origin,
destination, month, ISO weekday, scheduled hour and distance. Training is
Spark ML's distributed logistic regression over one-hot features; the fitted
pipeline is saved so later flights can be scored without refitting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.dates import date_from_parts, iso_weekday
from contrail.functions.parsing import finite
from contrail.plans.silver import FLIGHT_KEY, silver_flights_frame
from contrail.session import new_scratch_dir

LATE_MINUTES = 15
SPLIT_DATE = dt.date(2024, 7, 1)
# Stands for a missing code, so that a missing code is a category of its own.
MISSING_CODE = "(missing)"


def labelled_flights(silver: DataFrame) -> DataFrame:
    """Flights with a real date and a finite arrival delay, with features and the 0/1 label."""
    d = date_from_parts(F.col("year"), F.col("month"), F.col("day"))
    f = silver.withColumn("flight_date", d).filter(F.col("flight_date").isNotNull() & finite(F.col("arr_delay")))
    dist = F.when(finite(F.col("distance")), F.col("distance"))
    def code(name: str):
        # Codes become category names, which may not be empty.
        c = F.col(name)
        return F.when(c.isNull(), F.lit(MISSING_CODE)).when(c == "", F.lit("(empty)")).otherwise(c)

    return f.select(
        *FLIGHT_KEY,
        "flight_date",
        code("carrier").alias("carrier_f"),
        code("origin").alias("origin_f"),
        code("dest").alias("dest_f"),
        F.col("month").cast("string").alias("month_cat"),
        iso_weekday(F.col("flight_date")).cast("string").alias("weekday_cat"),
        F.coalesce(F.col("hour").cast("string"), F.lit(MISSING_CODE)).alias("hour_cat"),
        F.log1p(F.coalesce(dist, F.lit(0.0))).alias("log_distance"),
        dist.isNull().cast("double").alias("distance_missing"),
        (F.col("arr_delay") > LATE_MINUTES).cast("double").alias("label"),
    )


def delay_pipeline() -> Pipeline:
    """Index and one-hot the categorical attributes, then a regularised logistic regression."""
    inputs = ["carrier_f", "origin_f", "dest_f", "month_cat", "weekday_cat", "hour_cat"]
    indexed = [f"{c}_idx" for c in inputs]
    encoded = [f"{c}_vec" for c in inputs]
    indexer = StringIndexer(inputCols=inputs, outputCols=indexed, handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep")
    assembler = VectorAssembler(inputCols=encoded + ["log_distance", "distance_missing"], outputCol="features")
    lr = LogisticRegression(maxIter=50, regParam=0.001, elasticNetParam=0.0)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def train_delay_model(labelled: DataFrame, split: dt.date = SPLIT_DATE) -> PipelineModel:
    """Fit the pipeline on flights dated before ``split``."""
    return delay_pipeline().fit(labelled.filter(F.col("flight_date") < F.lit(split)))


def score_flights(model: PipelineModel, labelled: DataFrame, split: dt.date = SPLIT_DATE) -> DataFrame:
    """p_late for every labelled flight dated ``split`` or later."""
    scored = model.transform(labelled.filter(F.col("flight_date") >= F.lit(split)))
    return scored.select(*FLIGHT_KEY, vector_to_array("probability")[1].alias("p_late"))


def arrival_delay_model(spark: SparkSession, source: str, model_dir: str | None = None) -> DataFrame:
    """Train on the first half of the period, save the model, and score the flights after it."""
    labelled = labelled_flights(silver_flights_frame(spark, source)).checkpoint(eager=True)
    model = train_delay_model(labelled)
    path = model_dir or new_scratch_dir(spark, "delay-model")
    model.write().overwrite().save(path)
    return score_flights(PipelineModel.load(path), labelled)


def roc_auc(scored: DataFrame, labels: DataFrame) -> float:
    """Area under the ROC curve of ``p_late`` against the label, ties counting one half.

    Computed with ranks in Spark: AUC = (sum of positive ranks - P(P+1)/2) / (P N),
    with average ranks for tied scores.
    """
    from pyspark.sql import Window

    j = scored.join(labels.select(*FLIGHT_KEY, "label"), FLIGHT_KEY)
    by_score = j.groupBy("p_late").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos"))
    w = Window.orderBy("p_late").rowsBetween(Window.unboundedPreceding, -1)
    ranked = by_score.withColumn("before", F.coalesce(F.sum("n").over(w), F.lit(0)))
    ranked = ranked.withColumn("avg_rank", F.col("before") + (F.col("n") + 1) / 2.0)
    t = ranked.agg(F.sum(F.col("avg_rank") * F.col("pos")).alias("rs"), F.sum("pos").alias("P"), F.sum("n").alias("T")).first()
    p, n = t["P"], t["T"] - t["P"]
    if not p or not n:
        return float("nan")
    return (t["rs"] - p * (p + 1) / 2.0) / (p * n)
