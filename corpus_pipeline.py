"""From raw documents to training shards.

Low-quality documents go, one of each group of near copies stays, documents with
benchmark questions go, sources are mixed to their target weights, and the rest is
packed into shards. Every stage is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.decontamination import remove_leaks
from contrail.llm.frames import fresh, read_corpus
from contrail.llm.mixing import mix_documents
from contrail.llm.near_duplicates import drop_near_duplicates
from contrail.llm.quality_model import THRESHOLD, learn_quality, with_quality
from contrail.llm.sharding import shard_documents
from contrail.session import new_scratch_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labelled rows of the raw corpus."""
    model = learn_quality(read_corpus(spark, sf_dir, "documents"), read_corpus(spark, sf_dir, "labels"))
    score, = fresh(docs, "_score")
    return with_quality(docs, model, score).filter(F.col(score) >= THRESHOLD).drop(score)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark questions."""
    return remove_leaks(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as its source's share of the mix asks."""
    return mix_documents(docs)


def pack_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their shard."""
    return shard_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", remove_benchmarks),
    ("source mixing", mix_sources),
    ("sharding", pack_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored in the shared scratch folder."""
    docs = read_corpus(spark, sf_dir, "documents")
    folder = new_scratch_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
