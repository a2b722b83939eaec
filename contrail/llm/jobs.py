"""The corpus operators as jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.llm import (
    decontamination,
    fill_in_middle,
    importance,
    language,
    language_model,
    licences,
    mixing,
    near_duplicates,
    quality_model,
    quality_rules,
    repeats,
    sharding,
    warc,
)
from contrail.llm.frames import read_corpus


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, also with changed numbers or names."""
    return decontamination.find_leaks(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates.group_near_duplicates(read_corpus(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document."""
    return language.document_languages(read_corpus(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to WARC archives and read back."""
    return warc.archive_pages(read_corpus(spark, folder, "pages"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of each document under a subword lattice model."""
    return language_model.document_likelihoods(read_corpus(spark, folder, "documents"), language_model.vocabulary_path())


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document, none above the byte limit."""
    return sharding.document_shards(read_corpus(spark, folder, "documents"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in documents, by family."""
    return licences.document_licences(read_corpus(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The learnt quality score of each document."""
    return quality_model.document_quality(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "labels"))


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measurements and verdicts of each document."""
    return quality_rules.document_quality_rules(read_corpus(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document the target mix of sources takes."""
    return mixing.source_mix(read_corpus(spark, folder, "documents"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that look most like the benchmark, drawn by importance."""
    return importance.resampled_documents(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents rearranged to train filling in a missing middle."""
    return fill_in_middle.rearranged_documents(read_corpus(spark, folder, "documents"))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages that occur more than once in the corpus."""
    return repeats.unrepeated_documents(read_corpus(spark, folder, "documents"))
