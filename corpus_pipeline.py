"""Prepare a text corpus for training: filter, deduplicate, decontaminate and mix documents.

``STAGES`` lists the steps in order. Each takes the documents that the step
before it kept and returns those that stay, with all their columns. ``run`` applies
them one after another and writes every step's result to shared storage, so a lost
executor never repeats earlier steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortclimate.llm import decontamination, line_dedup, ngram_join, quality_rules, source_mixing
from cohortclimate.llm.storage import written
from cohortclimate.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the current quality policy."""
    rows = docs.select(F.struct("*").alias("document"), "text")
    return quality_rules.quality_ledger(rows).where(quality_rules.passes("v1")).select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut lines that repeat an earlier line of the corpus, up to one edited word."""
    return line_dedup.remove_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return ngram_join.keep_one_per_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents contaminated with benchmark passages."""
    return decontamination.remove_contaminated(docs, read_table(spark, root, "benchmark"))


def sample_balanced_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sample documents so that sources, languages and topics reach their target weights."""
    # The documents' own columns stay apart from the measures, whatever their names.
    measured = source_mixing.measured_documents(
        docs.select(F.struct("*").alias("document"), "doc_id", "source", "lang", "text"))
    rates = source_mixing.mixing_rates(
        measured, source_mixing.balanced_targets(measured), keep=source_mixing.KEPT)
    return source_mixing.sample_mix(measured, rates).where("sampled").select("document.*")


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mixing", sample_balanced_mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages applied to the ``documents`` table in ``root``."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, root))
    return docs
