"""Corpus queries over a folder of input tables, each returning one DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortclimate.llm import (backoff_scores, decontamination, license_scan, line_dedup, minhash_dedup, ngram_join,
                               quality_rules, source_mixing, suffix_dedup, url_filter)
from cohortclimate.llm.keys import KEY
from cohortclimate.llm.storage import written
from cohortclimate.sources.tables import read_table

# Addresses to keep or drop, as (host, path, action).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures, failed rules and verdict of every document under the current policy."""
    ledger = quality_rules.quality_ledger(read_table(spark, root, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id", "quality.*",
        (~quality_rules.passes("base")).alias("base_failed"),
        quality_rules.passes("v1").alias("kept"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document lie inside benchmark passages, and of which items."""
    found = decontamination.contamination(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        F.col(KEY[0]).alias("doc_id"), "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page address."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    verdicts = url_filter.judge_urls(read_table(spark, root, "pages").select("page_id", "url"), rules)
    return verdicts.select(F.col(KEY[0]).alias("page_id"), "host", "path", "rule", "verdict")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Sampling rate and draw of every document for balanced sources, languages and topics."""
    docs = read_table(spark, root, "documents")
    # Reading markers and counting words costs more than keeping the few columns they give.
    measured = written(source_mixing.measured_documents(docs).select(
        "doc_id", "source", "lang", "topic", "n_tokens"))
    rates = source_mixing.mixing_rates(
        measured, source_mixing.balanced_targets(measured), keep=source_mixing.KEPT)
    return source_mixing.sample_mix(measured, rates)


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the lines that no earlier line of the corpus repeats."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs)


def near_copy_classes(spark: SparkSession, root: str) -> DataFrame:
    """Class of near copies and number of similar documents of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return ngram_join.similar_documents(docs).select(F.col(KEY[0]).alias("doc_id"), "class_id", "n_links")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    summary = license_scan.license_summary(read_table(spark, root, "documents"))
    return summary.select(F.col(KEY[0]).alias("doc_id"), "n_words", "n_base", "first_word", "last_word",
                          "base_labels", "labels", "score")


def document_fluency(spark: SparkSession, root: str) -> DataFrame:
    """Language-model score of every document against the rest of the corpus."""
    scores = backoff_scores.backoff_scores(read_table(spark, root, "documents").select("doc_id", "text"))
    return scores.select(F.col(KEY[0]).alias("doc_id"), "n_words", "n_seen", "score")


def documents_without_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document an earlier one already has, and a digest of the rest."""
    cut = suffix_dedup.remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    return cut.select(F.col(KEY[0]).alias("doc_id"), "n_bytes", "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Component of near duplicates of every document; the first of each is kept."""
    found = minhash_dedup.near_duplicates(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select(F.col(KEY[0]).alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                        F.col(KEY[0]).eqNullSafe(F.col("component")).alias("kept"))
