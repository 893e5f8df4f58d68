"""Corpus jobs over a folder of tables: ``documents``, ``labels``, ``benchmark`` and ``pages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hushflow.llm import (archives, byte_repeats, decontaminate, exact_copies, license_scan, mixing, quality, quality_rules, ranked_search,
                          simhash, token_counts, word_repeats)
from hushflow.session import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that stand earlier in the corpus."""
    return byte_repeats.measure_byte_repeats(_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of tokens, and whether it exceeds a context of 2,048."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), token_counts.read_vocabulary(spark))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality, as a classifier of labelled documents sees it."""
    return quality.score_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items."""
    found = decontaminate.find_contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.drop("items", "spans")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that stand in an earlier document."""
    return word_repeats.remove_word_repeats(_table(spark, tables_dir, "documents")).drop("text")


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of each document's form and language, and whether rules keep it.  Trusted are good, harmless documents."""
    trusted = _table(spark, tables_dir, "labels").where("quality = 1 and toxic = 0")
    return quality_rules.judge_quality(_table(spark, tables_dir, "documents"), trusted)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near duplicates."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def copied_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of equal texts, and whether it is the one that stays."""
    return exact_copies.exact_copies(_table(spark, tables_dir, "documents"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that share most with each benchmark item."""
    index = ranked_search.build_index(_table(spark, tables_dir, "documents"))
    return ranked_search.search(index, _table(spark, tables_dir, "benchmark"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to web archives, read these back and report each page's record."""
    return archives.archive_pages(_table(spark, tables_dir, "pages"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in each document."""
    return license_scan.find_licenses(_table(spark, tables_dir, "documents"))


# Shares of tokens by language for a corpus that serves speakers of all four.
LANGUAGE_WEIGHTS = {"en": 0.55, "fr": 0.15, "es": 0.15, "de": 0.15}


def language_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The language of the documents that people have looked at for ``labels``; elsewhere it is only what a source claims."""
    return docs.join(labels.select("doc_id").distinct(), "doc_id").select("doc_id", docs["lang"].alias("domain"))


def mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to read each document so that languages have their shares of tokens."""
    docs = _table(spark, tables_dir, "documents")
    return mixing.mix(docs, language_labels(docs, _table(spark, tables_dir, "labels")), LANGUAGE_WEIGHTS)
