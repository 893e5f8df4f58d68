"""From raw documents to a mix for training: good texts, near copies once, no repeats, no benchmark items, languages in balance.

``STAGES`` lists the steps.  Each takes ``(spark, docs, sf_dir)``, works on all documents that it is given
and returns those that go on, with the same columns; the last adds how often each is to be read.  An id names
a document: rows that share it stay or go together.  Documents may have further columns of any name; the last step
replaces those called ``rate`` and ``copies``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hushflow.llm.byte_repeats import remove_byte_repeats
from hushflow.llm.decontaminate import find_contamination
from hushflow.llm.mixing import copies, mix
from hushflow.llm.quality import score_quality
from hushflow.llm.queries import LANGUAGE_WEIGHTS, language_labels
from hushflow.llm.simhash import near_duplicates
from hushflow.llm.texts import stored
from hushflow.session import table_path


def _free(docs: DataFrame, name: str) -> str:
    """``name``, longer if ``docs`` has such a column already."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ids are among ``kept``, null ids included."""
    key = _free(docs, "id")
    return docs.join(kept.withColumnRenamed("doc_id", key), docs["doc_id"].eqNullSafe(F.col(key)), "left_semi")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    scored = score_quality(docs, labels).where("predicted = 1").select("doc_id")
    return _only(docs, scored)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id."""
    first = near_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id")
    return _only(docs, first)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without long strings that stand earlier; documents of which nothing is left go."""
    n_removed = _free(docs, "n_removed")
    cut = remove_byte_repeats(docs).toDF(*docs.columns, n_removed).where((F.col(n_removed) == 0) | F.col("text").rlike(r"\S"))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select([F.col(f"`{c}`") for c in docs.columns])


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't give benchmark items away."""
    found = find_contamination(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return _only(docs, found.where("not contaminated").select("doc_id"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with ``rate`` and ``copies``, how often to read each so that languages have their shares."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    docs = docs.drop("rate", "copies")
    key = _free(docs, "id")
    rates = mix(docs, language_labels(docs, labels), LANGUAGE_WEIGHTS).withColumn("copies", copies())
    rates = rates.select(F.col("doc_id").alias(key), "rate", "copies").dropDuplicates([key])
    return docs.join(rates, docs["doc_id"].eqNullSafe(F.col(key))).drop(key)


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("suffix-array dedup", cut_repeats),
    ("benchmark decontamination", drop_benchmark_texts),
    ("mixing sources to target weights", mix_languages),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder before the next reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
