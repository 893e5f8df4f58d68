"""Batch jobs that start in a log where their last run ended.

An index tells which offsets each file of a log holds.  A run reads only files with offsets behind its position, and only
new files are looked at to extend the index.  A log's files never change, and offsets of a partition arrive in order.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hushflow.plans import outputs
from hushflow.schemas import ENVELOPE, MESSAGE_COLUMNS, RAW_COLUMNS
from hushflow.sources import codecs
from hushflow.sources.logs import distinct_records

INDEX = "file string, partition int, first bigint, last bigint"
POSITIONS = "partition int, last bigint"


def _finished(spark: SparkSession, out: str) -> list[str]:
    return [f"{out}/{n}" for n in outputs.list_dirs(spark, out) if n.startswith("run=") and outputs.committed(spark, f"{out}/{n}/positions")]


def index_files(spark: SparkSession, source: str, index: str) -> DataFrame:
    """The first and last offset of each partition in each file of the log at ``source``, kept in the folder ``index``."""
    known = spark.read.schema(INDEX).parquet(index) if outputs.exists(spark, index) else spark.createDataFrame([], INDEX)
    seen = {unquote(r.file) for r in known.select("file").distinct().collect()}
    new = [f for f in (name.rsplit("#", 1)[0] for name in outputs.list_files(spark, source)) if f not in seen]
    if not new:
        return known
    (spark.read.schema(ENVELOPE).parquet(*new).groupBy(F.col("_metadata.file_path").alias("file"), "partition")
     .agg(F.min("seq").alias("first"), F.max("seq").alias("last")).write.mode("append").parquet(index))
    return spark.read.schema(INDEX).parquet(index)


def read_after(spark: SparkSession, source: str, index: str, positions: DataFrame) -> DataFrame:
    """The records behind ``positions`` (``partition, last``); a partition without a position is read from its start."""
    files = index_files(spark, source, index)
    behind = files.join(positions.withColumnRenamed("last", "_read"), "partition", "left").where("_read is null or last > _read")
    paths = [unquote(r.file) for r in behind.select("file").distinct().collect()]
    if not paths:
        return spark.createDataFrame([], ENVELOPE)
    log = spark.read.schema(ENVELOPE).parquet(*paths)
    # one row for each partition of the log
    read = F.broadcast(positions.select(F.col("partition").alias("_p"), F.col("last").alias("_read")))
    return log.join(read, F.col("partition") == F.col("_p"), "left").where("_read is null or seq > _read").select(*log.columns)


def decode_new_messages(spark: SparkSession, chat_dir: str, out: str) -> DataFrame:
    """Decode what the chat log at ``chat_dir`` gained since the last run with the same ``out``, and return it.

    Each run adds a folder with its messages, its quarantine and the positions that it reached.  The positions are
    written last: a run that stopped before them doesn't count, and the next one writes its folder anew.
    """
    finished = _finished(spark, out)
    before = spark.read.schema(POSITIONS).parquet(f"{finished[-1]}/positions") if finished else spark.createDataFrame([], POSITIONS)
    run = f"{out}/run={len(finished):08d}"
    records = distinct_records(read_after(spark, chat_dir, f"{out}/offsets", before))
    records.write.mode("overwrite").parquet(f"{run}/records")
    records = spark.read.schema(ENVELOPE).parquet(f"{run}/records")
    codecs.decode_messages(records).write.mode("overwrite").parquet(f"{run}/messages")
    codecs.message_quarantine(records).write.mode("overwrite").parquet(f"{run}/quarantine")
    reached = records.groupBy("partition").agg(F.max("seq").alias("last"))
    before.unionByName(reached).groupBy("partition").agg(F.max("last").alias("last")).write.mode("overwrite").parquet(f"{run}/positions")
    return spark.read.parquet(f"{run}/messages").select(*MESSAGE_COLUMNS)


def all_messages(spark: SparkSession, out: str) -> DataFrame:
    """The messages of all finished runs."""
    return spark.read.parquet(*(f"{run}/messages" for run in _finished(spark, out))).select(*MESSAGE_COLUMNS)


def all_quarantined(spark: SparkSession, out: str) -> DataFrame:
    """The malformed records of all finished runs."""
    return spark.read.parquet(*(f"{run}/quarantine" for run in _finished(spark, out))).select(*RAW_COLUMNS)
