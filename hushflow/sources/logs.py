"""Scanning keyed logs into the shared envelope, as batches or streams.

A log is a folder (or file) of Parquet records with the envelope schema:
``key, value, partition, seq, ts, headers``.  Log order is ``(partition, seq)``;
rows that agree on ``(partition, seq)`` are copies of one record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hushflow.schemas import ENVELOPE, ENVELOPE_COLUMNS


def read_log(spark: SparkSession, source: str | DataFrame, streaming: bool = False,
             max_files_per_trigger: int | None = None) -> DataFrame:
    """Scan a whole log from its earliest record, keeping every row unchanged.

    ``source`` is a path, or a DataFrame (a streaming one where a stream is
    asked for) of envelope rows or of records as a Kafka source gives them.

    Batch reads are plain Parquet scans, so filters and projections applied
    later reach the scan.  Streaming reads use the file source with a fixed
    schema; read positions live in the query's checkpoint, so a restart neither
    skips nor repeats a file.
    """
    if not isinstance(source, str):
        return from_kafka_records(source) if "offset" in source.columns else source.select(*ENVELOPE_COLUMNS)
    if streaming:
        return stream_files(spark, source, ENVELOPE, max_files_per_trigger).select(*ENVELOPE_COLUMNS)
    return spark.read.schema(ENVELOPE).parquet(source).select(*ENVELOPE_COLUMNS)


def stream_files(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming Parquet scan of a folder, or of one file through its folder.

    The file source watches folders; a single file is read by watching its
    folder with a filter on the file name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, source):
        folder, _, name = source.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder or "/")
    return reader.parquet(source)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def one_per(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one row per value of ``keys`` where rows sharing it are exact copies.

    A window row number rather than ``dropDuplicates``: the window keeps every
    column as it is (no aggregation buffers for arrays of structs) and runs on
    data already clustered by ``keys`` without another shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*keys)
    return df.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per ``(partition, seq)``: exact copies of a record collapse.

    Copies are identical in every column, so any survivor is correct.  One hash
    shuffle by offset brings copies together and spreads the records for the
    decoding that follows, whatever the size and layout of the input.
    """
    spark = log.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return one_per(log.repartition(parts, "partition", "seq"), ["partition", "seq"])


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Kafka source rows (binary key/value, offset, timestamp, headers) as the envelope.

    Use on ``spark.read.format("kafka")`` or ``readStream.format("kafka")``
    with ``startingOffsets=earliest``; the topic's offset becomes ``seq`` and
    its record timestamp ``ts``.  Needs the Spark Kafka connector on the
    classpath.
    """
    return records.select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        F.col("partition").cast("int").alias("partition"), F.col("offset").cast("bigint").alias("seq"),
        F.col("timestamp").alias("ts"), F.col("headers"))


def to_kafka_records(log: DataFrame, topic: str) -> DataFrame:
    """Envelope rows as records for ``topic``, in the form a Kafka sink takes.

    Write with ``write.format("kafka")`` (``kafka.acks=all`` for durable
    appends); the broker assigns partitions, offsets and log times.  The sink
    passes over ``source_partition`` and ``source_seq``, which name the record
    that a row was made from.
    """
    return log.select(
        F.lit(topic).alias("topic"), F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"), "headers",
        F.col("partition").alias("source_partition"), F.col("seq").alias("source_seq"))


def read_kafka_log(spark: SparkSession, servers: str, topic: str, streaming: bool = False) -> DataFrame:
    """Scan a Kafka topic from its earliest record into the envelope."""
    reader = spark.readStream if streaming else spark.read
    records = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
               .option("subscribe", topic).option("startingOffsets", "earliest")
               .option("includeHeaders", "true").load())
    return from_kafka_records(records)
