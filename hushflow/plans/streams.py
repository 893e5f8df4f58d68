"""Streaming and publishing jobs over a folder of log tables.

Each job runs its stream until the input available now is drained, in a fresh
run folder (outputs and checkpoints) under the shared checkpoint folder, and
returns the resulting table read back from what the stream wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hushflow.operators import orders
from hushflow.plans import outputs
from hushflow.plans.batch import BLOCKS, CHAT, ORDERS, REQUESTS, WORDS, requests_table
from hushflow.schemas import ENVELOPE, MESSAGE_COLUMNS
from hushflow.session import run_dir, table_path
from hushflow.sources import codecs
from hushflow.sources.logs import read_log, to_kafka_records
from hushflow.streaming import jobs
from hushflow.streaming.jobs import DRAIN, run_to_end

_MESSAGE_SCHEMA = ("key string, partition int, seq bigint, ts timestamp, id string, senderId string, "
                   "recipientId string, text string, timestamp timestamp")
_ORDER_SCHEMA = "key string, partition int, seq bigint, ts timestamp, id string, username string, createdAt timestamp"
_BROKER_SCHEMA = ("topic string, key binary, value binary, headers array<struct<key:string,value:binary>>, "
                  "source_partition int, source_seq bigint")
_STATUS_SCHEMA = "group string, partition int, seq bigint, order_id string, status string"


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def read_chat_log_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chat log read as a stream to its end, every row delivered once."""
    run = run_dir(spark, "read_chat_log_stream")
    run_to_end(jobs.copy_log_stream(spark, table_path(tables_dir, CHAT), f"{run}/out", f"{run}/checkpoint", DRAIN))
    return outputs.read_batches(spark, f"{run}/out", ENVELOPE)


def ingest_messages_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed message table an ingest stream builds from the chat log."""
    run = run_dir(spark, "ingest_messages_stream")
    run_to_end(jobs.ingest_messages(spark, table_path(tables_dir, CHAT), run, f"{run}/checkpoint", DRAIN))
    return outputs.read_batches(spark, f"{run}/messages", _schema(spark, _MESSAGE_SCHEMA))


def ingest_orders_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed order table an ingest stream builds from the order log."""
    run = run_dir(spark, "ingest_orders_stream")
    run_to_end(jobs.ingest_orders(spark, table_path(tables_dir, ORDERS), run, f"{run}/checkpoint", DRAIN))
    return outputs.read_batches(spark, f"{run}/orders", _schema(spark, _ORDER_SCHEMA))


def moderate_messages_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages delivered by streaming moderation of the chat log."""
    run = run_dir(spark, "moderate_messages_stream")
    run_to_end(jobs.moderate_messages_stream(
        spark, table_path(tables_dir, CHAT), table_path(tables_dir, BLOCKS), table_path(tables_dir, WORDS),
        run, f"{run}/checkpoint", DRAIN))
    filtered = outputs.read_batches(spark, f"{run}/filtered_log", ENVELOPE)
    return codecs.decode_messages(filtered).select(*MESSAGE_COLUMNS)


def moderate_broker_records(spark: SparkSession, messages: DataFrame, blocks: DataFrame, words: DataFrame,
                            topic: str = "filtered_messages") -> DataFrame:
    """Moderate a stream of a broker's records and give the records to send to ``topic``.

    ``messages`` is a streaming DataFrame as a Kafka source gives it; ``blocks`` and ``words`` are batch reads of the
    rule topics.  Malformed records go to a quarantine table in the run folder.
    """
    run = run_dir(spark, "moderate_broker_records")

    def deliver(log: DataFrame, batch_id: int) -> None:
        outputs.write_batch(to_kafka_records(log, topic), f"{run}/{topic}", batch_id)

    run_to_end(jobs.moderate_messages_stream(spark, messages, blocks, words, run, f"{run}/checkpoint", DRAIN,
                                             deliver=deliver))
    return outputs.read_batches(spark, f"{run}/{topic}", _schema(spark, _BROKER_SCHEMA))


def _maintain(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    run = run_dir(spark, f"maintain_{name}")
    run_to_end(jobs.maintain_table(spark, table_path(tables_dir, name), f"{run}/table", f"{run}/checkpoint", DRAIN))
    return jobs.read_table_version(spark, f"{run}/table")


def maintain_block_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The block table a streaming maintenance job publishes."""
    return _maintain(spark, tables_dir, BLOCKS)


def maintain_word_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word table a streaming maintenance job publishes."""
    return _maintain(spark, tables_dir, WORDS)


def _consume(spark: SparkSession, source: str, group: str, batched: bool, handler=None) -> DataFrame:
    run = run_dir(spark, f"consume_{group}")
    run_to_end(jobs.consume_orders(spark, source, f"{run}/status", f"{run}/checkpoint/{group}", group,
                                   handler=handler, batched=batched, trigger=DRAIN))
    schema = _STATUS_SCHEMA + (", batch bigint" if batched else "")
    return outputs.read_batches(spark, f"{run}/status/{group}", _schema(spark, schema))


def consume_orders_each(spark: SparkSession, tables_dir: str, group: str = "single", handler=None) -> DataFrame:
    """Statuses of a per-record consumer group over the order log."""
    return _consume(spark, table_path(tables_dir, ORDERS), group, False, handler)


def consume_orders_batched(spark: SparkSession, tables_dir: str, group: str = "batch", handler=None) -> DataFrame:
    """Statuses of a bounded-batch consumer group over the order log."""
    return _consume(spark, table_path(tables_dir, ORDERS), group, True, handler)


def publish_orders(spark: SparkSession, tables_dir: str, type_name: str = "Order",
                   target: str | None = None) -> DataFrame:
    """Stamp the order requests and publish them to an order log (new by default)."""
    target = target or f"{run_dir(spark, 'publish_orders')}/order_log"
    stamped = orders.stamp_orders(requests_table(spark, tables_dir)).checkpoint()
    jobs.publish_orders(spark, stamped, target, type_name)
    return read_log(spark, target).select("key", "value", "partition", "seq", "headers")


def publish_orders_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order log a streaming publisher writes from the order requests."""
    run = run_dir(spark, "publish_orders_stream")
    run_to_end(jobs.publish_orders_stream(spark, table_path(tables_dir, REQUESTS), f"{run}/order_log",
                                          f"{run}/checkpoint", trigger=DRAIN))
    return read_log(spark, f"{run}/order_log").select("key", "value", "partition", "seq", "headers")


def order_feed_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stamp and publish the requests, publish again as a retry, then consume the log."""
    run = run_dir(spark, "order_feed_roundtrip")
    target = f"{run}/order_log"
    stamped = orders.stamp_orders(requests_table(spark, tables_dir)).checkpoint()
    jobs.publish_orders(spark, stamped, target)
    jobs.publish_orders(spark, stamped, target)
    status = _consume(spark, target, "roundtrip", False)
    return (stamped.join(status.select(F.col("order_id").alias("id"), "status"), "id", "left")
            .select("request_id", "id", "username", "createdAt", "status"))
