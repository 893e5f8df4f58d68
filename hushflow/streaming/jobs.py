"""Streaming jobs: ingest, moderate continuously, maintain rule tables, orders.

Every job reads a log as a stream from its earliest record and writes
through ``foreachBatch`` into folders named by batch id (or new versions), so a
batch replayed after a failure replaces its own output.  Read positions and
operator state live in the job's ``checkpoint`` folder: stopping and starting
again with the same checkpoint neither skips nor repeats input.

Logs are given as folders, or as DataFrames of envelope rows or of a Kafka
source's records (see :func:`hushflow.sources.logs.read_log`).

``trigger`` is a dict passed to ``DataStreamWriter.trigger``: the default
``{"processingTime": "1 second"}`` runs continuously, ``{"availableNow": True}``
drains what is there and stops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hushflow.operators import changelog, moderation, offsets, orders
from hushflow.plans import outputs, snapshots
from hushflow.schemas import (
    ENVELOPE_COLUMNS, MESSAGE_COLUMNS, ORDER_COLUMNS, ORDER_REQUESTS, RAW_COLUMNS)
from hushflow.sources import codecs
from hushflow.sources.logs import read_log, stream_files
from hushflow.streaming import ledger

CONTINUOUS = {"processingTime": "1 second"}
DRAIN = {"availableNow": True}


def _start(stream: DataFrame, handle: Callable, checkpoint: str, trigger: dict | None,
           output_mode: str = "append") -> StreamingQuery:
    return (stream.writeStream.foreachBatch(handle).outputMode(output_mode)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or CONTINUOUS)).start())


def _noted(spark: SparkSession, path: str, current: Callable[[], dict[str, int | None]]) -> dict[str, int | None]:
    """The table versions that a batch uses: those ``current`` gives, or for a replayed batch those it used before.

    They are noted before any output is written.
    """
    if not outputs.committed(spark, path):
        spark.createDataFrame(list(current().items()), "name string, version bigint").coalesce(1).write.mode("overwrite").parquet(path)
    return {r["name"]: r["version"] for r in spark.read.parquet(path).collect()}


def _start_once(spark: SparkSession, source: str | DataFrame, handle: Callable, out: str, checkpoint: str,
                trigger: dict | None, max_files: int | None) -> StreamingQuery:
    """Start a stream that gives ``handle`` every record of the log once, however late it or a copy of it arrives.

    ``handle`` also takes the batch id and the batch as it came, with copies and without a shuffle.
    The offsets of delivered records are kept as ranges below ``out/_delivered``.
    """
    table = snapshots.KeyedTable(spark, f"{out}/_delivered", offsets.DELIVERED, offsets.newest)

    def once(df: DataFrame, batch_id: int) -> None:
        before = _noted(spark, f"{out}/_delivered/_before/batch_id={batch_id}", lambda: {"delivered": table.version()})["delivered"]
        delivered = spark.createDataFrame([], offsets.DELIVERED) if before is None else table.read(before)
        handle(offsets.not_delivered(df, delivered), batch_id, df)
        table.publish(offsets.with_delivered(df, delivered, batch_id))

    return _start(read_log(spark, source, streaming=True, max_files_per_trigger=max_files), once, checkpoint, trigger)


def copy_log_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                    trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Deliver every record of a log, unchanged, into per-batch folders of ``out``."""
    stream = read_log(spark, source, streaming=True, max_files_per_trigger=max_files)
    return _start(stream, lambda df, bid: outputs.write_batch(df.select(*ENVELOPE_COLUMNS), out, bid),
                  checkpoint, trigger)


def ingest_messages(spark: SparkSession, source: str, out: str, checkpoint: str,
                    trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Decode the chat log into ``out/messages`` and ``out/quarantine``."""
    def handle(df: DataFrame, batch_id: int, _: DataFrame) -> None:
        rows = codecs.with_message_fields(df).persist()
        try:
            outputs.write_batch(rows.where("_ok").select(*MESSAGE_COLUMNS), f"{out}/messages", batch_id)
            outputs.write_batch(rows.where(~F.col("_ok")).select(*RAW_COLUMNS), f"{out}/quarantine", batch_id)
        finally:
            rows.unpersist()
    return _start_once(spark, source, handle, out, checkpoint, trigger, max_files)


def ingest_orders(spark: SparkSession, source: str, out: str, checkpoint: str,
                  trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Decode the order log into ``out/orders`` and ``out/rejected``; bad records never stop it."""
    def handle(df: DataFrame, batch_id: int, _: DataFrame) -> None:
        rows = codecs.with_order_fields(df).persist()
        try:
            outputs.write_batch(rows.where("_ok").select(*ORDER_COLUMNS), f"{out}/orders", batch_id)
            outputs.write_batch(rows.where(~F.col("_ok")).select(*RAW_COLUMNS), f"{out}/rejected", batch_id)
        finally:
            rows.unpersist()
    return _start_once(spark, source, handle, out, checkpoint, trigger, max_files)


def moderate_messages_stream(spark: SparkSession, chat_source: str | DataFrame, block_source: str | DataFrame,
                             word_source: str | DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                             max_files: int | None = None, rules: str = "logs",
                             deliver: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Moderate the chat log continuously with the rules as they stand at each batch.

    Each micro-batch takes the current rule state (so rule changes apply
    without a restart, and only to later batches), records what it used, and
    writes its filtered log, audit and quarantine under ``out``.  The same
    rule state serves the output and the audit of a batch; a replayed batch
    reuses its recorded state and overwrites its own output.

    ``rules='logs'``: ``block_source`` and ``word_source`` are rule logs.  The
    stream keeps its own tables of them below ``out/_rules``, and each batch
    reads only what the logs gained since the last one.  ``rules='tables'``:
    they are tables kept by :func:`maintain_table`.  Either way a batch's cost
    doesn't grow with the rules' history.

    ``deliver`` takes each batch's filtered log records and the batch id
    instead of ``out/filtered_log``, for example to send them to a broker.  A
    batch is handed over again after a crash.
    """
    def write_filtered(records: DataFrame, batch_id: int) -> None:
        outputs.write_batch(records, f"{out}/filtered_log", batch_id)

    sources = {"blocks": block_source, "words": word_source}
    tables = {name: snapshots.rule_table(spark, source if rules == "tables" else f"{out}/_rules/{name}") for name, source in sources.items()}

    def rule_state(batch_id: int) -> tuple[DataFrame, DataFrame]:
        used = _noted(spark, f"{out}/_rules/batch_id={batch_id}", lambda: {
            name: table.version() if rules == "tables" else snapshots.follow_log(table, sources[name]) for name, table in tables.items()})
        blocks, words = (spark.createDataFrame([], changelog.LOG_COLUMNS) if used[name] is None else snapshots.current_values(tables[name], used[name])
                         for name in ("blocks", "words"))
        active = F.col("value") == changelog.ACTIVE_FLAG
        return blocks.where(active).select("key"), words.where(active).select("key")

    def handle(df: DataFrame, batch_id: int, arrived: DataFrame) -> None:
        blocks, words = rule_state(batch_id)
        matches = moderation.matching_rules(codecs.message_texts(arrived), words.withColumnRenamed("key", "word"))
        judged = moderation.judge(codecs.with_message_fields(moderation.with_rules(df, matches)), blocks)
        outcome = F.col("outcome")
        # each text is kept once, and on disk: a first batch may hold the whole log
        rows = judged.select(
            "key", F.when(outcome == "malformed", F.col("value")).alias("value"), "partition", "seq", "ts", "headers", "id", "senderId",
            "recipientId", F.when(outcome == "masked", F.col("text")).alias("original"), F.col("_masked").alias("text"), "timestamp", "outcome",
        ).persist(StorageLevel.DISK_ONLY)
        try:
            (deliver or write_filtered)(codecs.encode_messages(rows.where(outcome.isin("masked", "unchanged")), keep=("headers",)), batch_id)
            outputs.write_batch(moderation.audit(rows.where(outcome == "masked")), f"{out}/audit", batch_id)
            outputs.write_batch(rows.where(outcome == "malformed").select(*RAW_COLUMNS), f"{out}/quarantine", batch_id)
        finally:
            rows.unpersist()
    return _start_once(spark, chat_source, handle, out, checkpoint, trigger, max_files)


def maintain_table(spark: SparkSession, source: str, target: str, checkpoint: str,
                   trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Keep the current table of a changelog published as it changes.

    A streaming aggregation keeps, per key, the latest record *including
    tombstones* in the checkpointed state store, so an older record arriving
    later never revives a deleted or lifted rule.  Each micro-batch publishes a
    new version of the table at ``target`` that consists of the changed keys
    alone; readers of earlier versions are undisturbed.  Starting with an empty
    checkpoint rebuilds the table from the full log.
    """
    latest = (read_log(spark, source, streaming=True, max_files_per_trigger=max_files)
              .where(F.col("key").isNotNull()).groupBy("key")
              .agg(F.max_by(F.struct("value", "seq", "ts", "partition"),
                            F.struct("seq", "partition")).alias("r")))

    def handle(df: DataFrame, batch_id: int) -> None:
        snapshots.rule_table(spark, target).publish(df.select("key", "r.value", "r.seq", "r.ts", "r.partition"))
    return _start(latest, handle, checkpoint, trigger, output_mode="update")


def rebuild_table(spark: SparkSession, source: str, target: str) -> int:
    """Publish a fresh version computed from the whole log (after losing state)."""
    return snapshots.store_snapshot(spark, read_log(spark, source), target)


def read_table_version(spark: SparkSession, target: str, version: int | None = None) -> DataFrame:
    """A published version of a maintained table, the newest by default: ``key, value, seq, ts``."""
    return snapshots.current_values(snapshots.rule_table(spark, target), version)


def publish_orders_stream(spark: SparkSession, requests_source: str, target: str, checkpoint: str,
                          type_name: str = "Order", trigger: dict | None = None,
                          max_files: int | None = None) -> StreamingQuery:
    """Stamp and append order requests to the order log as they arrive.

    Each batch appends only orders whose key is not yet in the log, numbered
    after the highest offset of each partition, so a replayed batch or a
    request seen twice adds nothing.
    """
    stream = stream_files(spark, requests_source, ORDER_REQUESTS, max_files)

    def handle(df: DataFrame, batch_id: int) -> None:
        publish_orders(spark, orders.stamp_orders(df), target, type_name)
    return _start(stream, handle, checkpoint, trigger)


def publish_orders(spark: SparkSession, stamped: DataFrame, target: str, type_name: str = "Order") -> None:
    """Append stamped orders to the log at ``target`` without duplicating keys.

    Each publish fills a folder ``publish=N`` of the log.  One that failed, even while its files were being moved
    into place, has not marked its folder as finished: the next publish counts none of its records and takes its
    place, so offsets stay without gaps.

    The keys of each publish are also kept in ``_keys``, dealt to buckets by hash, and its last offsets in ``_ends``.
    So a publish looks for its keys only in their own buckets, and never reads the log.  Both are written before the
    log: a finished publish always has them.
    """
    done = [int(name.removeprefix("publish=")) for name in outputs.list_dirs(spark, target)
            if name.startswith("publish=") and outputs.committed(spark, f"{target}/{name}")]
    number = max(done, default=-1) + 1
    known = published_keys(spark, target, stamped.select(F.col("id").alias("key")), number) if done else None
    ends = spark.read.schema("partition int, next bigint, publish bigint").parquet(f"{target}/_ends").where(
        F.col("publish") < number) if done else None
    start = ends.groupBy("partition").agg(F.max("next").alias("next")) if done else None
    fresh = orders.new_order_records(stamped, known, start, type_name)
    fresh.select("key", orders.key_bucket(F.col("key")).alias("bucket")).write.mode("overwrite").partitionBy("bucket").parquet(
        f"{target}/_keys/publish={number}")
    fresh.groupBy("partition").agg((F.max("seq") + 1).alias("next")).write.mode("overwrite").parquet(f"{target}/_ends/publish={number}")
    fresh.write.mode("overwrite").parquet(f"{target}/publish={number}")


def published_keys(spark: SparkSession, target: str, keys: DataFrame, before: int) -> DataFrame:
    """The keys that earlier publishes than ``before`` put into the buckets of ``keys``."""
    asked = [r.bucket for r in keys.select(orders.key_bucket(F.col("key")).alias("bucket")).distinct().collect()]
    index = spark.read.schema("key string, publish bigint, bucket int").parquet(f"{target}/_keys")
    return index.where((F.col("publish") < before) & F.col("bucket").isin(asked)).select("key")


def consume_orders(spark: SparkSession, source: str, out: str, checkpoint: str, group: str,
                   handler=None, batched: bool = False, max_records: int = 10,
                   trigger: dict | None = None, max_files: int | None = 16) -> StreamingQuery:
    """Run one consumer group over the order log, recording a status per record in ``out/GROUP``.

    Each group has its own checkpoint, so groups are independent and each
    sees every record; a stopped group resumes after its last committed
    micro-batch.  Statuses of a micro-batch are written before Spark commits
    its offsets.  After a crash a per-record handler sees the records of the
    unfinished micro-batch again, of at most ``max_files`` files.

    With ``batched`` set, the handler gets batches of ``max_records`` offsets,
    and each is committed when it is done: ``out/GROUP_ledger`` holds the
    finished batches, which a restarted consumer skips, also inside an
    unfinished micro-batch.  ``out/GROUP_sizes`` reports how many records each
    batch had, rejected ones included.
    """
    stream = read_log(spark, source, streaming=True, max_files_per_trigger=max_files)

    def each(df: DataFrame, batch_id: int) -> None:
        outputs.write_batch(orders.consume_each(df, handler or orders.log_order, group), f"{out}/{group}", batch_id)

    def batches(df: DataFrame, batch_id: int) -> None:
        folder = f"{out}/{group}_ledger/batch_id={batch_id}"
        done = ledger.finished(spark, folder).select("partition", "seq")
        left = df.join(done, ["partition", "seq"], "left_anti") if outputs.exists(spark, folder) else df
        ledger.hand_over(left.withColumn("group", F.lit(group)), folder, handler or orders.log_batch, ledger.by_offset(max_records))
        status = ledger.finished(spark, folder)
        outputs.write_batch(status.select("group", "partition", "seq", "order_id", "status", "batch"), f"{out}/{group}", batch_id)
        sizes = status.groupBy("group", "partition", "batch").agg(F.count(F.lit(1)).alias("size"))
        outputs.write_batch(sizes, f"{out}/{group}_sizes", batch_id)

    return _start(stream, batches if batched else each, checkpoint, trigger)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a draining (``availableNow``) query and surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))

