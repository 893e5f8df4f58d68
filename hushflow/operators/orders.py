"""The order feed: stamp requests into orders, publish them, consume them.

Orders are JSON records keyed by their id on a log of three partitions.  Equal
keys always land in one partition, offsets number each partition 0, 1, 2, ...
without gaps, and publishing is idempotent: a retried or repeated run adds no
record whose key is already in the log.
"""

from __future__ import annotations

import datetime as dt
import logging
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hushflow.sources.codecs import order_json, with_order_fields
from hushflow.sources.logs import one_per

log = logging.getLogger(__name__)

DEFAULT_USER = "anonymous"
TYPE_HEADER = "__TypeId__"
ORDER_PARTITIONS = 3
KEY_BUCKETS = 256


def md5_uuid(text: Column) -> Column:
    """Lower-case hex MD5 of ``text`` cut 8-4-4-4-12 with dashes."""
    h = F.md5(text)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def stamp_orders(requests: DataFrame, username: str = DEFAULT_USER) -> DataFrame:
    """Repeatable stamping: id from the request id, default user, request time.

    Requests repeated exactly count once.  Where the request time is missing
    the order is stamped with the time the job runs.
    """
    return (one_per(requests, ["request_id"])
            .select("request_id",
                    md5_uuid(F.col("request_id").cast("string")).alias("id"),
                    F.coalesce(F.col("username"), F.lit(username)).alias("username"),
                    F.coalesce(F.col("requested_at"), F.current_timestamp()).alias("createdAt")))


def stamp_orders_fresh(requests: DataFrame, username: str = DEFAULT_USER) -> DataFrame:
    """Stamping like a live scheduler: a random version-4 UUID and the current time."""
    return (one_per(requests, ["request_id"])
            .select("request_id", F.expr("uuid()").alias("id"),
                    F.coalesce(F.col("username"), F.lit(username)).alias("username"),
                    F.current_timestamp().alias("createdAt")))


def key_partition(key: Column, partitions: int = ORDER_PARTITIONS) -> Column:
    """Log partition of a key: equal keys always share one partition."""
    return F.pmod(F.hash(key), F.lit(partitions)).cast("int")


def number_within(df: DataFrame, group: str, order: list[str], start: DataFrame | None = None) -> DataFrame:
    """Add ``seq``: 0, 1, 2, ... per ``group`` value in ``order``, without gaps.

    Distributed: rows are range-partitioned and sorted by ``(group, order)``;
    each Spark partition numbers its rows locally, a small table of per-task
    counts gives every task its offset, and ``start`` (rows ``group, next``)
    shifts the numbering to continue an existing log.  The sorted input is
    checkpointed so both passes see the same rows in the same order.
    """
    sorted_df = (df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                 .withColumn("_task", F.spark_partition_id())
                 .withColumn("_mono", F.monotonically_increasing_id())
                 .checkpoint())
    counts = (sorted_df.groupBy("_task", group)
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first")))
    before = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    out = (sorted_df.join(F.broadcast(offsets.select("_task", group, "_offset", "_first")), ["_task", group])
           .withColumn("seq", (F.col("_offset") + F.col("_mono") - F.col("_first")).cast("bigint")))
    if start is not None:
        out = (out.join(F.broadcast(start.select(group, F.col("next").alias("_next"))), group, "left")
               .withColumn("seq", F.col("seq") + F.coalesce(F.col("_next"), F.lit(0)))
               .drop("_next"))
    return out.drop("_task", "_mono", "_first", "_offset")


def order_records(stamped: DataFrame, type_name: str = "Order",
                  partitions: int = ORDER_PARTITIONS) -> DataFrame:
    """Envelope fields for stamped orders, before offsets are assigned."""
    header = F.array(F.struct(F.lit(TYPE_HEADER).alias("key"),
                              F.encode(F.lit(type_name), "UTF-8").alias("value")))
    return stamped.select(
        F.col("id").alias("key"), order_json().alias("value"),
        key_partition(F.col("id"), partitions).alias("partition"),
        F.current_timestamp().alias("ts"), header.alias("headers"))


def new_order_records(stamped: DataFrame, known: DataFrame | None = None, start: DataFrame | None = None,
                      type_name: str = "Order", partitions: int = ORDER_PARTITIONS) -> DataFrame:
    """Records to append: orders whose key is not among ``known``, numbered from ``start`` (``partition, next``) on."""
    records = order_records(stamped, type_name, partitions)
    if known is not None:
        records = records.join(known.select("key"), "key", "left_anti")
    return number_within(records, "partition", ["key"], start).select(
        "key", "value", "partition", "seq", "ts", "headers")


def key_bucket(key: Column) -> Column:
    """The bucket of the key index that holds ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(KEY_BUCKETS)).cast("int")


def compact_log(log_df: DataFrame) -> DataFrame:
    """Latest record per key (greatest seq, then partition); tombstoned keys dropped."""
    latest = (log_df.where(F.col("key").isNotNull()).groupBy("key")
              .agg(F.max_by(F.struct("value", "partition", "seq", "ts"),
                            F.struct("seq", "partition")).alias("r")))
    return latest.select("key", "r.value", "r.partition", "r.seq", "r.ts").where(F.col("value").isNotNull())


def duplicate_records(log_df: DataFrame) -> DataFrame:
    """(key, value) pairs sent more than once, with copy count and seq range."""
    return (log_df.where(F.col("key").isNotNull() & F.col("value").isNotNull())
            .groupBy("key", "value")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("seq").alias("first_seq"),
                 F.max("seq").alias("last_seq"))
            .where(F.col("copies") > 1))


def batch_of(seq: Column, max_records: int = 10) -> Column:
    return F.floor(seq / F.lit(max_records)).cast("bigint")


def batch_sizes(log_df: DataFrame, max_records: int = 10) -> DataFrame:
    """Size of every consumer batch: records sharing partition and seq div ``max_records``."""
    return (log_df.groupBy("partition", batch_of(F.col("seq"), max_records).alias("batch"))
            .agg(F.count_distinct("seq").alias("size")))


# ---------------------------------------------------------------------------
# Consumers.  Handlers are user Python; they run on executors through Arrow
# batches, never on the driver.

OrderHandler = Callable[[dict], None]
BatchHandler = Callable[[list], None]


def log_order(order: dict) -> None:
    """Default per-record handler: log the order."""
    log.info("order %s from %s at %s", order.get("id"), order.get("username"), order.get("createdAt"))


def log_batch(orders: list) -> None:
    """Default batch handler: log the batch size and each order."""
    log.info("batch of %d orders", len(orders))
    for o in orders:
        log_order(o)


_STATUS_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("seq", T.LongType()),
    T.StructField("order_id", T.StringType()), T.StructField("status", T.StringType()),
])


_EPOCH = dt.datetime(1970, 1, 1)


def order_rows(log_df: DataFrame, *keep: str) -> DataFrame:
    """Decoded orders with the columns in ``keep``.

    Times go to Python as microseconds: their range is wider there than that of ``datetime``.
    """
    return with_order_fields(log_df).select(
        *keep, "partition", "seq", "id", "username", F.unix_micros("createdAt").alias("createdAt"), "_ok")


def _order(row: dict) -> dict:
    """A decoded order as handlers get it.  A time outside the years 1 to 9999 is an error of this order alone."""
    micros = row["createdAt"]
    return {"id": row["id"], "username": row["username"],
            "createdAt": None if micros is None else _EPOCH + dt.timedelta(microseconds=micros)}


def _outcome(row: dict, handle: Callable[[dict], None]) -> str:
    """``rejected`` if the record didn't decode, ``failed`` if its handling raised an error, else ``ok``."""
    if not row["_ok"]:
        return "rejected"
    try:
        handle(_order(row))
    except Exception as exc:  # a failing record must not stop the others
        log.error("failed on order %s: %s", row["id"], exc)
        return "failed"
    return "ok"


def consume_each(log_df: DataFrame, handler: OrderHandler = log_order, group: str = "single") -> DataFrame:
    """Apply ``handler`` to every record; one status row per record.

    Status is ``rejected`` when the record does not decode, ``failed`` when
    the handler raised on it (the error is logged and the rest continue), and
    ``ok`` otherwise.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("partition"), batch.column("seq"), pa.array([r["id"] if r["_ok"] else None for r in rows], pa.string()),
                 pa.array([_outcome(r, handler) for r in rows], pa.string())], ["partition", "seq", "order_id", "status"])

    return order_rows(log_df).mapInArrow(run, _STATUS_SCHEMA).select(F.lit(group).alias("group"), "*")


def handle_batch(rows: list[dict], handler: BatchHandler) -> list[str]:
    """Hand a batch to ``handler`` and give the status of each record.

    Rejected records are left out.  If the handler raises on the batch, each
    order is handed over alone, so only those it can't take are ``failed``.
    """
    taken: list[dict] = []
    status = [_outcome(r, taken.append) for r in rows]
    try:
        if taken:
            handler(taken)
        return status
    except Exception as exc:
        log.error("batch handler failed (%d orders): %s", len(taken), exc)
    return [_outcome(r, lambda order: handler([order])) if s == "ok" else s for r, s in zip(rows, status, strict=True)]


# Consumer code runs in Python workers; ship this module's functions with the
# tasks so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
