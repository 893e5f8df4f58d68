"""Which records of a log were delivered, kept as ranges of offsets.

Records that follow each other make one range, so what has to be remembered grows with the gaps in a log and not with
its records.  Ranges are kept by bucket of ``BUCKET`` offsets: a batch of records reads and changes only its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hushflow.sources.logs import one_per

BUCKET = 4096
DELIVERED = "partition int, bucket bigint, spans array<struct<first: bigint, last: bigint>>, batch bigint"
_KEY = ["partition", "bucket"]


def _bucket() -> Column:
    return F.floor(F.col("seq") / F.lit(BUCKET)).cast("bigint").alias("bucket")


def newest(rows: DataFrame) -> DataFrame:
    """One row for each bucket, of the latest batch that changed it."""
    return rows.groupBy(*_KEY).agg(F.max_by("spans", "batch").alias("spans"), F.max("batch").alias("batch"))


def not_delivered(records: DataFrame, delivered: DataFrame) -> DataFrame:
    """Each record whose offset lies in no range of ``delivered``, once."""
    known = delivered.select(F.col("partition").alias("_p"), F.col("bucket").alias("_b"), "spans")
    within = F.exists("spans", lambda s: F.col("seq").between(s["first"], s["last"]))
    once = one_per(records, ["partition", "seq"])
    return (once.join(known, (F.col("partition") == F.col("_p")) & (_bucket() == F.col("_b")), "left")
            .where(~F.coalesce(within, F.lit(False))).select(*records.columns))


def with_delivered(records: DataFrame, delivered: DataFrame, batch: int) -> DataFrame:
    """The rows of ``delivered`` that change when the records of ``batch`` were delivered too."""
    points = records.select("partition", _bucket(), F.col("seq").alias("first"), F.col("seq").alias("last"))
    earlier = delivered.join(points.select(*_KEY).distinct(), _KEY, "left_semi").select(*_KEY, F.inline("spans"))
    order = Window.partitionBy(*_KEY).orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first") > reach + 1, F.lit(True)).cast("int")
    return (points.unionByName(earlier).withColumn("_apart", apart).withColumn("_span", F.sum("_apart").over(order))
            .groupBy(*_KEY, "_span").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .groupBy(*_KEY).agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans"))
            .withColumn("batch", F.lit(batch).cast("bigint")))
