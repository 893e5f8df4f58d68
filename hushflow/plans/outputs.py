"""Writing outputs safely: per-batch folders, table versions, window rewrites.

Outputs are plain Parquet folders on the shared file system.  Writes that may
be retried go to a folder named by what they contain (a batch id, a version),
so a retry replaces exactly its own earlier attempt and nothing else.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """A folder a Spark write job finished (it holds ``_SUCCESS``)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def size(spark: SparkSession, path: str) -> int:
    """Bytes below ``path``."""
    fs, p = _fs(spark, path)
    return fs.getContentSummary(p).getLength()


def list_files(spark: SparkSession, path: str) -> list[str]:
    """The data files at or below ``path``, each with its length and time of change behind a ``#``.

    Like Spark's readers, this leaves out hidden files and folders.
    """
    fs, p = _fs(spark, path)
    found, folders = [], [fs.getFileStatus(p)] if fs.exists(p) else []
    while folders:
        status = folders.pop()
        if status.isFile():
            found.append(f"{status.getPath()}#{status.getLen()}-{status.getModificationTime()}")
        else:
            folders += [s for s in fs.listStatus(status.getPath()) if s.getPath().getName()[0] not in "._"]
    return sorted(found)


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows; a replay of the batch overwrites its own folder."""
    df.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All committed micro-batch folders of ``table`` as one DataFrame."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    if not exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(full).parquet(table).drop("batch_id")


def publish_version(df: DataFrame, target: str) -> str:
    """Write the next version folder; readers only ever see committed versions.

    Versions are counted from the highest one there, so their order doesn't depend on any clock.
    """
    taken = [int(name[2:].split("-")[0]) for name in list_dirs(df.sparkSession, target) if name.startswith("v=")]
    path = f"{target}/v={max(taken, default=0) + 1:020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def latest_version(spark: SparkSession, target: str) -> str | None:
    """The newest committed version folder of ``target``, if any."""
    for name in reversed(list_dirs(spark, target)):
        if name.startswith("v=") and committed(spark, f"{target}/{name}"):
            return f"{target}/{name}"
    return None


def window_days(start: dt.datetime, end: dt.datetime) -> list[str]:
    """UTC calendar days (``yyyy-MM-dd``) that ``[start, end)`` touches."""
    first = start.astimezone(dt.timezone.utc).date()
    last = (end.astimezone(dt.timezone.utc) - dt.timedelta(microseconds=1)).date()
    return [(first + dt.timedelta(days=i)).isoformat() for i in range((last - first).days + 1)]


def replace_window(spark: SparkSession, fresh: DataFrame, out: str,
                   start: dt.datetime, end: dt.datetime, time_col: str = "ts") -> None:
    """Rewrite the rows of ``out`` whose ``time_col`` lies in ``[start, end)``.

    ``out`` is Parquet partitioned by ``day`` (``yyyy-MM-dd`` of ``time_col``
    in UTC).  Only the day folders the window touches are rewritten, each with
    its old rows outside the window plus the fresh rows inside it; the new
    day content is staged first and swapped in with dynamic partition
    overwrite, so days outside the window are never touched.  A touched day
    left without rows is overwritten with an empty file.
    """
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    day = F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col(time_col)), "yyyy-MM-dd")
    fresh = fresh.withColumn("day", day)
    staged_path, emptied = None, []
    if exists(spark, out):
        days = window_days(start, end)
        old = spark.read.schema(fresh.schema).parquet(out).where(F.col("day").isin(days))
        keep = old.where((F.col(time_col) < lo) | (F.col(time_col) >= hi))
        staged_path = f"{out}/_staging/{uuid.uuid4().hex}"
        keep.unionByName(fresh.select(*keep.columns)).write.partitionBy("day").parquet(staged_path)
        staged = spark.read.schema(fresh.schema).parquet(staged_path)
        emptied = [r.day for r in old.select("day").distinct().exceptAll(staged.select("day").distinct()).collect()]
    else:
        staged = fresh
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(out))
    for day in emptied:
        fresh.drop("day").limit(0).write.mode("overwrite").parquet(f"{out}/day={day}")
    if staged_path is not None:
        fs, p = _fs(spark, staged_path)
        fs.delete(p, True)
