"""Handing orders to consumers in batches, with a ledger of the batches that are finished.

A task hands over one batch after the other.  When the handler is done, the task adds a line to its journal in the
ledger's folder and only then takes the next batch.  Whatever stops a task, a worker or the whole job: what the journals
hold is not handed over again, so a consumer sees at most one batch twice for each task that ran.

Journals are JSON lines, written through from the workers.  Their folder must keep what a writer that died has flushed,
as shared disks and HDFS do; object stores show a file only once it is closed.
"""

from __future__ import annotations

import json
import re
import sys
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hushflow.operators import orders
from hushflow.plans import outputs

LINE = ("run string, group string, partition int, batch bigint, "
        "records array<struct<seq: bigint, order_id: string, status: string>>")
RECORD = ["group", "partition", "seq"]

Cut = Callable[[Iterator[dict], int], Iterator[tuple[int, list[dict]]]]


def by_offset(size: int) -> Cut:
    """Batches of records whose offsets give the same number when divided by ``size``."""
    def cut(records, last):
        return ((n, list(batch)) for n, batch in groupby(records, lambda r: r["seq"] // size))
    return cut


def by_count(size: int) -> Cut:
    """Batches of ``size`` records, only the last one smaller, numbered from 1."""
    def cut(records, last):
        while batch := list(islice(records, size)):
            last += 1
            yield last, batch
    return cut


def finished(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """``group, partition, seq, batch, order_id, status`` of every record in a finished batch, of one run or of all.

    A line that a dying task left unfinished counts as not written.
    """
    if not outputs.exists(spark, folder):
        return spark.createDataFrame([], "group string, partition int, seq bigint, batch bigint, order_id string, status string")
    lines = spark.read.schema(LINE + ", torn string").option("columnNameOfCorruptRecord", "torn").json(folder)
    lines = lines.where(F.col("torn").isNull() if run is None else F.col("torn").isNull() & (F.col("run") == run))
    return lines.select("group", "partition", "batch", F.explode("records").alias("r")).groupBy("group", "partition", "r.seq").agg(
        F.min_by(F.struct("batch", "r.order_id", "r.status"), "batch").alias("r")).select(*RECORD, "r.batch", "r.order_id", "r.status")


def positions(spark: SparkSession, folder: str) -> DataFrame:
    """How far each group has come: ``group, partition, last_seq``, for ledgers of batches handed over in order."""
    return finished(spark, folder).groupBy("group", "partition").agg(F.max("seq").alias("last_seq"))


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    local = re.sub(r"^file:/+", "/", folder)
    return (fs.LocalFileSystem(), local) if local.startswith("/") else fs.FileSystem.from_uri(folder)


class _Journal:
    """What one task has finished, earlier attempts at it included."""

    def __init__(self, folder: str, run: str):
        files, path = _file_system(folder)
        context = TaskContext.get()
        task = f"{run}-{context.partitionId()}-"
        self.run, self.done, self.last = run, set(), {}
        files.create_dir(path, recursive=True)
        for earlier in files.get_file_info(fs.FileSelector(path)):
            if earlier.base_name.startswith(task):
                with files.open_input_stream(earlier.path) as lines:
                    for line in lines.read().split(b"\n")[:-1]:  # what follows the last line end is torn
                        self._remember(json.loads(line))
        self.out = files.open_output_stream(f"{path}/{task}{context.taskAttemptId()}.json")

    def _remember(self, line: dict) -> None:
        key = line["group"], line["partition"]
        self.done.update((*key, r["seq"]) for r in line["records"])
        self.last[key] = max(self.last.get(key, 0), line["batch"])

    def add(self, group: str, partition: int, batch: int, records: list[dict]) -> None:
        line = {"run": self.run, "group": group, "partition": partition, "batch": batch, "records": records}
        self.out.write(json.dumps(line).encode() + b"\n")
        self.out.flush()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def hand_over(records: DataFrame, folder: str, handler: orders.BatchHandler = orders.log_batch, cut: Cut | None = None) -> str:
    """Hand order log ``records``, with a ``group`` each, to ``handler`` in batches, and write the ledger in ``folder``.

    A group gets the records of a log partition in order, one batch after the other; ``cut`` makes the batches, of ten
    records by default.  As with a broker, groups and partitions are served side by side.
    Returns the run's name, by which :func:`finished` finds its records.
    """
    spark, run, cut = records.sparkSession, uuid.uuid4().hex, cut or by_count(10)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = (orders.order_rows(records, "group").repartition(tasks, "group", "partition")
            .sortWithinPartitions("group", "partition", "seq"))

    def consume(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        journal, count = None, 0
        for (group, partition), own in groupby(_rows(batches), lambda r: (r["group"], r["partition"])):
            journal = journal or _Journal(folder, run)
            left = (r for r in own if (group, partition, r["seq"]) not in journal.done)
            for number, batch in cut(left, journal.last.get((group, partition), 0)):
                status = orders.handle_batch(batch, handler)
                journal.add(group, partition, number, [
                    {"seq": r["seq"], "order_id": r["id"] if r["_ok"] else None, "status": s} for r, s in zip(batch, status, strict=True)])
                count += 1
        if journal:
            journal.out.close()
        yield pa.RecordBatch.from_arrays([pa.array([count])], ["batches"])

    rows.mapInArrow(consume, "batches long").agg(F.sum("batches")).collect()
    return run


# Workers need not have the package: its functions travel with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
