"""Keyed tables on a shared file system that take changes without being rewritten.

A table is a row of *runs*.  Each version adds one run with the rows of the changed keys alone.  Runs of similar size
are merged into one now and then, so a table of any size has few runs, and a row is rewritten as often as the table
doubles.  A run is never changed: readers of a version keep theirs while later ones appear.  Runs that newer ones
replace can be removed once nobody reads or replays versions that old.

A table has one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hushflow.operators import changelog
from hushflow.plans import outputs
from hushflow.schemas import RULE_COLUMNS
from hushflow.sources.logs import read_log

RULES = "key string, value string, seq bigint, ts timestamp, partition int"


@dataclass(frozen=True)
class Run:
    """The changes from version ``first`` to ``last``."""

    first: int
    last: int
    path: str


@dataclass(frozen=True)
class KeyedTable:
    """The table in the folder ``target``.  ``merge`` brings rows of several runs down to one for each key."""

    spark: SparkSession
    target: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]

    def runs(self, version: int | None = None) -> list[Run]:
        """The finished runs that make up a version, the newest by default."""
        found = []
        for name in outputs.list_dirs(self.spark, self.target):
            if name.startswith("run="):
                first, last = (int(x) for x in name[4:].split("-")[:2])
                if version is None or last <= version:
                    found.append(Run(first, last, f"{self.target}/{name}"))
        chosen: list[Run] = []
        for run in sorted(found, key=lambda r: (r.first, -r.last)):
            if run.first == (chosen[-1].last + 1 if chosen else 0) and outputs.committed(self.spark, run.path):
                chosen.append(run)
        return chosen

    def version(self) -> int | None:
        """The newest version, null where there is none."""
        runs = self.runs()
        return runs[-1].last if runs else None

    def _rows(self, runs: list[Run]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*(r.path for r in runs))
        return self.merge(rows) if len(runs) > 1 else rows

    def read(self, version: int | None = None) -> DataFrame:
        return self._rows(self.runs(version))

    def _write(self, rows: DataFrame, first: int, last: int) -> Run:
        run = Run(first, last, f"{self.target}/run={first:012d}-{last:012d}-{uuid.uuid4().hex[:8]}")
        rows.write.parquet(run.path)
        return run

    def publish(self, changes: DataFrame) -> int:
        """Add a version with ``changes``, one row for each changed key, and merge runs that have grown alike."""
        runs = self.runs()
        version = runs[-1].last + 1 if runs else 0
        runs.append(self._write(changes, version, version))
        size = outputs.size(self.spark, runs[-1].path)
        start = len(runs) - 1
        while start and (before := outputs.size(self.spark, runs[start - 1].path)) <= 2 * size:
            size, start = size + before, start - 1
        if start < len(runs) - 1:
            self._write(self._rows(runs[start:]), runs[start].first, version)
        return version

    def replace(self, rows: DataFrame) -> int:
        """Publish a version that owes nothing to earlier ones, for example after they were lost."""
        last = self.version()
        return self._write(rows, 0, 0 if last is None else last + 1).last


def rule_table(spark: SparkSession, target: str) -> KeyedTable:
    """The latest record of each key of a changelog, tombstones kept, so that an older record revives nothing."""
    return KeyedTable(spark, target, RULES, changelog.latest_records)


def current_values(table: KeyedTable, version: int | None = None) -> DataFrame:
    """The table without deleted keys: ``key, value, seq, ts``."""
    return table.read(version).where(F.col("value").isNotNull()).select(*RULE_COLUMNS)


def follow_log(table: KeyedTable, source: str | DataFrame) -> int | None:
    """Bring a rule table up to the end of its log, reading only what was added since, and give its version.

    Of a folder, the files that the table hasn't seen are read.  Of a DataFrame, whose records have offsets in the order
    in which they arrived, those after the last offset in the table.
    """
    spark = table.spark
    if not isinstance(source, str):
        seen = table.read().groupBy(F.col("partition").alias("_p")).agg(F.max("seq").alias("_last"))
        log = read_log(spark, source).join(F.broadcast(seen), F.col("partition") == F.col("_p"), "left")
        changes = changelog.latest_records(log.where(F.col("_last").isNull() | (F.col("seq") > F.col("_last")))).checkpoint()
        return table.version() if changes.isEmpty() else table.publish(changes)
    noted = f"{table.target}/_files"
    known = {r.file for r in spark.read.schema("file string").parquet(noted).collect()} if outputs.exists(spark, noted) else set()
    new = [f for f in outputs.list_files(spark, source) if f not in known]
    if new:
        from_log = spark.read.schema(changelog.LOG_COLUMNS).parquet(*(f.rsplit("#", 1)[0] for f in new))
        table.publish(changelog.latest_records(from_log))
        # a crash before this line reads these files again, which changes nothing
        spark.createDataFrame([(f,) for f in new], "file string").coalesce(1).write.mode("append").parquet(noted)
    return table.version()


def store_snapshot(spark: SparkSession, records: DataFrame, target: str) -> int:
    """Start the table at ``target`` anew from log records."""
    return rule_table(spark, target).replace(changelog.latest_records(records))


def upsert_snapshot(spark: SparkSession, target: str, changes: DataFrame) -> DataFrame:
    """Merge log records into the table at ``target``; the greater ``(seq, partition)`` wins per key.  Returns the table."""
    table = rule_table(spark, target)
    table.publish(changelog.latest_records(changes))
    return current_values(table)
