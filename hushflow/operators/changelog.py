"""Changelogs reduced to tables: last write wins, tombstones delete.

A rule log (block list, banned words) is a changelog: each record sets its key
to a flag text, and a null value (tombstone) deletes the key.  Log order
``(seq, partition)`` decides, never the record time.  Only the exact text
``true`` activates a rule.

Time-travel queries use a record's *effective time*: the greatest ``ts`` among
all records of the log with ``seq`` at most its own.  It is a running maximum,
so clock skew never lets a later record take effect before an earlier one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hushflow.schemas import RULE_COLUMNS
from hushflow.sources.logs import one_per

ACTIVE_FLAG = "true"

# What a reduction reads of a log.
LOG_COLUMNS = "key string, value string, partition int, seq bigint, ts timestamp"

# Width (in offsets) of the seq ranges the running maximum is computed over in
# parallel; the prefix across ranges is a small table of one row per range.
SEQ_RANGE = 1 << 20

def _order() -> Column:
    return F.struct(F.col("seq"), F.col("partition"))


def _latest_struct() -> Column:
    return F.max_by(F.struct("value", "seq", "ts", "partition"), _order())


def latest_records(log: DataFrame) -> DataFrame:
    """Last record per non-null key, tombstones kept (``value`` may be null).

    One hash aggregate with map-side partial aggregation: a hot key collapses
    to one row per map task before the shuffle.
    """
    return (log.where(F.col("key").isNotNull())
            .groupBy("key").agg(_latest_struct().alias("r"))
            .select("key", "r.value", "r.seq", "r.ts", "r.partition"))


def latest_by_key(log: DataFrame) -> DataFrame:
    """The current table of a changelog: last value per key, tombstoned keys removed."""
    return latest_records(log).where(F.col("value").isNotNull()).select(*RULE_COLUMNS)


def active_keys(log: DataFrame) -> DataFrame:
    """Keys whose current value is exactly ``true``."""
    return latest_by_key(log).where(F.col("value") == F.lit(ACTIVE_FLAG)).select("key")


def active_word_list(log: DataFrame) -> DataFrame:
    """One row: the active words sorted by UTF-8 bytes (the masking order)."""
    words = active_keys(log).agg(F.collect_list("key").alias("words"))
    return words.select(F.coalesce(F.array_sort("words"), F.array().cast("array<string>")).alias("words"))


def with_effective_time(log: DataFrame) -> DataFrame:
    """Add ``eff_ts``: the running maximum of ``ts`` over the log in ``seq`` order.

    Computed in parallel: a running maximum inside each range of ``SEQ_RANGE``
    offsets (a window partitioned by range), combined with the maximum of all
    earlier ranges from a one-row-per-range table.  Records sharing a seq are
    peers, so each sees the others' ``ts``.
    """
    ranged = log.withColumn("_range", F.floor(F.col("seq") / F.lit(SEQ_RANGE)))
    inside = Window.partitionBy("_range").orderBy("seq").rangeBetween(Window.unboundedPreceding, 0)
    per_range = ranged.groupBy("_range").agg(F.max("ts").alias("_range_max"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_range.select("_range", F.max("_range_max").over(before).alias("_prior_max"))
    return (ranged.withColumn("_run_max", F.max("ts").over(inside))
            .join(F.broadcast(prefix), "_range", "left")
            .withColumn("eff_ts", F.greatest("_run_max", "_prior_max"))
            .drop("_range", "_run_max", "_prior_max"))


def states_at(log: DataFrame, at) -> DataFrame:
    """The table as it stood at instant ``at``: records effective by then, reduced."""
    ts = F.lit(at).cast("timestamp") if not isinstance(at, Column) else at
    return latest_by_key(with_effective_time(log).where(F.col("eff_ts") <= ts).drop("eff_ts"))


# Time buckets for neighbour lookups: windows run per (key, bucket), so even a
# key holding a large share of a log is spread over many tasks.
BUCKET_US = 3_600_000_000


def neighbours(df: DataFrame, key: str, ts: str, nxt: dict[str, str] | None = None,
               prev: dict[str, str] | None = None) -> DataFrame:
    """Add columns taken from the next or previous row of the same key by ``ts``.

    ``nxt`` maps an output name to the column read from the next row,
    ``prev`` likewise for the previous row; all are computed in one pass.
    Rows of one key must have distinct ``ts``.  Windows partition by key and
    hour bucket; the last row of a bucket (for the next row) or its first row
    (for the previous row) takes the neighbour from the adjacent non-empty
    bucket of the key, found in a table of one row per (key, bucket).
    """
    nxt, prev = nxt or {}, prev or {}
    d = df.withColumn("_bucket", F.floor(F.unix_micros(F.col(ts)) / F.lit(BUCKET_US)))
    inside = Window.partitionBy(key, "_bucket").orderBy(ts)
    d = d.withColumn("_has_next", F.lead(F.col(ts)).over(inside).isNotNull()) \
         .withColumn("_has_prev", F.lag(F.col(ts)).over(inside).isNotNull())
    for out, col in nxt.items():
        d = d.withColumn(f"_near_{out}", F.lead(F.col(col)).over(inside))
    for out, col in prev.items():
        d = d.withColumn(f"_near_{out}", F.lag(F.col(col)).over(inside))
    edges = ([F.min_by(F.col(col), F.col(ts)).alias(f"_edge_{out}") for out, col in nxt.items()]
             + [F.max_by(F.col(col), F.col(ts)).alias(f"_edge_{out}") for out, col in prev.items()])
    across = d.groupBy(key, "_bucket").agg(*edges)
    order = Window.partitionBy(key).orderBy("_bucket")
    for out in nxt:
        across = across.withColumn(f"_far_{out}", F.lead(f"_edge_{out}").over(order))
    for out in prev:
        across = across.withColumn(f"_far_{out}", F.lag(f"_edge_{out}").over(order))
    far = [f"_far_{out}" for out in list(nxt) + list(prev)]
    d = d.join(across.select(key, "_bucket", *far), [key, "_bucket"])
    for out in nxt:
        d = d.withColumn(out, F.when(F.col("_has_next"), F.col(f"_near_{out}")).otherwise(F.col(f"_far_{out}")))
    for out in prev:
        d = d.withColumn(out, F.when(F.col("_has_prev"), F.col(f"_near_{out}")).otherwise(F.col(f"_far_{out}")))
    helpers = ["_bucket", "_has_next", "_has_prev"] + far + [f"_near_{o}" for o in list(nxt) + list(prev)]
    return d.drop(*helpers)


def neighbour(df: DataFrame, key: str, ts: str, col: str, out: str, step: int) -> DataFrame:
    """Add ``out``: ``col`` of the next (``step=1``) or previous (``step=-1``) row of the same key."""
    return neighbours(df, key, ts, nxt={out: col}) if step > 0 else neighbours(df, key, ts, prev={out: col})


def rule_steps(log: DataFrame) -> DataFrame:
    """``key, valid_from, value``: per key and effective time, the value set.

    Kept as a checkpoint, since lookups read it more than once.
    """
    eff = with_effective_time(log).where(F.col("key").isNotNull())
    return (eff.groupBy("key", "eff_ts").agg(F.max_by("value", _order()).alias("value"))
            .withColumnRenamed("eff_ts", "valid_from").checkpoint())


def active_intervals(log: DataFrame) -> DataFrame:
    """Maximal intervals ``[valid_from, valid_to)`` during which a key was active.

    A key's states switch between active and inactive at its transitions,
    which strictly alternate; each switch to active starts an interval that
    ends at the key's next transition (null while the key is still active).
    Consecutive active states therefore merge into one interval.
    """
    on = F.coalesce(F.col("value") == F.lit(ACTIVE_FLAG), F.lit(False))
    steps = rule_steps(log).withColumn("_on", on)
    steps = neighbours(steps, "key", "valid_from", prev={"_was_on": "_on"})
    switches = steps.where(F.col("_on") != F.coalesce(F.col("_was_on"), F.lit(False))).select("key", "valid_from", "_on")
    switches = neighbours(switches, "key", "valid_from", nxt={"_next": "valid_from"})
    return switches.where("_on").select("key", "valid_from", F.col("_next").alias("valid_to"))


def rule_anomalies(log: DataFrame, log_name: str) -> DataFrame:
    """Records with no key, or with a flag that is neither exactly true nor false.

    Copies of one ``(partition, seq)`` report once.  Tombstones with a key are
    not anomalies.  The log is only read.
    """
    flagged = log.where(F.col("key").isNull() | (
        F.col("value").isNotNull() & ~F.col("value").isin("true", "false")))
    return (one_per(flagged, ["partition", "seq"])
            .select(F.lit(log_name).alias("log"), "partition", "seq", "key", "value",
                    F.when(F.col("key").isNull(), F.lit("null_key"))
                    .otherwise(F.lit("lookalike_flag")).alias("problem")))
