"""Jobs for the people who run the logs: undo and renew rules, find words that slip through, replay corrected
messages, watch consumers, read conversations.

Like the other batch jobs, each takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hushflow.functions.masking import WORD_RUN, fold
from hushflow.operators import changelog, moderation, orders
from hushflow.plans import outputs
from hushflow.plans.batch import (
    BLOCKS, DEFAULT_AT, ORDERS, WORDS, current_words, log_table, messages_with_rules, moderated_messages)
from hushflow.schemas import MESSAGE_COLUMNS
from hushflow.session import run_dir, table_path, written
from hushflow.sources import codecs
from hushflow.sources.logs import one_per
from hushflow.streaming import ledger

RETENTION = dt.timedelta(hours=168)
NEXT_RUN = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
COMMITS = "order_commits"
DAY_US = 86_400_000_000

# Forms and banned words meet by this many characters: few enough to have few substrings, and most words differ in them.
START = 4


def rollback_rules(spark: SparkSession, tables_dir: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """Write the records that, appended to the rule logs, bring both tables back to their state at ``at``.

    One row per log and key whose value differs now: the old value, or null (a tombstone) where the key was absent.
    The logs themselves are only read.
    """
    def undo(name: str) -> DataFrame:
        log = log_table(spark, tables_dir, name)
        now = changelog.latest_by_key(log).select("key", F.col("value").alias("_now"))
        then = changelog.states_at(log, at).select("key", "value")
        return (now.join(then, "key", "full").where(~F.col("_now").eqNullSafe(F.col("value")))
                .select(F.lit(name).alias("log"), "key", "value"))

    return written(undo(BLOCKS).unionByName(undo(WORDS)), "rollback_rules")


def renew_expiring_rules(spark: SparkSession, tables_dir: str, retention: dt.timedelta = RETENTION,
                         until: dt.datetime = NEXT_RUN) -> DataFrame:
    """Write records that set active rules again whose latest record will be deleted before ``until``.

    Brokers delete a record once it is older than ``retention``; a table rebuilt from the log would lose its rule.
    """
    def expiring(name: str) -> DataFrame:
        latest = changelog.latest_by_key(log_table(spark, tables_dir, name))
        return latest.where(F.col("value") == changelog.ACTIVE_FLAG).select(
            F.lit(name).alias("log"), "key", "value", (F.col("ts") + F.lit(retention)).alias("expires_at"))

    rules = expiring(BLOCKS).unionByName(expiring(WORDS))
    return written(rules.where(F.col("expires_at") < F.lit(until)), "renew_expiring_rules")


def committed_positions(commits: DataFrame) -> DataFrame:
    """``last_seq`` of each group's last commit in each partition; null where that deleted the position."""
    return (commits.groupBy("group", "partition")
            .agg(F.max_by(F.struct("last_seq"), "commit_id")["last_seq"].alias("last_seq")))


def catch_up_consumers(spark: SparkSession, tables_dir: str, handler=orders.log_batch, folder: str | None = None) -> DataFrame:
    """Hand every consumer group the orders after its committed position, in batches of ten.

    A group without a position in a partition starts at its earliest record.  Finished batches are committed to the
    ledger in ``folder``, a fresh one by default; a later run with the same folder goes on after them.  After a crash a
    group gets at most one batch of each partition again.  Returns the records that this run handed over.
    """
    folder = folder or f"{run_dir(spark, 'catch_up_consumers')}/ledger"
    log = log_table(spark, tables_dir, ORDERS)
    commits = spark.read.parquet(table_path(tables_dir, COMMITS))
    read = committed_positions(commits).unionByName(ledger.positions(spark, folder)).groupBy("group", "partition").agg(F.max("last_seq").alias("last_seq"))
    partitions = log.agg(F.collect_set("partition")).scalar()
    starts = (commits.select("group").distinct().select("group", F.explode(partitions).alias("partition"))
              .join(read, ["group", "partition"], "left"))
    outstanding = log.join(starts, "partition").where(F.col("last_seq").isNull() | (F.col("seq") > F.col("last_seq"))).drop("last_seq")
    return ledger.finished(spark, folder, ledger.hand_over(outstanding, folder, handler))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consumer group and partition of the order log: its position, the log's end and the records between.

    A group without a position has the whole partition before it.  The log is read once: each record counts into
    the interval between committed positions that holds its offset, so groups don't multiply the records.
    """
    log = log_table(spark, tables_dir, ORDERS)
    commits = spark.read.parquet(table_path(tables_dir, COMMITS))
    committed = committed_positions(commits)
    marks = committed.groupBy("partition").agg(F.array_sort(F.collect_set("last_seq")).alias("marks"))
    passed = F.coalesce(F.size(F.filter("marks", lambda m: m < F.col("seq"))), F.lit(0))
    counts = (log.select("partition", "seq").join(F.broadcast(marks), "partition", "left")
              .withColumn("passed", F.greatest(passed, F.lit(0)))
              .groupBy("partition", "passed").agg(F.count(F.lit(1)).alias("n"), F.max("seq").alias("end")))
    # one row per partition, with its few counts
    ends = (counts.groupBy("partition")
            .agg(F.max("end").alias("end_seq"), F.collect_list(F.struct("passed", "n")).alias("counts"))
            .join(marks, "partition", "left"))
    partitions = log.agg(F.collect_set("partition")).scalar()
    rows = commits.select("group").distinct().select("group", F.explode(partitions).alias("partition"))
    position = F.coalesce(F.array_position("marks", F.col("last_seq")), F.lit(0))
    ahead = F.aggregate(F.filter("counts", lambda c: c["passed"] >= F.col("_position")), F.lit(0).cast("bigint"),
                        lambda total, c: total + c["n"])
    return (rows.join(committed, ["group", "partition"], "left").join(ends, "partition")
            .withColumn("_position", position)
            .select("group", "partition", "last_seq", "end_seq", ahead.alias("lag")))


def conversation_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered messages of each pair of users, numbered in sending order; a message sent again counts once.

    Messages without a sender or recipient are left out.  Positions are counted per day and shifted by the counts of
    earlier days, so a long conversation is spread over many tasks.
    """
    blocks = changelog.active_keys(log_table(spark, tables_dir, BLOCKS))
    delivered = (moderation.moderate(messages_with_rules(spark, tables_dir, keep=("value",)), blocks)
                 .where(F.col("senderId").isNotNull() & F.col("recipientId").isNotNull()))
    first = F.min(F.struct("partition", "seq", "id", "senderId", "recipientId", "text",
                           F.coalesce("timestamp", "ts").alias("sent_at")))
    sent = (delivered.groupBy("key", F.sha2("value", 256)).agg(first.alias("m")).select("m.*")
            .withColumn("user_a", F.least("senderId", "recipientId"))
            .withColumn("user_b", F.greatest("senderId", "recipientId"))
            .withColumn("_day", F.floor(F.unix_micros("sent_at") / F.lit(DAY_US)))
            .checkpoint())
    pair = ["user_a", "user_b"]
    earlier = Window.partitionBy(*pair).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (sent.groupBy(*pair, "_day").agg(F.count(F.lit(1)).alias("_n"))
            .select(*pair, "_day", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    within = F.row_number().over(Window.partitionBy(*pair, "_day").orderBy("sent_at", "partition", "seq"))
    return (sent.withColumn("_within", within).join(days, [*pair, "_day"])
            .select(*pair, (F.col("_before") + F.col("_within")).alias("position"),
                    "partition", "seq", "id", "senderId", "text", "sent_at"))


def unmasked_word_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longer words that contain a banned word and so were not masked, with the number of messages that have them.

    Case is folded.  Messages are counted per form first.  An equi join then finds the banned words whose first
    characters stand somewhere in a form, and only these are looked for as a whole.
    """
    words = (current_words(spark, tables_dir).select(fold(F.col("word")).alias("word")).distinct()
             .where(F.col("word").rlike(f"^{WORD_RUN}\\z")).withColumn("_start", F.substring("word", 1, START)))
    lengths = words.agg(F.collect_set(F.length("_start"))).scalar()
    runs = F.array_distinct(F.regexp_extract_all(fold(F.col("text")), F.lit(WORD_RUN), 0))
    forms = (moderated_messages(spark, tables_dir).select(F.explode(runs).alias("form"))
             .groupBy("form").agg(F.count(F.lit(1)).alias("messages")))

    def parts(length):
        starts = F.sequence(F.lit(1), F.length("form") - length + 1)
        return F.transform(starts, lambda at: F.substring("form", at, length))

    fitting = F.filter("_lengths", lambda n: n <= F.length("form"))
    inside = (forms.withColumn("_lengths", lengths)
              .select("form", "messages", F.explode(F.array_distinct(F.flatten(F.transform(fitting, parts)))).alias("_start")))
    found = inside.join(words, "_start").where(F.contains("form", "word") & (F.col("form") != F.col("word")))
    return found.select("word", "form", "messages")


def _replay(spark: SparkSession, tables_dir: str, out: str, corrections: DataFrame) -> DataFrame:
    """Deliver corrected messages late; gives them with their ``original`` text."""
    left = f"{out}/quarantine_left"
    raw = spark.read.parquet(outputs.latest_version(spark, left) or f"{out}/quarantine")
    record = ["partition", "seq"]
    fixed = raw.drop("value").join(one_per(corrections.select(*record, "value"), record), record)
    matches = moderation.matching_rules(codecs.message_texts(fixed), current_words(spark, tables_dir))
    messages = codecs.decode_messages(moderation.with_rules(fixed, matches), keep=("rules",)).checkpoint()

    def lacking(rows: DataFrame, table: str) -> DataFrame:
        there = spark.read.parquet(f"{out}/{table}").select(*record)
        return rows.join(there.join(messages.select(*record), record, "left_semi"), record, "left_anti")

    blocks = changelog.active_keys(log_table(spark, tables_dir, BLOCKS))
    fresh = lacking(moderation.moderate(messages, blocks), "filtered_log").select(*MESSAGE_COLUMNS, "original")
    delivered = written(fresh, "replay_quarantine")
    # the audit comes first: a message in the filtered log is never looked at again
    written(lacking(moderation.audit(delivered), "audit"), "late_audit").write.mode("append").parquet(f"{out}/audit")
    codecs.encode_messages(delivered).write.mode("append").parquet(f"{out}/filtered_log")
    outputs.publish_version(raw.join(messages, record, "left_anti"), left)
    return delivered


def replay_quarantine(spark: SparkSession, tables_dir: str, out: str, corrections: DataFrame) -> DataFrame:
    """Moderate quarantined messages whose payloads were corrected, and deliver them late.

    ``out`` is the output folder of ``moderate_messages``; ``corrections`` has ``partition, seq, value``.  Delivered
    messages are appended to ``out/filtered_log`` and returned, and those that masking changed to ``out/audit``.  What
    has no correction, or still can't be decoded, is written as the next version of ``out/quarantine_left``, from which
    the next replay starts.  A replay that stopped halfway can be repeated: it adds only what the outputs lack.
    """
    return _replay(spark, tables_dir, out, corrections).select(*MESSAGE_COLUMNS)


def late_censorship_audit(spark: SparkSession, tables_dir: str, out: str, corrections: DataFrame) -> DataFrame:
    """Replay corrected messages as :func:`replay_quarantine` does, and return what that adds to the audit."""
    return moderation.audit(_replay(spark, tables_dir, out, corrections))


# What the consumer lag is, in plain SQL over the tables registered under their names.
CONSUMER_LAG_SQL = """
WITH committed AS (
  SELECT "group", partition, last_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY "group", partition ORDER BY commit_id DESC) AS rn FROM order_commits)
  WHERE rn = 1)
SELECT g."group", l.partition, any_value(c.last_seq) AS last_seq, max(l.seq) AS end_seq,
       count(*) FILTER (WHERE c.last_seq IS NULL OR l.seq > c.last_seq) AS lag
FROM (SELECT DISTINCT "group" FROM order_commits) g CROSS JOIN order_log l
LEFT JOIN committed c ON c."group" = g."group" AND c.partition = l.partition
GROUP BY g."group", l.partition
"""
