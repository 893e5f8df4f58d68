"""Batch jobs over a folder of log tables.

Every job takes ``(spark, tables_dir)``: ``tables_dir`` holds the logs as
Parquet (``chat_log``, ``block_changes``, ``word_changes``, ``order_log``,
``order_requests``).  Jobs return a DataFrame; the ones that produce outputs
(filtered log, audit, quarantine) write them under a fresh run folder in the
shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hushflow.functions.masking import mask_words, mask_words_with_hits
from hushflow.operators import changelog, moderation, orders
from hushflow.schemas import MESSAGE_COLUMNS, ORDER_REQUESTS, RAW_COLUMNS
from hushflow.session import run_dir, table_path, written
from hushflow.sources import codecs
from hushflow.sources.logs import distinct_records, one_per, read_log

CHAT, BLOCKS, WORDS, ORDERS, REQUESTS = (
    "chat_log", "block_changes", "word_changes", "order_log", "order_requests")

DEFAULT_AT = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)
DEFAULT_WINDOW = (dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc),
                  dt.datetime(2026, 3, 17, tzinfo=dt.timezone.utc))


def log_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_log(spark, table_path(tables_dir, name))


def requests_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(ORDER_REQUESTS).parquet(table_path(tables_dir, REQUESTS))


def chat_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chat log with copies of one (partition, seq) collapsed."""
    return distinct_records(log_table(spark, tables_dir, CHAT))


def decoded_messages(spark: SparkSession, tables_dir: str, on_error: str = "skip") -> DataFrame:
    return codecs.decode_messages(chat_records(spark, tables_dir), on_error)


def current_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words banned now, as column ``word``."""
    return changelog.active_keys(log_table(spark, tables_dir, WORDS)).withColumnRenamed("key", "word")


def word_matches(spark: SparkSession, tables_dir: str, words: DataFrame) -> DataFrame:
    """The words that could match in each chat record's text."""
    return moderation.matching_rules(codecs.message_texts(log_table(spark, tables_dir, CHAT)), words)


def decoded_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every chat record with its message fields and ``_ok``, written once for the steps that read it."""
    return written(codecs.with_message_fields(chat_records(spark, tables_dir)), "decoded_records")


def word_matches_asof(spark: SparkSession, tables_dir: str, records: DataFrame) -> DataFrame:
    """The words ever banned that could match in the text of ``records``, with ``banned_then``."""
    steps = changelog.rule_steps(log_table(spark, tables_dir, WORDS))
    ever = steps.where(F.col("value") == changelog.ACTIVE_FLAG).select(F.col("key").alias("word"))
    return moderation.matches_asof(written(moderation.matching_rules(records, ever), "word_matches"), steps)


def messages_with_rules(spark: SparkSession, tables_dir: str, words: DataFrame | None = None,
                        on_error: str = "skip", keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded messages with the ``rules`` that ``words``, by default those banned now, have for them.

    ``keep`` names columns of the log to carry along.
    """
    words = current_words(spark, tables_dir) if words is None else words
    records = moderation.with_rules(chat_records(spark, tables_dir), word_matches(spark, tables_dir, words))
    return codecs.decode_messages(records, on_error, keep=("rules", *keep))


# --- reading logs -----------------------------------------------------------

def read_chat_log(spark, tables_dir):
    """One log table of the folder, as the envelope."""
    return log_table(spark, tables_dir, CHAT)


def read_block_log(spark, tables_dir):
    """The block-list changelog, every row unchanged."""
    return log_table(spark, tables_dir, BLOCKS)


def read_word_log(spark, tables_dir):
    """The banned-word changelog, every row unchanged."""
    return log_table(spark, tables_dir, WORDS)


def read_order_log(spark, tables_dir):
    """The order log, every row unchanged."""
    return log_table(spark, tables_dir, ORDERS)


# --- codecs -----------------------------------------------------------------

def decode_messages(spark, tables_dir):
    """Typed chat messages; malformed records go to the quarantine instead."""
    return decoded_messages(spark, tables_dir)


def decode_messages_strict(spark, tables_dir):
    """Strict decoding: running the plan fails on the first malformed record.

    The failure aborts the Spark job, so no partial result is returned or
    committed by a writer.
    """
    return decoded_messages(spark, tables_dir, on_error="fail")


def message_quarantine(spark, tables_dir):
    """Write the raw chat records that cannot be decoded to a quarantine table, and return it."""
    return written(codecs.message_quarantine(chat_records(spark, tables_dir)), "message_quarantine")


def encode_messages(spark, tables_dir):
    """Decoded messages encoded back as JSON log records (ISO-8601 times)."""
    return codecs.encode_messages(decoded_messages(spark, tables_dir))


def encode_messages_epoch(spark, tables_dir):
    """Decoded messages encoded as JSON log records with epoch-second times."""
    return codecs.encode_messages(decoded_messages(spark, tables_dir), epoch=True)


def decode_orders(spark, tables_dir):
    """Typed orders; rejected records go to rejected_orders instead."""
    return codecs.decode_orders(log_table(spark, tables_dir, ORDERS))


def rejected_orders(spark, tables_dir):
    """Write the raw order records that fail decoding to a quarantine table, and return it."""
    return written(codecs.rejected_orders(log_table(spark, tables_dir, ORDERS)), "rejected_orders")


# --- rule tables --------------------------------------------------------------

def latest_block_values(spark, tables_dir):
    """The current block table: last value per pair, tombstoned pairs removed."""
    return changelog.latest_by_key(log_table(spark, tables_dir, BLOCKS))


def latest_word_values(spark, tables_dir):
    """The current word table: last value per word, tombstoned words removed."""
    return changelog.latest_by_key(log_table(spark, tables_dir, WORDS))


def active_blocks(spark, tables_dir):
    """Block pairs now in force."""
    return changelog.active_keys(log_table(spark, tables_dir, BLOCKS))


def active_words(spark, tables_dir):
    """The banned words now in force, as one list in masking order."""
    return changelog.active_word_list(log_table(spark, tables_dir, WORDS))


def block_states_at(spark, tables_dir, at=DEFAULT_AT):
    """The block table as it stood at instant ``at``."""
    return changelog.states_at(log_table(spark, tables_dir, BLOCKS), at)


def word_states_at(spark, tables_dir, at=DEFAULT_AT):
    """The word table as it stood at instant ``at``."""
    return changelog.states_at(log_table(spark, tables_dir, WORDS), at)


def block_intervals(spark, tables_dir):
    """Per block pair, the intervals during which it was in force."""
    return changelog.active_intervals(log_table(spark, tables_dir, BLOCKS))


def word_intervals(spark, tables_dir):
    """Per word, the intervals during which it was banned."""
    return changelog.active_intervals(log_table(spark, tables_dir, WORDS))


def rule_log_anomalies(spark, tables_dir):
    """Rule records with no key or a flag other than exactly true or false."""
    return changelog.rule_anomalies(log_table(spark, tables_dir, BLOCKS), BLOCKS).unionByName(
        changelog.rule_anomalies(log_table(spark, tables_dir, WORDS), WORDS))


# --- moderation under current rules ------------------------------------------------

def with_block_key(spark, tables_dir):
    """The directed block key of every decoded message."""
    return moderation.with_block_key(decoded_messages(spark, tables_dir)).select(
        "partition", "seq", "block_key")


def lookup_block_flag(spark, tables_dir):
    """The current block-table value for every decoded message's block key."""
    table = changelog.latest_by_key(log_table(spark, tables_dir, BLOCKS))
    return moderation.lookup_flag(decoded_messages(spark, tables_dir), table).select(
        "partition", "seq", "block_key", "flag")


def drop_blocked(spark, tables_dir):
    """Decoded messages not blocked under the current rules."""
    blocks = changelog.active_keys(log_table(spark, tables_dir, BLOCKS))
    return moderation.drop_blocked(decoded_messages(spark, tables_dir), blocks)


def blocked_messages(spark, tables_dir):
    """Decoded messages that blocking removes, with their block key."""
    blocks = changelog.active_keys(log_table(spark, tables_dir, BLOCKS))
    return moderation.blocked_messages(decoded_messages(spark, tables_dir), blocks)


def censor_messages(spark, tables_dir):
    """Every decoded message with its text masked by the current words."""
    return moderation.censor(messages_with_rules(spark, tables_dir))


def mask_text_words(spark, tables_dir, words: DataFrame):
    """Mask decoded texts with the given words (column ``word``, used as a set)."""
    return messages_with_rules(spark, tables_dir, words).select(
        "partition", "seq", "text", mask_words(F.col("text"), F.col("rules")).alias("masked"))


def moderated_messages(spark, tables_dir, on_error: str = "skip") -> DataFrame:
    """Delivered messages (masked ``text`` plus ``original``) under the current rules."""
    blocks = changelog.active_keys(log_table(spark, tables_dir, BLOCKS))
    return moderation.moderate(messages_with_rules(spark, tables_dir, on_error=on_error), blocks)


def censorship_audit(spark, tables_dir):
    """Delivered messages whose text masking changed, under the current rules."""
    return moderation.audit(moderated_messages(spark, tables_dir))


def judged_records(spark, tables_dir, on_error: str = "skip") -> DataFrame:
    """Every chat record judged under the current rules, in one pass.

    Adds to the decoded fields: ``_blocked`` (a decoded record whose block
    key is active), ``_masked`` (the masked text of a delivered record, else
    null) and ``outcome`` (malformed, dropped, masked or unchanged).  Each
    rule log is read once.
    """
    matches = word_matches(spark, tables_dir, current_words(spark, tables_dir))
    records = codecs.with_message_fields(moderation.with_rules(chat_records(spark, tables_dir), matches))
    if on_error == "fail":
        records = records.withColumn("_ok", F.when(F.col("_ok"), F.lit(True)).otherwise(
            F.raise_error(F.lit("malformed chat record"))))
    return moderation.judge(records, changelog.active_keys(log_table(spark, tables_dir, BLOCKS)))


RECORD_SCHEMA = ("key string, value string, partition int, seq bigint, ts timestamp, id string, "
                 "senderId string, recipientId string, original string, text string, timestamp timestamp, "
                 "outcome string")


def moderate_messages(spark, tables_dir, out: str | None = None, on_error: str = "skip"):
    """Flagship job: moderate the chat log under the current rules.

    Reads each rule log once and decodes and masks the chat log in one pass,
    which writes ``out/records``: every record with its outcome (partitioned
    by outcome), the raw payload of malformed records and both texts of the
    delivered ones.  That durable table cuts the lineage; the three outputs
    are then cheap scans of it, each pruned to its outcome partitions:

    * ``out/quarantine``: malformed records, raw;
    * ``out/filtered_log``: delivered messages as JSON under their original key;
    * ``out/audit``: delivered messages whose text masking changed.

    ``out`` defaults to a fresh run folder; one that holds the records of an
    earlier run is refused.  Returns the delivered messages.
    With ``on_error='fail'`` one malformed record fails the first write and
    nothing is committed.
    """
    out = out or run_dir(spark, "moderate_messages")
    judged = judged_records(spark, tables_dir, on_error)
    delivered = F.col("_ok") & ~F.col("_blocked")
    judged.select(
        "key", F.when(~F.col("_ok"), F.col("value")).alias("value"), "partition", "seq", "ts",
        "id", "senderId", "recipientId", F.col("text").alias("original"),
        F.when(delivered, F.col("_masked")).alias("text"), "timestamp", "outcome",
    ).write.partitionBy("outcome").parquet(f"{out}/records")

    written = spark.read.schema(RECORD_SCHEMA).parquet(f"{out}/records")
    written.where(F.col("outcome") == "malformed").select(*RAW_COLUMNS) \
        .write.mode("overwrite").parquet(f"{out}/quarantine")
    kept = written.where(F.col("outcome").isin("masked", "unchanged"))
    codecs.encode_messages(kept).write.mode("overwrite").parquet(f"{out}/filtered_log")
    moderation.audit(written.where(F.col("outcome") == "masked")) \
        .write.mode("overwrite").parquet(f"{out}/audit")
    return kept.select(*MESSAGE_COLUMNS)


def moderate_messages_strict(spark, tables_dir):
    """The flagship job in strict mode: one malformed record fails it and nothing is written."""
    return moderate_messages(spark, tables_dir, on_error="fail")


def moderation_outcomes(spark, tables_dir):
    """Outcome of every chat record under the current rules."""
    judged = judged_records(spark, tables_dir)
    return judged.select("partition", "seq", F.when(F.col("_ok"), F.col("id")).alias("id"),
                         F.when(F.col("_ok"), moderation.block_key()).alias("block_key"), "outcome")


def preview_word_ban(spark, tables_dir, word: str):
    """Delivered messages whose text banning ``word`` as well would change; none if it is banned already."""
    now = current_words(spark, tables_dir)
    added = spark.createDataFrame([(word,)], "word string").join(now, "word", "left_anti")
    matches = word_matches(spark, tables_dir, now.unionByName(added)).join(
        added.withColumnRenamed("word", "_new"), F.col("rule.word") == F.col("_new"), "left")
    records = moderation.with_rules(chat_records(spark, tables_dir), matches,
                                    rules_now=F.col("_new").isNull(), rules_with=F.lit(True))
    blocks = changelog.active_keys(log_table(spark, tables_dir, BLOCKS))
    kept = moderation.drop_blocked(codecs.decode_messages(records, keep=("rules_now", "rules_with")), blocks)
    # with the same rules the text stays the same
    kept = kept.where(~F.col("rules_now").eqNullSafe(F.col("rules_with")))
    out = kept.select("partition", "seq", "id", mask_words(F.col("text"), F.col("rules_now")).alias("text_now"),
                      mask_words(F.col("text"), F.col("rules_with")).alias("text_with"))
    return out.where(~F.col("text_now").eqNullSafe(F.col("text_with")))


def word_hit_counts(spark, tables_dir):
    """Per currently banned word, how many delivered messages it masked.

    Each delivered message is masked once, recording the words whose turn in
    the byte-ordered fold changed the text; the words are exploded and
    counted (a partial aggregate per task, then one small shuffle).  Active
    words that masked nothing report 0.
    """
    active = current_words(spark, tables_dir)
    blocks = changelog.active_keys(log_table(spark, tables_dir, BLOCKS))
    kept = moderation.drop_blocked(messages_with_rules(spark, tables_dir, active), blocks)
    hits = kept.select(F.explode(mask_words_with_hits(F.col("text"), F.col("rules"))["hits"]).alias("word"))
    counts = hits.groupBy("word").agg(F.count(F.lit(1)).alias("messages"))
    return (active.join(counts, "word", "left")
            .select("word", F.coalesce(F.col("messages"), F.lit(0)).cast("bigint").alias("messages")))


def block_churn(spark, tables_dir):
    """Per block pair: records, how often it was set and lifted, and whether it is active now.

    Sets and lifts come from the pair's active intervals (each interval is
    one set; each closed interval one lift), so repeated ``true`` records
    without a lift in between count once.  Keys with no active interval show
    zero sets.
    """
    log = log_table(spark, tables_dir, BLOCKS)
    records = (log.where(F.col("key").isNotNull()).groupBy("key")
               .agg(F.count_distinct("partition", "seq").alias("records")))
    spans = (changelog.active_intervals(log).groupBy("key")
             .agg(F.count(F.lit(1)).alias("times_set"), F.count("valid_to").alias("times_lifted")))
    return (records.join(spans, "key", "left")
            .select("key", "records",
                    F.coalesce(F.col("times_set"), F.lit(0)).cast("bigint").alias("times_set"),
                    F.coalesce(F.col("times_lifted"), F.lit(0)).cast("bigint").alias("times_lifted"))
            .withColumn("active_now", F.col("times_set") > F.col("times_lifted")))


def quarantine_summary(spark, tables_dir):
    """Malformed chat and rejected order records grouped by log, partition and failure kind.

    Kinds: null_value, empty, blank, json_null, json_array, json_scalar,
    invalid_json, bad_timestamp (chat); bad_id, bad_username, bad_created_at
    (orders).  Each row gives the record count and the offset range within one
    partition, so a producer can find its bad writes.
    """
    chat = codecs.with_message_fields(chat_records(spark, tables_dir)).where(~F.col("_ok"))
    order_log = log_table(spark, tables_dir, ORDERS)
    orders_bad = codecs.with_order_fields(order_log).where(~F.col("_ok"))
    both = (chat.select(F.lit(CHAT).alias("log"), "_problem", "partition", "seq")
            .unionByName(orders_bad.select(F.lit(ORDERS).alias("log"), "_problem", "partition", "seq")))
    return (both.groupBy("log", "partition", F.col("_problem").alias("problem"))
            .agg(F.count(F.lit(1)).alias("records"), F.min("seq").alias("first_seq"),
                 F.max("seq").alias("last_seq")))


def moderation_daily_summary(spark, tables_dir):
    """Per UTC day of arrival: records, and how many were malformed, dropped, masked or unchanged.

    A monitoring view over moderation_outcomes: one pass over the chat log,
    then a small aggregate per day.
    """
    judged = judged_records(spark, tables_dir)
    day = F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("ts")))
    per = judged.select(day.alias("day"), "outcome")
    return (per.groupBy("day").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.sum((F.col("outcome") == F.lit(o)).cast("long")).alias(o)
          for o in ("malformed", "dropped", "masked", "unchanged")])
        .orderBy("day"))


# --- replay with the rules in force at each arrival ----------------------------------

def lookup_block_flag_asof(spark, tables_dir):
    """The block-table value in force at each decoded message's log time."""
    users = decoded_messages(spark, tables_dir).select("partition", "seq", "ts", "recipientId", "senderId")
    return moderation.lookup_flag_asof(written(users, "message_users"), log_table(spark, tables_dir, BLOCKS)).select(
        "partition", "seq", "block_key", "flag")


def message_heads(log: DataFrame) -> DataFrame:
    """What rules and quarantine need of each record of a chat log: ``block_key`` of a message, the raw payload of others."""
    fields = codecs.with_message_fields(log)
    raw = [F.when(~F.col("_ok"), F.col(c)).alias(c) for c in ("key", "value")]
    return written(fields.select(*raw, "partition", "seq", "ts", F.when(F.col("_ok"), moderation.block_key()).alias("block_key"), "_ok"),
                   "message_heads")


def moderated_asof(spark, tables_dir, log: DataFrame | None = None, heads: DataFrame | None = None) -> DataFrame:
    """Messages of the chat log, or of the part ``log`` of it, delivered under the rules at their log time.

    Rules are looked up by the few columns that they need.  Whole records move once, to the place where their copies
    collapse, and meet there what was found.
    """
    log = log_table(spark, tables_dir, CHAT) if log is None else log
    heads = message_heads(log) if heads is None else heads
    matches = word_matches_asof(spark, tables_dir, codecs.message_texts(log)).where("banned_then")
    passed = moderation.drop_blocked_asof(distinct_records(log.drop("headers")), log_table(spark, tables_dir, BLOCKS), heads.where("_ok"))
    kept = codecs.decode_messages(moderation.with_rules(passed, matches), keep=("rules",))
    return moderation.censor(kept.withColumn("original", F.col("text"))).select(*MESSAGE_COLUMNS, "original")


def moderate_asof(spark, tables_dir):
    """Messages delivered under the rules at their log time; writes the malformed records to a quarantine table."""
    log = log_table(spark, tables_dir, CHAT)
    heads = message_heads(log)
    written(one_per(heads.where("not _ok").select(*RAW_COLUMNS), ["partition", "seq"]), "message_quarantine")
    return moderated_asof(spark, tables_dir, log, heads).select(*MESSAGE_COLUMNS)


def asof_audit(spark, tables_dir):
    """Delivered messages whose text masking changed, under the rules at their arrival."""
    return moderation.audit(moderated_asof(spark, tables_dir))


def judged_records_asof(spark, tables_dir) -> DataFrame:
    """Every chat record judged under both rule states, in one pass over the chat log.

    Adds ``_blocked_now``/``_masked_now`` (current rules) and
    ``_blocked_then``/``_masked_then`` (rules in force at the record's log
    time); masked texts are null for dropped or malformed records.
    """
    banned_now = current_words(spark, tables_dir).select(F.struct("word").alias("_now"))
    decoded = decoded_records(spark, tables_dir)
    matches = word_matches_asof(spark, tables_dir, decoded)
    matches = matches.join(banned_now, matches["rule.word"] == banned_now["_now.word"], "left")
    block_log = log_table(spark, tables_dir, BLOCKS)
    blocks = changelog.active_keys(block_log).select(F.col("key").alias("_bk"), F.lit(True).alias("_hit"))
    m = moderation.with_rules(moderation.blocked_asof_flag(decoded, block_log), matches,
                              _rules_now=F.col("_now").isNotNull(), _rules_then=F.col("banned_then"))
    m = m.withColumn("_key", moderation.block_key())
    m = m.join(blocks, m["_key"] == blocks["_bk"], "left").drop("_bk", "_key")
    m = (m.withColumn("_blocked_now", F.col("_ok") & F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit")
         .withColumn("_blocked_then", F.col("_ok") & F.col("_blocked_then")))
    return (m.withColumn("_masked_now", F.when(F.col("_ok") & ~F.col("_blocked_now"),
                                               mask_words(F.col("text"), F.col("_rules_now"))))
            .withColumn("_masked_then", F.when(F.col("_ok") & ~F.col("_blocked_then"),
                                               mask_words(F.col("text"), F.col("_rules_then")))))


def _outcome(ok: str, blocked: str, masked: str):
    return (F.when(~F.col(ok), F.lit("malformed")).when(F.col(blocked), F.lit("dropped"))
            .when(F.col(masked).isNotNull() & (F.col(masked) != F.col("text")), F.lit("masked"))
            .otherwise(F.lit("unchanged")))


def asof_outcomes(spark, tables_dir):
    """Outcome of every chat record under the rules in force at its arrival."""
    records = decoded_records(spark, tables_dir)
    matches = word_matches_asof(spark, tables_dir, records).where("banned_then")
    flagged = moderation.with_rules(moderation.blocked_asof_flag(records, log_table(spark, tables_dir, BLOCKS)), matches)
    blocked = F.col("_blocked_then")
    masked = F.when(F.col("_ok") & ~blocked, mask_words(F.col("text"), F.col("rules")))
    return moderation.classify(flagged.withColumn("_masked", masked), F.col("_ok") & blocked, F.col("_masked"))


def outcome_drift(spark, tables_dir):
    """Records whose (outcome, delivered text) differs between replay and current rules.

    Malformed records are absent; a text is null on the side that dropped
    the message.
    """
    judged = judged_records_asof(spark, tables_dir).where(F.col("_ok"))
    staged = judged.select(
        "partition", "seq", "id",
        _outcome("_ok", "_blocked_then", "_masked_then").alias("asof_outcome"),
        _outcome("_ok", "_blocked_now", "_masked_now").alias("current_outcome"),
        F.col("_masked_then").alias("asof_text"), F.col("_masked_now").alias("current_text"),
        "_blocked_now", "_blocked_then", "_rules_now", "_rules_then")
    # the same rules give the same text, so only other messages have to be masked here
    same = ((F.col("_blocked_now") & F.col("_blocked_then"))
            | (~F.col("_blocked_now") & ~F.col("_blocked_then")
               & (F.col("_rules_then").eqNullSafe(F.col("_rules_now"))
                  | F.col("asof_text").eqNullSafe(F.col("current_text")))))
    return staged.where(~same).drop("_blocked_now", "_blocked_then", "_rules_now", "_rules_then")


def moderate_backfill_window(spark, tables_dir, start=DEFAULT_WINDOW[0], end=DEFAULT_WINDOW[1],
                             out: str | None = None):
    """As-of moderation for messages whose log time is in ``[start, end)``.

    Rule records before ``start`` still count.  The rows are written to
    ``out`` (Parquet partitioned by ``day``; default a fresh run folder): the
    days the window touches are rewritten with the new rows for the window
    and their old rows outside it, and other days are left untouched.
    Returns the rows for the window.
    """
    from hushflow.plans.outputs import replace_window
    out = out or f"{run_dir(spark, 'moderate_backfill_window')}/asof"
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    inside = (F.col("ts") >= lo) & (F.col("ts") < hi)
    # copies of a record share its log time, so the window is cut before copies collapse, in the scan itself
    fresh = moderated_asof(spark, tables_dir, log_table(spark, tables_dir, CHAT).where(inside)).select(*MESSAGE_COLUMNS)
    replace_window(spark, fresh, out, start, end)
    return spark.read.schema(fresh.schema).parquet(out).where((F.col("ts") >= lo) & (F.col("ts") < hi)).select(*MESSAGE_COLUMNS)


# --- orders ----------------------------------------------------------------------

def compact_order_log(spark, tables_dir):
    """The order log compacted to its latest record per key."""
    return orders.compact_log(log_table(spark, tables_dir, ORDERS))


def duplicate_order_records(spark, tables_dir):
    """Orders sent more than once, with copy counts and offset ranges."""
    return orders.duplicate_records(log_table(spark, tables_dir, ORDERS))


def order_batch_sizes(spark, tables_dir):
    """The size of every consumer batch of the order log."""
    return orders.batch_sizes(log_table(spark, tables_dir, ORDERS))


def stamp_orders(spark, tables_dir):
    """Order requests stamped repeatably into orders."""
    return orders.stamp_orders(requests_table(spark, tables_dir))


def stamp_orders_fresh(spark, tables_dir):
    """Order requests stamped with fresh random ids and the current time."""
    return orders.stamp_orders_fresh(requests_table(spark, tables_dir))


# --- reference SQL -----------------------------------------------------------------
# What the simpler jobs return, stated in plain SQL over the tables registered
# as views under their names (the tests run it on DuckDB and compare).

READ_CHAT_LOG_SQL = "SELECT key, value, partition, seq, ts, headers FROM chat_log"
READ_BLOCK_LOG_SQL = "SELECT key, value, partition, seq, ts, headers FROM block_changes"
READ_WORD_LOG_SQL = "SELECT key, value, partition, seq, ts, headers FROM word_changes"
READ_ORDER_LOG_SQL = "SELECT key, value, partition, seq, ts, headers FROM order_log"

_LATEST_SQL = """
SELECT key, value, seq, ts FROM (
  SELECT key, value, seq, ts,
         row_number() OVER (PARTITION BY key ORDER BY seq DESC, partition DESC) AS rn
  FROM {log} WHERE key IS NOT NULL)
WHERE rn = 1 AND value IS NOT NULL
"""
LATEST_BLOCK_VALUES_SQL = _LATEST_SQL.format(log="block_changes")
LATEST_WORD_VALUES_SQL = _LATEST_SQL.format(log="word_changes")
ACTIVE_BLOCKS_SQL = f"SELECT key FROM ({LATEST_BLOCK_VALUES_SQL}) WHERE value = 'true'"

_STATES_AT_SQL = """
SELECT key, value, seq, ts FROM (
  SELECT key, value, seq, ts,
         row_number() OVER (PARTITION BY key ORDER BY seq DESC, partition DESC) AS rn
  FROM (SELECT *, max(ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eff
        FROM {log})
  WHERE key IS NOT NULL AND eff <= TIMESTAMPTZ '2026-03-16 00:00:00+00')
WHERE rn = 1 AND value IS NOT NULL
"""
BLOCK_STATES_AT_SQL = _STATES_AT_SQL.format(log="block_changes")
WORD_STATES_AT_SQL = _STATES_AT_SQL.format(log="word_changes")

_ANOMALIES_SQL = """
SELECT DISTINCT '{log}' AS log, partition, seq, key, value,
       CASE WHEN key IS NULL THEN 'null_key' ELSE 'lookalike_flag' END AS problem
FROM {log}
WHERE key IS NULL OR (value IS NOT NULL AND value NOT IN ('true', 'false'))
"""
RULE_LOG_ANOMALIES_SQL = (_ANOMALIES_SQL.format(log="block_changes") + " UNION ALL "
                          + _ANOMALIES_SQL.format(log="word_changes"))

COMPACT_ORDER_LOG_SQL = """
SELECT key, value, partition, seq, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC, partition DESC) AS rn
  FROM order_log WHERE key IS NOT NULL)
WHERE rn = 1 AND value IS NOT NULL
"""

DUPLICATE_ORDER_RECORDS_SQL = """
SELECT key, value, count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq
FROM order_log WHERE key IS NOT NULL AND value IS NOT NULL
GROUP BY key, value HAVING count(*) > 1
"""

ORDER_BATCH_SIZES_SQL = """
SELECT partition, seq // 10 AS batch, count(DISTINCT seq) AS size
FROM order_log GROUP BY partition, seq // 10
"""
