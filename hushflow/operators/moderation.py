"""Chat moderation: drop messages from blocked senders, mask banned words.

Blocking comes first, then masking, so blocked messages never reach the audit.
A message's block key is ``recipientId:senderId`` (null ids written as the text
``null``, colons never escaped); blocks are directed and case-sensitive.

Join strategy.  Banned words reach the texts in two steps.  The texts' keys are
joined to the words' keys, which leaves a few ``(record, word)`` pairs; those
are grouped by ``(partition, seq)`` and joined to the records, which are spread
by the same columns already.  The block table is joined by key.  No join has a
hint: Spark broadcasts small tables, adaptive execution converts a join at run
time once real sizes are known, and splits skewed partitions of large ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hushflow.functions.masking import key_bitmap, key_runs, mask_words, masking_rules, may_have_word, text_keys
from hushflow.operators import changelog
from hushflow.sources.codecs import rows_where


def block_key(recipient: Column | str = "recipientId", sender: Column | str = "senderId") -> Column:
    """``recipientId:senderId`` with a null id written as ``null``."""
    r = F.col(recipient) if isinstance(recipient, str) else recipient
    s = F.col(sender) if isinstance(sender, str) else sender
    return F.concat(F.coalesce(r, F.lit("null")), F.lit(":"), F.coalesce(s, F.lit("null")))


def with_block_key(messages: DataFrame) -> DataFrame:
    return messages.withColumn("block_key", block_key())


def lookup_flag(messages: DataFrame, table: DataFrame) -> DataFrame:
    """Attach ``flag``: the table's current value for each message's block key.

    Exactly one output row per message (the table has one row per key).
    """
    t = table.select(F.col("key").alias("_bk"), F.col("value").alias("flag"))
    m = with_block_key(messages)
    return m.join(t, m["block_key"] == t["_bk"], "left").drop("_bk")


def drop_blocked(messages: DataFrame, blocks: DataFrame) -> DataFrame:
    """Messages whose block key is not an active block (a left anti join)."""
    m = with_block_key(messages)
    b = blocks.select(F.col("key").alias("_bk"))
    return m.join(b, m["block_key"] == b["_bk"], "left_anti").drop("block_key")


def blocked_messages(messages: DataFrame, blocks: DataFrame) -> DataFrame:
    """Messages removed by blocking, with the block key that removed them."""
    m = with_block_key(messages)
    b = blocks.select(F.col("key").alias("_bk"))
    return m.join(b, m["block_key"] == b["_bk"], "left_semi")


def matching_rules(texts: DataFrame, words: DataFrame) -> DataFrame:
    """``partition, seq, ts, rule``: the words (column ``word``) that could match in each text.

    ``texts`` has ``partition, seq, ts, text``; copies of a record do no harm.
    """
    rules = masking_rules(words)
    keys = texts.select("partition", "seq", "ts", F.explode(text_keys(F.col("text"), key_runs(rules).scalar())).alias("lookup"))
    return keys.where(may_have_word("lookup", key_bitmap(rules).scalar())).join(rules, "lookup").drop("lookup")


def with_rules(records: DataFrame, matches: DataFrame, **which: Column) -> DataFrame:
    """Add to each record the array of its matching rules, in the order in which masking applies them.

    The array is ``rules``, or one for each keyword, of the matches for which the keyword's condition holds.
    Records without matches have null.
    """
    sets = [F.array_sort(F.collect_set(F.when(cond, F.col("rule")))).alias(name)
            for name, cond in (which or {"rules": F.lit(True)}).items()]
    found = matches.groupBy(F.col("partition").alias("_p"), F.col("seq").alias("_s")).agg(*sets)
    return records.join(found, (records["partition"] == found["_p"]) & (records["seq"] == found["_s"]),
                        "left").drop("_p", "_s")


def censor(messages: DataFrame) -> DataFrame:
    """Replace ``text`` by its form masked by ``rules``; every other column and the row count stay."""
    return messages.withColumn("text", mask_words(F.col("text"), F.col("rules"))).drop("rules")


def moderate(messages: DataFrame, blocks: DataFrame) -> DataFrame:
    """Deliverable messages with text masked by ``rules``, plus ``original`` (the decoded text)."""
    return censor(drop_blocked(messages, blocks).withColumn("original", F.col("text")))


def judge(records: DataFrame, blocks: DataFrame) -> DataFrame:
    """Judge records that have their message fields, ``_ok`` and ``rules``; all of them stay.

    Adds ``_blocked`` (a decoded record whose block key is in ``blocks``), ``_masked`` (the masked text of a delivered
    record, else null) and ``outcome`` (malformed, dropped, masked or unchanged).
    """
    active = blocks.select(F.col("key").alias("_bk"), F.lit(True).alias("_hit"))
    r = records.withColumn("_key", block_key())
    joined = r.join(active, r["_key"] == active["_bk"], "left").drop("_bk", "_key")
    blocked = F.col("_ok") & F.coalesce(F.col("_hit"), F.lit(False))
    staged = (joined.withColumn("_blocked", blocked).drop("_hit")
              .withColumn("_masked", F.when(F.col("_ok") & ~F.col("_blocked"),
                                            mask_words(F.col("text"), F.col("rules")))).drop("rules"))
    outcome = (F.when(~F.col("_ok"), F.lit("malformed")).when(F.col("_blocked"), F.lit("dropped"))
               .when(F.col("_masked").isNotNull() & (F.col("_masked") != F.col("text")), F.lit("masked"))
               .otherwise(F.lit("unchanged")))
    return staged.withColumn("outcome", outcome)


def audit(moderated: DataFrame) -> DataFrame:
    """Delivered records whose text masking changed (exact comparison)."""
    changed = moderated.withColumn("censored", F.col("text"))
    return rows_where(changed, F.col("text") != F.col("original"), ["partition", "seq", "id", "senderId", "original", "censored"])


def classify(decoded_all: DataFrame, blocked: Column, masked: Column) -> DataFrame:
    """Outcome per record from a frame of all records with an ``_ok`` flag.

    malformed (``_ok`` false; id and block key null), dropped, masked, or
    unchanged (including null text).
    """
    ok = F.col("_ok")
    outcome = (F.when(~ok, F.lit("malformed"))
               .when(blocked, F.lit("dropped"))
               .when(masked.isNotNull() & (masked != F.col("text")), F.lit("masked"))
               .otherwise(F.lit("unchanged")))
    return decoded_all.select(
        "partition", "seq", F.when(ok, F.col("id")).alias("id"),
        F.when(ok, block_key()).alias("block_key"), outcome.alias("outcome"))


# ---------------------------------------------------------------------------
# As-of lookups: the rule state in force at each message's log time.

def with_state_at(rows: DataFrame, steps: DataFrame, key: Column, at: Column, name: str = "state") -> DataFrame:
    """Add ``name``: the value that ``key`` had at the instant ``at``, null if none was set by then.

    ``steps`` has ``key, valid_from, value``.  A change at the same instant counts.  Both are read twice, so they
    should be tables rather than long plans.

    Rows and changes are sorted together and each row takes the last change before it.  They are dealt to tasks by key
    and hour, so a key that holds much of a log is spread; the state at the end of each hour is carried to the next
    hours through a table with one row for each key and hour that has rows.
    """
    asks = rows.select(key.alias("_key"), at.alias("_at"), F.lit(1).alias("_asks"), F.struct(*rows.columns).alias("_row"))
    none = F.lit(None)
    tells = steps.select(F.col("key").alias("_key"), F.col("valid_from").alias("_at"), F.lit(0).alias("_asks"),
                         none.cast(asks.schema["_row"].dataType).alias("_row"), F.struct("value").alias("_set"))
    both = asks.withColumn("_set", none.cast(tells.schema["_set"].dataType)).unionByName(tells)
    both = both.withColumn("_hour", F.floor(F.unix_micros("_at") / F.lit(changelog.BUCKET_US)))
    within = Window.partitionBy("_key", "_hour").orderBy("_at", "_asks")
    # the last change in each hour: counted before rows move
    ends = both.groupBy("_key", "_hour").agg(F.max_by("_set", F.when(F.col("_asks") == 0, F.col("_at"))).alias("_end"), F.sum("_asks").alias("_n"))
    earlier = Window.partitionBy("_key").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.withColumn("_far", F.last("_end", ignorenulls=True).over(earlier)).where("_n > 0").select("_key", "_hour", "_far")
    return (both.withColumn("_near", F.last("_set", ignorenulls=True).over(within)).where("_asks = 1").join(carried, ["_key", "_hour"])
            .select("_row.*", F.coalesce("_near", "_far")["value"].alias(name)))


def _active(state: str) -> Column:
    return F.coalesce(F.col(state) == changelog.ACTIVE_FLAG, F.lit(False))


def lookup_flag_asof(messages: DataFrame, block_log: DataFrame) -> DataFrame:
    """Attach the block-list value in force at each message's log time."""
    return with_state_at(with_block_key(messages), changelog.rule_steps(block_log), F.col("block_key"), F.col("ts"), "flag")


def blocked_asof_flag(messages: DataFrame, block_log: DataFrame) -> DataFrame:
    """Add ``_blocked_then``: whether the message's block was active at its log time."""
    out = with_state_at(messages, changelog.rule_steps(block_log), block_key(), F.col("ts"), "_state")
    return out.withColumn("_blocked_then", _active("_state")).drop("_state")


def blocked_asof(heads: DataFrame, block_log: DataFrame) -> DataFrame:
    """``partition, seq`` of the messages whose ``block_key`` was an active block at their log time ``ts``."""
    asks = heads.select("partition", "seq", "ts", "block_key")
    found = with_state_at(asks, changelog.rule_steps(block_log), F.col("block_key"), F.col("ts"), "_state")
    return found.where(_active("_state")).select("partition", "seq")


def drop_blocked_asof(messages: DataFrame, block_log: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Messages not blocked by the blocks active at their log time.

    ``heads`` has the ``partition, seq, ts, block_key`` of each message.  With it, ``messages`` may be undecoded records.
    """
    blocked = blocked_asof(with_block_key(messages) if heads is None else heads, block_log)
    return messages.join(blocked, ["partition", "seq"], "left_anti").select(*messages.columns)


def matches_asof(matches: DataFrame, word_steps: DataFrame) -> DataFrame:
    """Add ``banned_then`` to matches: whether the word was banned at the record's log time."""
    out = with_state_at(matches, word_steps, F.col("rule.word"), F.col("ts"), "_state")
    return out.withColumn("banned_then", _active("_state")).drop("_state")
