"""Jobs that find what went wrong in the logs, and write what puts it right.

Misspelt blocks, lost or doubled deliveries, orders that a consumer read twice, words that lead to blocks, and users
who want their records gone.  Like the other batch jobs, each takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hushflow.functions.masking import WORD_RUN, fold
from hushflow.operators import changelog, moderation
from hushflow.plans import batch
from hushflow.plans.batch import BLOCKS, CHAT, ORDERS, log_table
from hushflow.plans.upkeep import COMMITS
from hushflow.schemas import MESSAGE_FIELDS
from hushflow.session import table_path, written
from hushflow.sources import codecs
from hushflow.sources.logs import one_per

# Rows are dealt to tasks by ranges of this many offsets or commits, so one busy group or partition is spread.
RANGE = 4096

# Chi-squared with one degree of freedom exceeds this by chance in one case of twenty.
LEAST_SCORE = 3.84


# --- blocks ---------------------------------------------------------------------

def _loose(text: str) -> Column:
    return fold(F.btrim(F.col(text), F.lit(" ")))


def repair_failed_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the block records that make misspelt blocks work, one for each pair whose messages still get through.

    Keys that differ only in case or outer spaces mean the same pair, and the latest record of such a set tells what was
    meant: a block if its flag reads as true, 1 or yes.  ``messages`` counts what the block would have stopped.
    """
    log = log_table(spark, tables_dir, BLOCKS)
    latest = F.max_by(F.struct("key", "value", "seq"), F.struct("seq", "partition"))
    meant = log.where(F.col("key").isNotNull()).groupBy(_loose("key").alias("_loose")).agg(latest.alias("rule"))
    meant = meant.where(fold(F.btrim("rule.value", F.lit('" '))).isin("true", "1", "yes"))
    passing = moderation.with_block_key(batch.drop_blocked(spark, tables_dir)).groupBy("block_key").agg(F.count("*").alias("messages"))
    found = passing.withColumn("_loose", _loose("block_key")).join(meant, "_loose")
    return written(found.select(F.col("block_key").alias("key"), F.lit(changelog.ACTIVE_FLAG).alias("value"), F.col("rule.key").alias("rule_key"),
                                F.col("rule.value").alias("rule_value"), F.col("rule.seq").alias("rule_seq"), "messages"), "repair_failed_blocks")


def suggest_banned_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that stand unusually often in messages whose recipient blocked the sender later.

    ``score`` is the log-likelihood ratio of the counts against independence.  Only words more frequent in such messages
    than in others are listed, and only where chance hardly explains it.  Words banned now are left out.
    """
    delivered = moderation.with_block_key(batch.moderate_asof(spark, tables_dir)).select("block_key", "ts", "text")
    last_block = batch.block_intervals(spark, tables_dir).groupBy(F.col("key").alias("block_key")).agg(F.max("valid_from").alias("_blocked"))
    judged = delivered.join(last_block, "block_key", "left").select(
        "text", F.coalesce(F.col("_blocked") > F.col("ts"), F.lit(False)).cast("long").alias("resented"))
    judged = written(judged, "resented_messages")
    counts = judged.agg(F.coalesce(F.sum("resented"), F.lit(0)).alias("A"), F.count("*").alias("N")).first()
    resented, others = counts["A"], counts["N"] - counts["A"]
    runs = F.array_distinct(F.regexp_extract_all(fold(F.col("text")), F.lit(WORD_RUN), 0))
    words = (judged.select(F.explode(runs).alias("word"), "resented").groupBy("word")
             .agg(F.sum("resented").alias("resented"), F.sum(1 - F.col("resented")).alias("others")))
    banned = batch.current_words(spark, tables_dir).select(fold(F.col("word")).alias("word"))

    def part(seen: Column, row: Column, column: int) -> Column:
        expected = row * F.lit(float(column)) / F.lit(float(max(counts["N"], 1)))
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    a, b = F.col("resented"), F.col("others")
    holding, lacking = a + b, F.lit(counts["N"]) - a - b
    score = 2 * (part(a, holding, resented) + part(b, holding, others)
                 + part(F.lit(resented) - a, lacking, resented) + part(F.lit(others) - b, lacking, others))
    # a share of nothing is no share: the product leaves no row where either side has no message
    more = (a * F.lit(others) > b * F.lit(resented)) & F.lit(resented > 0 and others > 0)
    return words.where(more).withColumn("score", score).where(F.col("score") >= LEAST_SCORE).join(banned, "word", "left_anti")


# --- deliveries -----------------------------------------------------------------

def reconcile_filtered_log(spark: SparkSession, tables_dir: str, delivered: DataFrame) -> DataFrame:
    """Compare delivered messages with those that the rules in force at their arrival let through.

    ``delivered`` has ``key`` and the JSON ``value`` of each record.  One row for each distinct message that the two
    sides hold in different numbers, with both numbers.  What is missing is written as records ready to append, each as
    often as it is missing.
    """
    message = ["key", *MESSAGE_FIELDS]
    none = F.lit(None)
    log = delivered.select("key", "value", none.cast("int").alias("partition"), none.cast("long").alias("seq"), none.cast("timestamp").alias("ts"))
    sides = (batch.moderate_asof(spark, tables_dir).select(*message, F.lit(1).alias("_due"), F.lit(0).alias("_came"))
             .unionByName(codecs.decode_messages(log).select(*message, F.lit(0).alias("_due"), F.lit(1).alias("_came"))))
    counts = sides.groupBy(*message).agg(F.sum("_due").alias("expected"), F.sum("_came").alias("delivered"))
    different = written(counts.where("expected != delivered"), "reconcile_filtered_log")
    missing = different.where("expected > delivered").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("expected") - F.col("delivered"))))
    written(missing.select("key", codecs.message_json(epoch=True).alias("value")), "missing_messages")
    return different


# --- orders ---------------------------------------------------------------------

def _readings(commits: DataFrame) -> DataFrame:
    """``group, partition, after, upto``: the offsets that a group read before each of its commits.

    A commit without an offset, or behind the one before it, only sets the position.
    """
    commits = one_per(commits, ["commit_id"]).select("group", "partition", "commit_id", F.struct("last_seq").alias("_set"),
                                                     F.floor(F.col("commit_id") / F.lit(RANGE)).alias("_range"))
    who = ["group", "partition"]
    near = F.lag("_set").over(Window.partitionBy(*who, "_range").orderBy("commit_id"))
    ends = commits.groupBy(*who, "_range").agg(F.max_by("_set", "commit_id").alias("_end"))
    ends = ends.withColumn("_far", F.lag("_end").over(Window.partitionBy(*who).orderBy("_range"))).drop("_end")
    joined = commits.withColumn("_near", near).join(
        ends.select(F.col("group").alias("_g"), F.col("partition").alias("_p"), F.col("_range").alias("_r"), "_far"),
        F.col("group").eqNullSafe(F.col("_g")) & (F.col("partition") == F.col("_p")) & (F.col("_range") == F.col("_r")))
    before = F.coalesce("_near", "_far")["last_seq"]
    return joined.select(*who, F.coalesce(before, F.lit(-1)).alias("after"), F.col("_set.last_seq").alias("upto")).where("upto > after")


def repeated_order_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that a consumer group read more than once, because they were sent again or its position was set back.

    ``records`` counts the order's log records that the group read, ``reads`` how often it read them in total.
    Offsets are cut into ranges.  In each, a sweep over the ends of readings tells how often a stretch was read; records
    of an order that was sent once then meet only the stretches that were read again.
    """
    log = log_table(spark, tables_dir, ORDERS)
    orders = written(codecs.decode_orders(log).select("partition", "seq", F.col("id").alias("order_id")), "order_offsets")
    ends = log.groupBy(F.col("partition").alias("_p")).agg(F.min("seq").alias("_first"), F.max("seq").alias("_last"))
    readings = _readings(spark.read.parquet(table_path(tables_dir, COMMITS)))
    # only offsets that the log has
    readings = (readings.join(ends, F.col("partition") == F.col("_p"))
                .select("group", "partition", F.greatest("after", F.col("_first") - 1).alias("after"), F.least("upto", "_last").alias("upto"))
                .where("upto > after"))
    spans = F.sequence(F.floor((F.col("after") + 1) / F.lit(RANGE)), F.floor(F.col("upto") / F.lit(RANGE)))
    start = F.col("_range") * RANGE - 1
    steps = F.array(F.struct(F.greatest("after", start).alias("at"), F.lit(1).alias("step")),
                    F.struct(F.least("upto", start + RANGE).alias("at"), F.lit(-1).alias("step")))
    where = ["group", "partition", "_range"]
    order = Window.partitionBy(*where).orderBy("at")
    stretches = (readings.withColumn("_range", F.explode(spans)).select(*where, F.inline(steps))
                 .groupBy(*where, "at").agg(F.sum("step").alias("step"))
                 .select(*where, F.col("at").alias("after"), F.lead("at").over(order).alias("upto"), F.sum("step").over(order).alias("times"))
                 .where("times > 0"))
    again = orders.groupBy("order_id").agg(F.count("*").alias("_sent")).where("_sent > 1")
    records = orders.join(again, "order_id", "left").withColumn("_range", F.floor(F.col("seq") / F.lit(RANGE)))
    read = records.join(stretches, ["partition", "_range"]).where(
        (F.col("seq") > F.col("after")) & (F.col("seq") <= F.col("upto")) & (F.col("_sent").isNotNull() | (F.col("times") > 1)))
    return (read.groupBy("group", "order_id").agg(F.count("*").alias("records"), F.sum("times").alias("reads"))
            .where("reads > 1"))


# --- users ----------------------------------------------------------------------

def _quoted(value: str, quotes: Column) -> Column:
    """All that stands between two double quotes, with as many quotes inside as ``quotes`` lists."""
    parts = F.split(value, '"', -1)

    def between(inside: Column) -> Column:
        # a text needs a part before it and one after it
        starts = F.when(F.size(parts) >= inside + 3, F.sequence(F.lit(2), F.size(parts) - inside - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda at: F.array_join(F.slice(parts, at, inside + 1), '"'))

    return F.flatten(F.transform(quotes, between))


def _ends_at_colons(key: str) -> Column:
    """What stands before, and what stands after, each colon of a key."""
    parts = F.split(key, ":", -1)
    cuts = F.when(F.size(parts) > 1, F.sequence(F.lit(1), F.size(parts) - 1)).otherwise(F.array().cast("array<int>"))
    return F.concat(F.transform(cuts, lambda n: F.array_join(F.slice(parts, 1, n), ":")),
                    F.transform(cuts, lambda n: F.array_join(F.slice(parts, n + 1, F.size(parts) - n), ":")))


def erase_users(spark: SparkSession, tables_dir: str, users: DataFrame) -> DataFrame:
    """Write the chat, block and order logs anew without the records of ``users`` (column ``user``), and return the rest.

    A chat or order record is a user's if its key is the id, or its payload names the id as sender, recipient or user
    name.  A payload that can't be parsed counts if it holds the id in double quotes.  A block is a user's if its key
    starts or ends with the id.  Texts that mention a user stay.  The old logs are only read.
    """
    users = users.where(F.col("user").isNotNull()).select("user").distinct()
    quotes = users.agg(F.collect_set(F.length("user") - F.length(F.replace("user", F.lit('"'), F.lit(""))))).scalar()
    none = F.array().cast("array<string>")

    def kept(name: str) -> DataFrame:
        log = one_per(log_table(spark, tables_dir, name), ["partition", "seq"])
        if name == BLOCKS:
            named = log.withColumn("_users", _ends_at_colons("key"))
        else:
            fields = codecs.object_fields(F.col("value"), "senderId", "recipientId", "username")
            named = (log.withColumn("_quotes", quotes).withColumn("_f", fields)
                     .withColumn("_users", F.concat(F.array("key"), F.when(
                         F.col("_f").isNotNull(), F.array("_f.senderId", "_f.recipientId", "_f.username"))
                         .otherwise(F.coalesce(_quoted("value", F.col("_quotes")), none)))))
        theirs = (named.select("partition", "seq", F.explode("_users").alias("user")).join(users, "user", "left_semi")
                  .select("partition", "seq").distinct())
        return written(log.join(theirs, ["partition", "seq"], "left_anti").select(*log.columns), f"erase_users/{name}").select(F.lit(name).alias("log"), *log.columns)

    return reduce(DataFrame.unionByName, map(kept, (CHAT, BLOCKS, ORDERS)))
