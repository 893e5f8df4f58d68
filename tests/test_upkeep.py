import datetime as dt
import itertools
import json
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from conftest import data_dir
from hushflow.operators import changelog
from hushflow.plans import batch, outputs, upkeep

LOGS = [batch.BLOCKS, batch.WORDS]


def table(df):
    return {(r["key"], r["value"]) for r in df.collect()}


def appended(spark, log, records, name):
    """``log`` with the records written behind its existing ones."""
    end = log.agg(F.max("seq")).first()[0]
    mine = records.where(F.col("log") == name).select("key", "value")
    rows = [(r["key"], r["value"], 0, end + 1 + i, None, None) for i, r in enumerate(mine.collect())]
    return log.unionByName(spark.createDataFrame(rows, log.schema))


@pytest.mark.parametrize("name", LOGS)
def test_rollback_restores_the_earlier_table(spark, name):
    log = batch.log_table(spark, data_dir("odd"), name)
    records = upkeep.rollback_rules(spark, data_dir("odd"))
    then = table(changelog.states_at(log, batch.DEFAULT_AT))
    assert table(changelog.latest_by_key(log)) != then
    assert table(changelog.latest_by_key(appended(spark, log, records, name))) == then


def test_renewal_covers_expiring_rules_and_changes_none(spark):
    records = upkeep.renew_expiring_rules(spark, data_dir("odd"))
    for name in LOGS:
        log = batch.log_table(spark, data_dir("odd"), name)
        active = changelog.latest_by_key(log).where("value = 'true'").collect()
        early = {r["key"] for r in active if r["ts"] + upkeep.RETENTION < dt.datetime(2026, 4, 1)}
        mine = records.where(F.col("log") == name)
        assert {r["key"] for r in mine.collect()} == early and early
        assert table(changelog.active_keys(log).withColumn("value", F.lit(1))) == table(
            changelog.active_keys(appended(spark, log, records, name)).withColumn("value", F.lit(1)))


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_consumer_lag_matches_sql(spark, tables):
    con = duckdb.connect()
    for name in (upkeep.COMMITS, batch.ORDERS):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir(tables)}/{name}.parquet'")
    expected = sorted(con.execute(upkeep.CONSUMER_LAG_SQL).fetchall())
    got = sorted(tuple(r) for r in upkeep.consumer_lag(spark, data_dir(tables)).collect())
    assert str(got) == str(expected) and got


def test_conversations_hold_each_message_once_in_order(spark):
    tables = data_dir("odd")
    raw = {(r["partition"], r["seq"]): (r["key"], r["value"]) for r in batch.chat_records(spark, tables).collect()}
    first = {}
    for r in sorted(batch.moderated_messages(spark, tables).collect(), key=lambda r: (r["partition"], r["seq"])):
        if r["senderId"] is not None and r["recipientId"] is not None:
            first.setdefault(raw[r["partition"], r["seq"]], r)
    talks = {}
    for r in first.values():
        pair = tuple(sorted([r["senderId"], r["recipientId"]], key=str.encode))
        talks.setdefault(pair, []).append((r["timestamp"] or r["ts"], r["partition"], r["seq"], r["text"]))
    expected = {(p, s): (*pair, i, text) for pair, rows in talks.items()
                for i, (_, p, s, text) in enumerate(sorted(rows, key=lambda r: r[:3]), start=1)}
    got = {(r["partition"], r["seq"]): (r["user_a"], r["user_b"], r["position"], r["text"])
           for r in upkeep.conversation_histories(spark, tables).collect()}
    assert got == expected and any(v[2] > 1 for v in got.values())


def test_word_forms_match_a_plain_search(spark):
    tables = data_dir("odd")
    words = {"".join(map(bf.fold, r["word"])) for r in batch.current_words(spark, tables).collect()} - {""}
    expected = Counter()
    for r in batch.moderated_messages(spark, tables).where("text is not null").collect():
        folded = "".join(map(bf.fold, r["text"]))
        forms = {"".join(run) for is_word, run in itertools.groupby(folded, bf.is_word) if is_word}
        expected.update((w, f) for f in forms for w in words if w in f and w != f)
    got = {(r["word"], r["form"]): r["messages"] for r in upkeep.unmasked_word_forms(spark, tables).collect()}
    assert got == dict(expected) and got


def test_corrected_messages_are_delivered_once(spark, scratch):
    tables = data_dir("odd")
    delivered = {(r["partition"], r["seq"]) for r in batch.moderate_messages(spark, tables, scratch).collect()}
    audited = spark.read.parquet(f"{scratch}/audit").count()
    bad = spark.read.parquet(f"{scratch}/quarantine").orderBy("partition", "seq").collect()
    word = batch.current_words(spark, tables).where("word rlike '^[a-z]+$'").first()["word"]
    # made-up corrections: a masked message, one that is still malformed, one of a record that was never quarantined
    value = json.dumps({"id": "late", "senderId": "a", "recipientId": "b", "text": f"so {word}!", "timestamp": None})
    other = next(iter(delivered))
    rows = [(bad[0]["partition"], bad[0]["seq"], value), (bad[1]["partition"], bad[1]["seq"], "{"), (*other, value)]
    corrections = spark.createDataFrame(rows, "partition int, seq long, value string")
    late = upkeep.replay_quarantine(spark, tables, scratch, corrections).collect()
    assert [(r["partition"], r["seq"], r["text"]) for r in late] == [(*rows[0][:2], f"so {'*' * len(word)}!")]
    assert late[0]["ts"] == bad[0]["ts"] and late[0]["key"] == bad[0]["key"]
    left = spark.read.parquet(outputs.latest_version(spark, f"{scratch}/quarantine_left"))
    assert left.count() == len(bad) - 1
    assert upkeep.replay_quarantine(spark, tables, scratch, corrections).count() == 0
    log = spark.read.parquet(f"{scratch}/filtered_log")
    assert log.count() == log.select("partition", "seq").distinct().count() == len(delivered) + 1
    audit = spark.read.parquet(f"{scratch}/audit")
    assert audit.count() == audited + 1
    assert [r["censored"] for r in audit.where("id = 'late'").collect()] == [late[0]["text"]]
