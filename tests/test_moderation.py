import json

import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from conftest import as_utc, collect, data_dir, ts
from hushflow.operators import changelog, moderation
from hushflow.plans import batch
from hushflow.sources import codecs
from logs import at, log_df

# A small end-to-end scenario: three words and two blocks at 09:00, four
# messages from 10:00, then a fourth word at 10:04 and a fifth message.
WORDS = [("спам", "true", 0, 0, at(9)), ("реклама", "true", 0, 1, at(9)), ("плохое", "true", 0, 2, at(9)),
         ("привет", "true", 0, 3, at(10, 4))]
BLOCKS = [("alice:bob", "true", 0, 0, at(9)), ("charlie:dave", "true", 0, 1, at(9))]
MESSAGES = [
    ("msg-001", "charlie", "alice", "Привет, Alice! Как дела?", at(10, 0)),
    ("msg-002", "bob", "alice", "Это сообщение от bob", at(10, 1)),
    ("msg-003", "charlie", "alice", "Это не спам и не реклама!", at(10, 2)),
    ("msg-004", "dave", "charlie", "Привет от dave", at(10, 3)),
    ("msg-005", "charlie", "alice", "Привет снова!", at(10, 5)),
]


def chat(spark, messages=MESSAGES):
    records = []
    for i, (mid, sender, recipient, text, when) in enumerate(messages):
        value = json.dumps({"id": mid, "senderId": sender, "recipientId": recipient, "text": text,
                            "timestamp": when.isoformat().replace("+00:00", "Z")})
        records.append((sender, value, 0, i, when))
    return codecs.decode_messages(log_df(spark, records))


def texts(df):
    return {r["id"]: r["text"] for r in df.collect()}


def test_golden_replay(spark):
    out = batch_asof(spark)
    assert texts(out) == {"msg-001": "Привет, Alice! Как дела?", "msg-003": "Это не **** и не *******!",
                          "msg-005": "****** снова!"}


def batch_asof(spark):
    steps, messages = changelog.rule_steps(log_df(spark, WORDS)), chat(spark)
    matches = moderation.matching_rules(messages, steps.where("value = 'true'").select(F.col("key").alias("word")))
    matches = moderation.matches_asof(matches, steps).where("banned_then")
    kept = moderation.drop_blocked_asof(messages, log_df(spark, BLOCKS))
    return moderation.censor(moderation.with_rules(kept, matches))


def test_golden_current_rules(spark):
    blocks = changelog.active_keys(log_df(spark, BLOCKS))
    words = changelog.active_keys(log_df(spark, WORDS)).withColumnRenamed("key", "word")
    matches = moderation.matching_rules(chat(spark), words)
    out = moderation.moderate(moderation.with_rules(chat(spark), matches), blocks)
    assert texts(out) == {"msg-001": "******, Alice! Как дела?", "msg-003": "Это не **** и не *******!",
                          "msg-005": "****** снова!"}
    audit = {r["id"]: (r["original"], r["censored"]) for r in moderation.audit(out).collect()}
    assert set(audit) == {"msg-001", "msg-003", "msg-005"}


@pytest.mark.parametrize("block,sender,recipient,dropped", [
    ("a:b", "b", "a", True), ("a:b", "a", "b", False), ("a:b", "B", "a", False),
    ("a:null", None, "a", True), ("a:b:c", "c", "a:b", True), ("a:b:c", "b:c", "a", True),
])
def test_blocking_keys(spark, block, sender, recipient, dropped):
    messages = chat(spark, [("m", sender, recipient, "hi", at(10))])
    blocks = changelog.active_keys(log_df(spark, [(block, "true", 0, 0, at(9))]))
    assert (moderation.drop_blocked(messages, blocks).count() == 0) == dropped
    assert (moderation.blocked_messages(messages, blocks).count() == 1) == dropped


def test_rule_exactly_at_message_time_applies(spark):
    messages = chat(spark, [("m", "b", "a", "hi", at(10))])
    block_log = log_df(spark, [("a:b", "true", 0, 0, at(10))])
    assert moderation.drop_blocked_asof(messages, block_log).count() == 0


def rows_of(spark, name, folder):
    return [{k: as_utc(v) for k, v in r.asDict().items()}
            for r in spark.read.parquet(f"{data_dir(folder)}/{name}.parquet").collect()]


@pytest.fixture(scope="module")
def odd_expected(spark):
    chat_rows = rows_of(spark, "chat_log", "odd")
    blocks = rows_of(spark, "block_changes", "odd")
    words = rows_of(spark, "word_changes", "odd")
    good, bad = bf.decode_all(chat_rows)
    return {"good": good, "bad": bad, "now": bf.moderate(good, blocks, words),
            "then": bf.moderate_asof(good, blocks, words)}


def by_key(rows, cols):
    return {(r["partition"], r["seq"]): tuple(r[c] for c in cols) for r in rows}


MSG = ["key", "ts", "id", "senderId", "recipientId", "text", "timestamp"]


def test_moderate_messages_matches_bruteforce(spark, odd_expected, scratch):
    got = collect(batch.moderate_messages(spark, data_dir("odd"), out=scratch))
    assert by_key(got, MSG) == by_key(odd_expected["now"], MSG)
    audit = collect(spark.read.parquet(f"{scratch}/audit"))
    expect = [r for r in odd_expected["now"] if r["text"] != r["original"] and r["text"] is not None]
    assert by_key(audit, ["id", "original", "censored"]) == {
        (r["partition"], r["seq"]): (r["id"], r["original"], r["text"]) for r in expect}
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    assert quarantine.count() == len(odd_expected["bad"])


def test_moderate_asof_matches_bruteforce(spark, odd_expected):
    got = collect(batch.moderate_asof(spark, data_dir("odd")))
    assert by_key(got, MSG) == by_key(odd_expected["then"], MSG)


def test_outcomes_match_bruteforce(spark, odd_expected):
    now = {(r["partition"], r["seq"]): r for r in odd_expected["now"]}
    then = {(r["partition"], r["seq"]): r for r in odd_expected["then"]}

    def expected(delivered):
        out = {}
        for m in odd_expected["good"]:
            k = (m["partition"], m["seq"])
            d = delivered.get(k)
            out[k] = "dropped" if d is None else ("masked" if d["text"] != m["text"] else "unchanged")
        for r in odd_expected["bad"]:
            out[(r["partition"], r["seq"])] = "malformed"
        return out

    got_now = {(r["partition"], r["seq"]): r["outcome"] for r in batch.moderation_outcomes(spark, data_dir("odd")).collect()}
    got_then = {(r["partition"], r["seq"]): r["outcome"] for r in batch.asof_outcomes(spark, data_dir("odd")).collect()}
    assert got_now == expected(now)
    assert got_then == expected(then)
    drift = {(r["partition"], r["seq"]) for r in batch.outcome_drift(spark, data_dir("odd")).collect()}
    expect_drift = {k for k in got_now if got_now[k] != "malformed" and (
        (k in now) != (k in then) or (k in now and now[k]["text"] != then[k]["text"]))}
    assert drift == expect_drift


def test_drop_and_blocked_partition_the_messages(spark):
    tables = data_dir("sf0.01")
    decoded = batch.decode_messages(spark, tables).select("partition", "seq")
    kept = batch.drop_blocked(spark, tables).select("partition", "seq")
    blocked = batch.blocked_messages(spark, tables).select("partition", "seq")
    assert kept.intersect(blocked).count() == 0
    union = kept.unionByName(blocked)
    assert union.exceptAll(decoded).count() == 0 and decoded.exceptAll(union).count() == 0


def test_lookup_flags_have_one_row_per_message(spark):
    tables = data_dir("odd")
    n = batch.decode_messages(spark, tables).count()
    assert batch.lookup_block_flag(spark, tables).count() == n
    assert batch.lookup_block_flag_asof(spark, tables).count() == n


def test_preview_word_ban(spark):
    tables = data_dir("sf0.001")
    word = "zzz"
    assert batch.preview_word_ban(spark, tables, word).count() == 0
    delivered = batch.moderated_messages(spark, tables)
    some = delivered.where(F.col("text").rlike("^[A-Za-z]+ ")).select(F.regexp_extract("text", "^([A-Za-z]+) ", 1)).first()
    if some:
        assert batch.preview_word_ban(spark, tables, some[0]).count() >= 1


def test_mask_text_words_uses_the_given_list(spark):
    """The list counts, not the word log: masked texts equal the brute-force ones, in both directions."""
    tables = data_dir("sf0.001")
    words = [r["w"] for r in batch.decode_messages(spark, tables).where("text is not null").select(
        F.regexp_extract("text", r"(\w+)", 1).alias("w")).distinct().orderBy("w").limit(20).collect()]
    out = batch.mask_text_words(spark, tables, spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert len(out) == batch.decode_messages(spark, tables).count()
    assert any(r["masked"] != r["text"] for r in out)
    assert all(r["masked"] == bf.mask(r["text"], words) for r in out)


def test_backfill_replaces_only_the_window(spark, scratch):
    import datetime as dt
    tables = data_dir("sf0.001")
    out = f"{scratch}/asof"
    start, end = batch.DEFAULT_WINDOW
    everything = batch.moderate_asof(spark, tables)
    from hushflow.plans.outputs import replace_window
    replace_window(spark, everything.withColumn("text", F.lit("old")), out,
                   dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc))
    fresh = batch.moderate_backfill_window(spark, tables, start, end, out=out)
    written = spark.read.parquet(out)
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    inside = written.where((F.col("ts") >= lo) & (F.col("ts") < hi))
    assert inside.drop("day").exceptAll(fresh).count() == 0 and fresh.exceptAll(inside.drop("day")).count() == 0
    assert written.where((F.col("ts") < lo) | (F.col("ts") >= hi)).where(F.col("text") != "old").count() == 0
    assert written.count() == everything.count()


def test_daily_summary_adds_up(spark):
    tables = data_dir("odd")
    summary = batch.moderation_daily_summary(spark, tables)
    totals = summary.agg(*[F.sum(c).alias(c) for c in ("records", "malformed", "dropped", "masked", "unchanged")]).first()
    outcomes = {r["outcome"]: r["count"] for r in batch.moderation_outcomes(spark, tables).groupBy("outcome").count().collect()}
    assert totals["records"] == sum(outcomes.values())
    for o in ("malformed", "dropped", "masked", "unchanged"):
        assert totals[o] == outcomes.get(o, 0)


def test_block_flag_lookups_match_bruteforce(spark, odd_expected):
    blocks = rows_of(spark, "block_changes", "odd")
    now = {k: r["value"] for k, r in bf.latest(blocks).items()}
    eff = bf.with_effective(blocks)
    expect_now, expect_then = {}, {}
    for m in odd_expected["good"]:
        k = (m["partition"], m["seq"])
        expect_now[k] = (bf.block_key(m), now.get(bf.block_key(m)))
        then = bf.state_at(eff, m["ts"]).get(bf.block_key(m))
        expect_then[k] = (bf.block_key(m), then["value"] if then else None)
    got_now = {(r["partition"], r["seq"]): (r["block_key"], r["flag"])
               for r in batch.lookup_block_flag(spark, data_dir("odd")).collect()}
    got_then = {(r["partition"], r["seq"]): (r["block_key"], r["flag"])
                for r in batch.lookup_block_flag_asof(spark, data_dir("odd")).collect()}
    assert got_now == expect_now
    assert got_then == expect_then


def test_word_hit_counts_match_bruteforce(spark, odd_expected):
    words = rows_of(spark, "word_changes", "odd")
    active = bf.active(words)
    counts = {w: 0 for w in active}
    for m in odd_expected["now"]:
        hits = []
        bf.mask(m["original"], active, hits)
        for w in hits:
            counts[w] += 1
    got = {r["word"]: r["messages"] for r in batch.word_hit_counts(spark, data_dir("odd")).collect()}
    assert got == counts


def test_replacing_a_window_empties_its_days(spark, scratch):
    from hushflow.plans.outputs import replace_window
    rows = lambda *days: spark.createDataFrame([(f"m{d}", ts(f"2026-03-{d:02}T05:00:00Z")) for d in days], "id string, ts timestamp")
    out, window = f"{scratch}/out", (ts("2026-03-02T00:00:00Z"), ts("2026-03-04T00:00:00Z"))
    replace_window(spark, rows(1, 2, 3, 4), out, ts("2026-03-01T00:00:00Z"), ts("2026-03-05T00:00:00Z"))
    replace_window(spark, rows(3), out, *window)
    assert {r.id for r in spark.read.parquet(out).collect()} == {"m1", "m3", "m4"}
    replace_window(spark, rows(3).limit(0), out, *window)
    assert {r.id for r in spark.read.parquet(out).collect()} == {"m1", "m4"}
