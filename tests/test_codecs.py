import datetime as dt

import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from conftest import as_utc, collect, data_dir, ts
from hushflow.plans import batch
from hushflow.sources import codecs
from logs import at, log_df

UTC = dt.timezone.utc


def decode_one(spark, value):
    out = codecs.decode_messages(log_df(spark, [("k", value, 0, 0, at(10))])).collect()
    return out[0].asDict() if out else None


@pytest.mark.parametrize("stamp,expected", [
    ('"2026-05-24T10:00:00Z"', ts("2026-05-24T10:00:00Z")),
    ("1779616800", ts("2026-05-24T10:00:00Z")),
    ("1779616800.123456789", ts("2026-05-24T10:00:00.123456Z")),
    ('"2026-05-24T13:00:00.999999999+03:00"', ts("2026-05-24T10:00:00.999999Z")),
    ('"2026-05-24T10:00Z"', ts("2026-05-24T10:00:00Z")),
    ("null", None),
])
def test_timestamp_forms(spark, stamp, expected):
    row = decode_one(spark, '{"id": "m", "text": "t", "timestamp": %s}' % stamp)
    assert as_utc(row["timestamp"]) == expected


def test_missing_and_extra_fields(spark):
    row = decode_one(spark, '{"id": "m", "clientVersion": "1.2"}')
    assert row["id"] == "m" and row["senderId"] is None and row["timestamp"] is None


# Deliberately malformed payloads, made up for the test.
@pytest.mark.parametrize("value", [
    "{bad", "null", "[1, 2]", '[{"id": "x"}]', "", None, '{"id": "m", "timestamp": "nope"}',
    '{"id": "m", "timestamp": "2026-02-30T10:00:00Z"}', '{"id": "m", "timestamp": "1779616800"}',
    '{"id": "m", "timestamp": true}', '"text"', "42",
])
def test_malformed_messages_go_to_quarantine(spark, value):
    log = log_df(spark, [("k", value, 0, 0, at(10))])
    assert codecs.decode_messages(log).count() == 0
    assert codecs.message_quarantine(log).count() == 1


def test_text_kept_exactly(spark):
    text = "  Ｔａｂ\tnew\nline é ́ 😀 \\u00e9 "
    import json
    row = decode_one(spark, json.dumps({"id": "m", "text": text}))
    assert row["text"] == text


def test_strict_mode_fails(spark):
    log = log_df(spark, [("k", '{"id": "a"}', 0, 0, at(10)), ("k", "{bad", 0, 1, at(10))])
    with pytest.raises(Exception, match="malformed"):
        codecs.decode_messages(log, on_error="fail").collect()
    good = log_df(spark, [("k", '{"id": "a"}', 0, 0, at(10))])
    assert codecs.decode_messages(good, on_error="fail").count() == 1


@pytest.mark.parametrize("epoch", [False, True])
def test_encode_then_decode_gives_the_fields_back(spark, epoch):
    messages = batch.decode_messages(spark, data_dir("odd"))
    encoded = codecs.encode_messages(messages, epoch=epoch)
    back = codecs.decode_messages(encoded.withColumn("headers", F.lit(None)))
    cols = ["partition", "seq", "id", "senderId", "recipientId", "text", "timestamp"]
    assert back.select(*cols).exceptAll(messages.select(*cols)).count() == 0
    assert messages.select(*cols).exceptAll(back.select(*cols)).count() == 0


def test_encoded_values_have_all_fields(spark):
    messages = codecs.decode_messages(log_df(spark, [("k", '{"id": "m", "timestamp": 1779616800.5}', 0, 0, at(10))]))
    iso = codecs.encode_messages(messages).first()["value"]
    epoch = codecs.encode_messages(messages, epoch=True).first()["value"]
    assert '"senderId":null' in iso and '"timestamp":"2026-05-24T10:00:00.500000Z"' in iso
    assert '"timestamp":1779616800.500000000' in epoch


def test_decode_matches_bruteforce(spark):
    rows = [{k: as_utc(v) for k, v in r.asDict().items()}
            for r in spark.read.parquet(data_dir("odd") + "/chat_log.parquet").collect()]
    good, bad = bf.decode_all(rows)
    got = {(r["partition"], r["seq"]): r for r in collect(batch.decode_messages(spark, data_dir("odd")))}
    assert len(got) == len(good)
    for m in good:
        g = got[(m["partition"], m["seq"])]
        for c in ("id", "senderId", "recipientId", "text", "timestamp", "key", "ts"):
            assert g[c] == m[c], (c, m)
    q = {(r["partition"], r["seq"]) for r in batch.message_quarantine(spark, data_dir("odd")).collect()}
    assert q == {(r["partition"], r["seq"]) for r in bad}


def test_orders_decode_matches_bruteforce(spark):
    rows = [r.asDict() for r in spark.read.parquet(data_dir("odd") + "/order_log.parquet").collect()]
    expect = {}
    for r in rows:
        try:
            expect[(r["partition"], r["seq"])] = bf.decode_order(r["value"])
        except bf.Bad:
            pass
    got = {(r["partition"], r["seq"]): r for r in collect(batch.decode_orders(spark, data_dir("odd")))}
    assert set(got) == set(expect)
    for k, e in expect.items():
        assert (got[k]["id"], got[k]["username"], got[k]["createdAt"]) == (e["id"], e["username"], e["createdAt"])
    rejected = {(r["partition"], r["seq"]) for r in batch.rejected_orders(spark, data_dir("odd")).collect()}
    assert rejected.isdisjoint(got) and len(rejected) + len(got) == len({(r["partition"], r["seq"]) for r in rows})


def test_kafka_record_mapping(spark):
    """Rows shaped like the Kafka source: binary key and value, offset, timestamp, headers."""
    from hushflow.sources.logs import from_kafka_records, to_kafka_records
    kafka = spark.createDataFrame(
        [(b"u1", b'{"id": "m"}', "chat", 2, 41, at(10), 0, [("trace", b"x")])],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
        "timestampType int, headers array<struct<key:string,value:binary>>")
    log = from_kafka_records(kafka)
    assert log.columns == ["key", "value", "partition", "seq", "ts", "headers"]
    row = log.first()
    assert (row["key"], row["value"], row["partition"], row["seq"]) == ("u1", '{"id": "m"}', 2, 41)
    assert codecs.decode_messages(log).first()["id"] == "m"
    assert [tuple(r) for r in to_kafka_records(log, "out").collect()] == [
        ("out", b"u1", b'{"id": "m"}', [("trace", b"x")], 2, 41)]


def test_quarantine_summary_accounts_for_every_bad_record(spark):
    summary = {(r["log"], r["partition"], r["problem"]): r["records"]
               for r in batch.quarantine_summary(spark, data_dir("odd")).collect()}
    chat = sum(v for (log, _, _), v in summary.items() if log == "chat_log")
    orders = sum(v for (log, _, _), v in summary.items() if log == "order_log")
    assert chat == batch.message_quarantine(spark, data_dir("odd")).count()
    assert orders == batch.rejected_orders(spark, data_dir("odd")).count()
    assert all(problem is not None for *_, problem in summary)


# Deliberately malformed payloads, made up for the test, with the kind each should report.
@pytest.mark.parametrize("value,problem", [
    (None, "null_value"), ("", "empty"), ("null", "json_null"), ("[1]", "json_array"), ("{bad", "invalid_json"),
    ('"x"', "json_scalar"), ('{"id": "m", "timestamp": "nope"}', "bad_timestamp"),
])
def test_failure_kinds(spark, value, problem):
    rows = codecs.with_message_fields(log_df(spark, [("k", value, 0, 0, at(10))])).select("_ok", "_problem").first()
    assert not rows["_ok"] and rows["_problem"] == problem


# Payloads made up for the test: each is nearly right.
ALMOST_JSON = ['{"id":"a"} trailing', '{"id":"a"}{"id":"b"}', "{'id':'a'}", '{"id":NaN}', '{"id":"a"}}', '{"id":"a"},"end"',
               '{"id":"a","timestamp":"2026-03-01T00:00:00Z\\n"}']


def test_payloads_with_anything_more_are_malformed(spark):
    good = ['{"id":"a"}', ' {"id":"}"} \n', '{"id":"a","x":{"y":1}}', '{"id":"a","timestamp":1772323257.9127539999999}']
    log = spark.createDataFrame([(v, 0, k) for k, v in enumerate(ALMOST_JSON + good)], "value string, partition int, seq long")
    got = codecs.with_message_fields(log).orderBy("seq").select("_ok", F.unix_micros("timestamp").alias("us")).collect()
    assert [r._ok for r in got] == [False] * len(ALMOST_JSON) + [True] * len(good)
    assert got[-1].us == 1772323257912753


def test_order_ids_end_with_their_last_digit(spark):
    uuid = "00000000-0000-4000-8000-000000000000"
    log = spark.createDataFrame([('{"id":"%s%s"}' % (uuid, end),) for end in ("", "\\n", "0")], "value string")
    assert [r._ok for r in codecs.with_order_fields(log).collect()] == [True, False, False]


@pytest.mark.parametrize("decode", [codecs.with_message_fields, codecs.with_order_fields])
def test_each_payload_is_checked_once_for_what_follows_it(spark, decode):
    plan = decode(log_df(spark, [("k", '{"id": "m"}', 0, 0, at(10))]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(r"[^}]*\}") == 1
