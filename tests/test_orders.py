import datetime as dt
import hashlib
import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from conftest import collect, data_dir
from hushflow.operators import orders
from hushflow.plans import batch, streams, upkeep
from hushflow.schemas import ENVELOPE
from hushflow.sources import codecs
from hushflow.sources.logs import read_log
from hushflow.streaming import jobs, ledger
from logs import at, requests_df

UTC = dt.timezone.utc


def test_stamp_is_repeatable(spark):
    # Made-up requests, including an exact repeat and a missing user and time.
    reqs = requests_df(spark, [(1, "u1", at(10)), (1, "u1", at(10)), (2, None, at(11)), (3, "", None),
                               (4, " Anonymous ", at(12))])
    rows = {r["request_id"]: r for r in collect(orders.stamp_orders(reqs))}
    assert len(rows) == 4
    h = hashlib.md5(b"1").hexdigest()
    assert rows[1]["id"] == f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"
    assert rows[2]["username"] == "anonymous" and rows[3]["username"] == "" and rows[4]["username"] == " Anonymous "
    assert rows[3]["createdAt"] is not None and rows[1]["createdAt"] == at(10)


def test_fresh_stamps_are_random_v4(spark):
    reqs = batch.requests_table(spark, data_dir("sf0.001"))
    a = collect(orders.stamp_orders_fresh(reqs))
    b = collect(orders.stamp_orders_fresh(reqs))
    ids = [r["id"] for r in a + b]
    assert len(set(ids)) == len(ids)
    for i in ids:
        u = uuid.UUID(i)
        assert u.version == 4 and i == str(u) and i[19] in "89ab"
    assert len({r["createdAt"] for r in a}) == 1


def test_publish_is_idempotent_and_gapless(spark, scratch):
    tables = data_dir("odd")
    target = f"{scratch}/order_log"
    stamped = orders.stamp_orders(batch.requests_table(spark, tables)).checkpoint()
    jobs.publish_orders(spark, stamped, target)
    jobs.publish_orders(spark, stamped, target)
    log = read_log(spark, target)
    assert log.count() == stamped.count()
    per_part = log.groupBy("partition").agg(F.count("*").alias("n"), F.min("seq").alias("lo"),
                                            F.max("seq").alias("hi"), F.countDistinct("seq").alias("d"))
    for r in per_part.collect():
        assert r["lo"] == 0 and r["hi"] == r["n"] - 1 and r["d"] == r["n"] and 0 <= r["partition"] <= 2
    assert log.groupBy("key").agg(F.countDistinct("partition").alias("p")).where("p > 1").count() == 0
    headers = log.select(F.explode("headers").alias("h")).select("h.key", F.col("h.value").cast("string")).distinct()
    assert [tuple(r) for r in headers.collect()] == [("__TypeId__", "Order")]
    decoded = codecs.decode_orders(log).select("id", "username", "createdAt")
    expect = stamped.select("id", "username", "createdAt")
    assert decoded.exceptAll(expect).count() == 0 and expect.exceptAll(decoded).count() == 0
    # More requests later continue each partition's numbering.
    more = orders.stamp_orders(requests_df(spark, [(10**12 + i, None, at(12)) for i in range(30)]))
    jobs.publish_orders(spark, more, target)
    log = read_log(spark, target)
    for r in log.groupBy("partition").agg(F.count("*").alias("n"), F.max("seq").alias("hi")).collect():
        assert r["hi"] == r["n"] - 1


def test_publish_after_a_half_finished_one_leaves_no_gap(spark, scratch):
    """A crash while files move into place leaves some of them, without the mark of a finished write."""
    import os
    import shutil
    made_up = [(i, f"user{i}", at(9)) for i in range(60)]
    first, second = (orders.stamp_orders(requests_df(spark, rows)).checkpoint() for rows in (made_up[:30], made_up[30:]))
    jobs.publish_orders(spark, first, f"{scratch}/log")
    shutil.copytree(f"{scratch}/log", f"{scratch}/other")
    jobs.publish_orders(spark, second, f"{scratch}/other")
    os.mkdir(f"{scratch}/log/publish=1")
    left = sorted(f for f in os.listdir(f"{scratch}/other/publish=1") if f.endswith(".parquet"))[-1]
    shutil.copy(f"{scratch}/other/publish=1/{left}", f"{scratch}/log/publish=1/{left}")
    jobs.publish_orders(spark, second, f"{scratch}/log")
    rows = read_log(spark, f"{scratch}/log").collect()
    assert len(rows) == len({r["key"] for r in rows}) == 60
    for p in range(3):
        seqs = sorted(r["seq"] for r in rows if r["partition"] == p)
        assert seqs == list(range(len(seqs)))


def test_publish_stream_resumes_without_duplicates(spark, scratch):
    reqs = batch.requests_table(spark, data_dir("odd"))
    src = f"{scratch}/requests"
    reqs.where("request_id % 2 = 0").coalesce(1).write.parquet(src)
    drain = jobs.run_to_end
    drain(jobs.publish_orders_stream(spark, src, f"{scratch}/log", f"{scratch}/ck", trigger=jobs.DRAIN))
    reqs.where("request_id % 2 = 1").coalesce(1).write.mode("append").parquet(src)
    reqs.limit(20).coalesce(1).write.mode("append").parquet(src)  # requests seen twice
    drain(jobs.publish_orders_stream(spark, src, f"{scratch}/log", f"{scratch}/ck", trigger=jobs.DRAIN))
    log = read_log(spark, f"{scratch}/log")
    assert log.count() == reqs.select("request_id").distinct().count()
    for r in log.groupBy("partition").agg(F.count("*").alias("n"), F.max("seq").alias("hi")).collect():
        assert r["hi"] == r["n"] - 1


def test_roundtrip_sees_every_request_once(spark):
    out = streams.order_feed_roundtrip(spark, data_dir("odd"))
    n = batch.requests_table(spark, data_dir("odd")).select("request_id").distinct().count()
    assert out.count() == n and out.select("request_id").distinct().count() == n
    assert out.where(F.col("status") != "ok").count() == 0


def test_batch_sizes_law(spark):
    sizes = batch.order_batch_sizes(spark, data_dir("odd"))
    assert sizes.agg(F.min("size"), F.max("size")).first()[1] <= 10
    assert sizes.agg(F.sum("size")).first()[0] == read_log(spark, data_dir("odd") + "/order_log.parquet").count()


def test_compaction_and_duplicates_match_bruteforce(spark):
    rows = [r.asDict() for r in spark.read.parquet(data_dir("odd") + "/order_log.parquet").collect()]
    latest = {k: r for k, r in bf.latest(rows).items() if r["value"] is not None}
    got = {r["key"]: (r["value"], r["partition"], r["seq"]) for r in batch.compact_order_log(spark, data_dir("odd")).collect()}
    assert got == {k: (r["value"], r["partition"], r["seq"]) for k, r in latest.items()}
    groups = {}
    for r in rows:
        if r["key"] is not None and r["value"] is not None:
            groups.setdefault((r["key"], r["value"]), []).append(r["seq"])
    expect = {k: (len(v), min(v), max(v)) for k, v in groups.items() if len(v) > 1}
    got = {(r["key"], r["value"]): (r["copies"], r["first_seq"], r["last_seq"])
           for r in batch.duplicate_order_records(spark, data_dir("odd")).collect()}
    assert got == expect


def test_an_impossible_time_fails_its_own_order_alone(spark, scratch):
    """Times that are valid instants but that Python's datetime can't hold; the ids are made up."""
    made_up = '{"id":"00000000-0000-4000-8000-%012d","username":"a","createdAt":%s}'
    times = ['"9999-12-31T00:00:00Z"', "1772323257912", '"0000-01-01T00:00:00Z"', '"9999-12-31T23:59:59-05:00"', "null"]
    rows = [("k", made_up % (i, t), 0, i, at(9), None) for i, t in enumerate(times)]
    log = spark.createDataFrame(rows, ENVELOPE)
    assert codecs.decode_orders(log).count() == 5
    expected = ["ok", "failed", "failed", "failed", "ok"]
    assert [r.status for r in orders.consume_each(log).orderBy("seq").collect()] == expected
    ledger.hand_over(log.withColumn("group", F.lit("g")), f"{scratch}/ledger")
    assert [r.status for r in ledger.finished(spark, f"{scratch}/ledger").orderBy("seq").collect()] == expected


def outstanding_rows(spark, tables):
    lag = {(r["group"], r["partition"]): r for r in upkeep.consumer_lag(spark, tables).collect()}
    log = read_log(spark, f"{tables}/order_log.parquet").select("partition", "seq").collect()
    out = {}
    for (group, p), r in lag.items():
        mine = sorted(x["seq"] for x in log if x["partition"] == p and (r["last_seq"] is None or x["seq"] > r["last_seq"]))
        assert len(mine) == r["lag"]
        out |= {(group, p, seq): k // 10 + 1 for k, seq in enumerate(mine)}
    return out


def test_catching_up_hands_over_what_is_outstanding_once(spark, scratch):
    tables = data_dir("odd")
    first = upkeep.catch_up_consumers(spark, tables, folder=f"{scratch}/ledger")
    got = first.collect()
    assert {(r["group"], r["partition"], r["seq"]): r["batch"] for r in got} == outstanding_rows(spark, tables) and len(got) > 500
    each = {(r["partition"], r["seq"]): (r["order_id"], r["status"]) for r in streams.consume_orders_each(spark, tables).collect()}
    assert all(each[r["partition"], r["seq"]] == (r["order_id"], r["status"]) for r in got)
    assert upkeep.catch_up_consumers(spark, tables, folder=f"{scratch}/ledger").count() == 0


def test_a_crash_repeats_one_batch_of_a_partition_at_most(spark, scratch):
    """The handler notes what it gets, and once ends its worker in the middle of a batch."""
    tables, seen = data_dir("odd"), f"{scratch}/seen"
    os.mkdir(seen)

    def crash_once(batch):
        with open(f"{seen}/{uuid.uuid4().hex}", "w") as f:
            f.write(",".join(o["id"] for o in batch))
        if len(os.listdir(seen)) > 40 and not os.path.exists(f"{scratch}/crashed"):
            open(f"{scratch}/crashed", "w").close()
            os._exit(1)

    with pytest.raises(Exception):
        upkeep.catch_up_consumers(spark, tables, crash_once, f"{scratch}/ledger")
    before = ledger.finished(spark, f"{scratch}/ledger").count()
    assert before > 0
    upkeep.catch_up_consumers(spark, tables, crash_once, f"{scratch}/ledger")
    done = ledger.finished(spark, f"{scratch}/ledger").collect()
    assert {(r["group"], r["partition"], r["seq"]) for r in done} == outstanding_rows(spark, tables).keys()
    handed = Counter(i for name in os.listdir(seen) for i in open(f"{seen}/{name}").read().split(",") if i)
    wanted = Counter(r["order_id"] for r in done if r["status"] == "ok")
    assert not wanted - handed
    groups = len({(r["group"], r["partition"]) for r in done})
    assert sum((handed - wanted).values()) <= 10 * groups


def test_batched_stream_skips_finished_batches_of_a_broken_run(spark, scratch):
    src, seen = data_dir("odd") + "/order_log.parquet", f"{scratch}/seen"
    os.mkdir(seen)

    def crash_once(batch):
        open(f"{seen}/{uuid.uuid4().hex}", "w").close()
        if len(os.listdir(seen)) == 15:
            os._exit(1)

    run = lambda: jobs.run_to_end(jobs.consume_orders(spark, src, f"{scratch}/status", f"{scratch}/ck", "g", crash_once, True, trigger=jobs.DRAIN))
    with pytest.raises(Exception):
        run()
    run()
    status = spark.read.parquet(f"{scratch}/status/g")
    assert status.count() == read_log(spark, src).count()
    batches = status.where("status = 'ok'").select("partition", "batch").distinct().count()
    assert batches < len(os.listdir(seen)) + 1 <= batches + 1 + 3


def test_a_publish_looks_only_into_the_buckets_of_its_keys(spark, scratch):
    made_up = orders.stamp_orders(requests_df(spark, [(i, None, at(9)) for i in range(2000)])).checkpoint()
    jobs.publish_orders(spark, made_up, f"{scratch}/log")
    few = made_up.limit(2).select(F.col("id").alias("key")).checkpoint()
    known = jobs.published_keys(spark, f"{scratch}/log", few, 1)
    buckets = few.select(orders.key_bucket(F.col("key"))).distinct().count()
    assert len(known.inputFiles()) == len({f.rsplit("/", 1)[0] for f in known.inputFiles()}) > 200  # a file for each bucket
    read = {r.f.rsplit("/", 2)[-2] for r in known.select(F.input_file_name().alias("f")).distinct().collect()}
    assert len(read) == buckets and known.join(few, "key").count() == 2
    jobs.publish_orders(spark, made_up.limit(2), f"{scratch}/log")
    assert read_log(spark, f"{scratch}/log").count() == 2000
