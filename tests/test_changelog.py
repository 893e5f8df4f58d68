import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from conftest import as_utc, collect, data_dir
from hushflow.operators import changelog
from hushflow.plans import batch, snapshots
from logs import at, log_df, rule_log

UTC = dt.timezone.utc


def active(spark, changes):
    return {r["key"] for r in changelog.active_keys(rule_log(spark, changes)).collect()}


@pytest.mark.parametrize("changes,key,expected", [
    ([("a:b", "true")], "a:b", True),
    ([("a:b", "true"), ("a:b", "false")], "a:b", False),
    ([("a:b", "true"), ("a:b", None)], "a:b", False),
    ([("a:b", "true"), ("a:b", None), ("a:b", "true")], "a:b", True),
    ([("a:b", "true"), ("a:b", "TRUE")], "a:b", False),
    ([("a:b", "True")], "a:b", False), ([("a:b", " true")], "a:b", False),
    ([("a:b", '"true"')], "a:b", False), ([("a:b", "1")], "a:b", False),
    ([("a:null", "true")], "a:null", True),
    ([("Spam", "true"), ("spam", "true"), ("Spam", "false")], "spam", True),
    ([("", "true")], "", True),
])
def test_rule_activation(spark, changes, key, expected):
    assert (key in active(spark, changes)) == expected


def test_null_keys_skipped_and_partition_breaks_seq_ties(spark):
    log = log_df(spark, [(None, "true", 0, 1, at(9)), ("k", "false", 0, 5, at(9)), ("k", "true", 1, 5, at(9))])
    rows = changelog.latest_by_key(log).collect()
    assert [(r["key"], r["value"]) for r in rows] == [("k", "true")]


def test_latest_ignores_row_order_and_time(spark):
    log = log_df(spark, [("k", "true", 0, 2, at(8)), ("k", "false", 0, 1, at(11))])
    assert [r["value"] for r in changelog.latest_by_key(log.orderBy(F.rand(3))).collect()] == ["true"]


def test_intervals_and_states_match_bruteforce(spark):
    for name in ("block_changes", "word_changes"):
        rows = [{k: as_utc(v) for k, v in r.asDict().items()}
                for r in spark.read.parquet(f"{data_dir('odd')}/{name}.parquet").collect()]
        eff = bf.with_effective(rows)
        times = sorted({r["eff"] for r in eff})
        intervals = collect(changelog.active_intervals(
            spark.read.parquet(f"{data_dir('odd')}/{name}.parquet")))
        probes = times + [t + dt.timedelta(microseconds=1) for t in times] + [t - dt.timedelta(microseconds=1) for t in times]
        for t in probes[:: max(1, len(probes) // 150)]:
            expect = {k for k, r in bf.state_at(eff, t).items() if r["value"] == "true"}
            got = {i["key"] for i in intervals if i["valid_from"] <= t and (i["valid_to"] is None or t < i["valid_to"])}
            assert got == expect, t
        # Touching intervals are merged: no interval of a key starts where another ends.
        ends = {(i["key"], i["valid_to"]) for i in intervals}
        assert not any((i["key"], i["valid_from"]) in ends for i in intervals)


def test_states_at_later_than_all_equals_latest(spark):
    log = spark.read.parquet(data_dir("odd") + "/block_changes.parquet")
    later = changelog.states_at(log, dt.datetime(2100, 1, 1, tzinfo=UTC))
    assert later.exceptAll(changelog.latest_by_key(log)).count() == 0
    assert changelog.latest_by_key(log).exceptAll(later).count() == 0


def test_clock_skew_never_reorders(spark):
    log = log_df(spark, [("k", "true", 0, 0, at(10)), ("k", "false", 0, 1, at(9))])
    eff = {r["seq"]: as_utc(r["eff_ts"]) for r in changelog.with_effective_time(log).collect()}
    assert eff == {0: at(10), 1: at(10)}
    assert changelog.states_at(log, at(9, 30)).count() == 0


@pytest.mark.parametrize("fraction", [0.0, 0.3, 0.5, 0.8, 1.0])
def test_merge_at_any_split_equals_full_reduction(spark, scratch, fraction):
    log = spark.read.parquet(data_dir("odd") + "/block_changes.parquet")
    seqs = sorted({r["seq"] for r in log.select("seq").collect()})
    split = seqs[min(len(seqs) - 1, int(fraction * len(seqs)))]
    target = f"{scratch}/snapshot"
    snapshots.store_snapshot(spark, log.where(F.col("seq") < split), target)
    merged = snapshots.upsert_snapshot(spark, target, log.where(F.col("seq") >= split))
    full = changelog.latest_by_key(log)
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0
    stored = snapshots.rule_table(spark, target).read()
    assert stored.where(F.col("value").isNull()).count() == changelog.latest_records(log).where(
        F.col("value").isNull()).count()


def test_one_changed_key_leaves_the_table_as_it_is(spark, scratch):
    log = log_df(spark, [(f"k{i}", "true", 0, i, at(9)) for i in range(3000)])
    snapshots.store_snapshot(spark, log, scratch)
    table, sizes = snapshots.rule_table(spark, scratch), []
    for i in range(12):
        version = table.publish(changelog.latest_records(log_df(spark, [(f"k{i}", None, 0, 5000 + i, at(12))])))
        assert version == i + 1 and snapshots.current_values(table).count() == 2999 - i
        sizes.append([r.first for r in table.runs()])
    assert all(runs[0] == 0 for runs in sizes) and {r.path for r in table.runs(0)} <= {r.path for r in table.runs()}
    assert max(map(len, sizes)) <= 6  # small runs are merged among themselves
    assert [snapshots.current_values(table, v).count() for v in (0, 5, 12)] == [3000, 2995, 2988]


@pytest.mark.parametrize("as_folder", [True, False])
def test_a_table_reads_only_what_its_log_gained(spark, scratch, monkeypatch, as_folder):
    """Lifting a rule and deleting another reach the table; nothing that was read before is read again."""
    made_up = [log_df(spark, [("a", "true", 0, 0, at(9)), ("b", "true", 0, 1, at(9))]), log_df(spark, [("a", None, 0, 2, at(9)), (None, "x", 0, 3, at(9))]),
               log_df(spark, [("b", "false", 0, 4, at(9)), ("c", "true", 0, 5, at(9))])]
    table, log, counts = snapshots.rule_table(spark, f"{scratch}/table"), None, []
    kept = changelog.latest_records
    monkeypatch.setattr(changelog, "latest_records", lambda rows: counts.append(rows.where("seq >= 0").count()) or kept(rows))
    for part, expected in zip(made_up, [{"a": "true", "b": "true"}, {"b": "true"}, {"b": "false", "c": "true"}], strict=True):
        part.write.mode("append").parquet(f"{scratch}/log")
        log = part if log is None else log.unionByName(part)
        counts.clear()
        version = snapshots.follow_log(table, f"{scratch}/log" if as_folder else log)
        assert counts[0] in ((2,) if as_folder else (2, 3))  # a last record without a key leaves no trace in the table
        assert {r["key"]: r["value"] for r in snapshots.current_values(table, version).collect()} == expected
        counts.clear()
        assert snapshots.follow_log(table, f"{scratch}/log" if as_folder else log) == version
        assert sum(counts[:1]) <= 1


def test_anomalies(spark):
    log = log_df(spark, [(None, "true", 0, 0, at(9)), ("a", "TRUE", 0, 1, at(9)), ("a", "TRUE", 0, 1, at(9)),
                         ("b", None, 0, 2, at(9)), ("c", "false", 0, 3, at(9))])
    rows = sorted((r["seq"], r["problem"]) for r in changelog.rule_anomalies(log, "block_changes").collect())
    assert rows == [(0, "null_key"), (1, "lookalike_flag")]


def test_active_word_list_is_byte_ordered(spark):
    words = changelog.active_word_list(rule_log(spark, [("b", "true"), ("ä", "true"), ("B", "true"), ("a", "false")]))
    assert words.first()["words"] == ["B", "b", "ä"]
    empty = changelog.active_word_list(rule_log(spark, [("a", "false")]))
    assert empty.first()["words"] == []


SQL_CHECKS = [
    ("read_chat_log", batch.read_chat_log, batch.READ_CHAT_LOG_SQL),
    ("read_block_log", batch.read_block_log, batch.READ_BLOCK_LOG_SQL),
    ("read_word_log", batch.read_word_log, batch.READ_WORD_LOG_SQL),
    ("read_order_log", batch.read_order_log, batch.READ_ORDER_LOG_SQL),
    ("latest_block_values", batch.latest_block_values, batch.LATEST_BLOCK_VALUES_SQL),
    ("latest_word_values", batch.latest_word_values, batch.LATEST_WORD_VALUES_SQL),
    ("active_blocks", batch.active_blocks, batch.ACTIVE_BLOCKS_SQL),
    ("block_states_at", batch.block_states_at, batch.BLOCK_STATES_AT_SQL),
    ("word_states_at", batch.word_states_at, batch.WORD_STATES_AT_SQL),
    ("rule_log_anomalies", batch.rule_log_anomalies, batch.RULE_LOG_ANOMALIES_SQL),
    ("compact_order_log", batch.compact_order_log, batch.COMPACT_ORDER_LOG_SQL),
    ("duplicate_order_records", batch.duplicate_order_records, batch.DUPLICATE_ORDER_RECORDS_SQL),
    ("order_batch_sizes", batch.order_batch_sizes, batch.ORDER_BATCH_SIZES_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        return as_utc(v).astimezone(UTC)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", SQL_CHECKS, ids=[c[0] for c in SQL_CHECKS])
def test_jobs_match_reference_sql(spark, folder, name, job, sql):
    tables = data_dir(folder)
    con = duckdb.connect()
    for t in ("chat_log", "block_changes", "word_changes", "order_log"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    expect = sorted((tuple(_norm(v) for v in row) for row in cur.fetchall()), key=repr)
    got_df = job(spark, tables)
    assert got_df.columns == cols
    got = sorted((tuple(_norm(v) for v in r) for r in got_df.collect()), key=repr)
    assert got == expect


@pytest.mark.parametrize("step", [1, -1])
def test_neighbour_matches_a_plain_window(spark, step):
    """One hot key spread over many hour buckets, with null values and gaps."""
    from pyspark.sql import Window
    base = dt.datetime(2026, 3, 1, tzinfo=UTC)
    rows = [("hot", base + dt.timedelta(minutes=7 * i), None if i % 5 == 0 else f"v{i}") for i in range(400)]
    rows += [("cold", base + dt.timedelta(days=i), f"c{i}") for i in range(3)]
    df = spark.createDataFrame(rows, "key string, t timestamp, v string")
    got = changelog.neighbour(df, "key", "t", "v", "n", step)
    shift = F.lead if step > 0 else F.lag
    expect = df.withColumn("n", shift("v").over(Window.partitionBy("key").orderBy("t")))
    assert got.exceptAll(expect).count() == 0 and expect.exceptAll(got.select(*expect.columns)).count() == 0


def test_block_churn_laws(spark):
    churn = {r["key"]: r for r in batch.block_churn(spark, data_dir("odd")).collect()}
    active = {r["key"] for r in batch.active_blocks(spark, data_dir("odd")).collect()}
    assert {k for k, r in churn.items() if r["active_now"]} == active
    for r in churn.values():
        assert r["times_set"] - r["times_lifted"] in (0, 1)
        assert r["times_set"] + r["times_lifted"] <= r["records"]
