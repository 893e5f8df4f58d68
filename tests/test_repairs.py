import itertools
import json
import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

import bruteforce as bf
from conftest import data_dir
from hushflow.operators import changelog, moderation
from hushflow.plans import batch, repairs, upkeep
from hushflow.sources import codecs


def folded(text):
    return "".join(map(bf.fold, text))


def offsets(df):
    return {(r["partition"], r["seq"]) for r in df.select("partition", "seq").collect()}


def test_repaired_blocks_stop_exactly_the_counted_messages(spark):
    tables = data_dir("odd")
    log = batch.log_table(spark, tables, batch.BLOCKS)
    repaired = repairs.repair_failed_blocks(spark, tables).collect()
    latest = {}
    for r in log.where("key is not null").collect():
        loose = folded(r["key"].strip(" "))
        latest[loose] = max(latest.get(loose, (-1, -1, None, None)), (r["seq"], r["partition"], r["key"], r["value"]), key=lambda x: x[:2])
    passing = Counter(r["block_key"] for r in moderation.with_block_key(batch.drop_blocked(spark, tables)).collect())
    expected = {}
    for key, n in passing.items():
        seq, _, rule, value = latest.get(folded(key.strip(" ")), (0, 0, None, None))
        if value is not None and folded(value.strip('" ')) in ("true", "1", "yes"):
            expected[key] = (rule, value, seq, n)
    assert {r["key"]: (r["rule_key"], r["rule_value"], r["rule_seq"], r["messages"]) for r in repaired} == expected and expected
    end = log.agg(F.max("seq")).first()[0]
    mended = log.unionByName(spark.createDataFrame([(r["key"], r["value"], 0, end + 1 + i, None, None) for i, r in enumerate(repaired)], log.schema))
    before, after = (offsets(moderation.drop_blocked(batch.decode_messages(spark, tables), changelog.active_keys(x))) for x in (log, mended))
    assert after < before and len(before - after) == sum(r["messages"] for r in repaired)


def test_suggested_words_match_plain_counts(spark):
    tables = data_dir("odd")
    blocked = defaultdict(list)
    for r in batch.block_intervals(spark, tables).collect():
        blocked[r["key"]].append(r["valid_from"])
    banned = {folded(r["word"]) for r in batch.current_words(spark, tables).collect()}
    total, seen = Counter(), defaultdict(Counter)
    for r in moderation.with_block_key(batch.moderate_asof(spark, tables)).collect():
        side = any(t > r["ts"] for t in blocked[r["block_key"]])
        total[side] += 1
        for word in {"".join(run) for is_word, run in itertools.groupby(folded(r["text"] or ""), bf.is_word) if is_word}:
            seen[word][side] += 1
    expected, n = {}, sum(total.values())
    for word, c in seen.items():
        cells = [(c[s], (c[True] + c[False]) * total[s] / n) for s in (True, False)]
        cells += [(total[s] - c[s], (n - c[True] - c[False]) * total[s] / n) for s in (True, False)]
        score = 2 * sum(o * math.log(o / e) for o, e in cells if o)
        if c[True] * total[False] > c[False] * total[True] and score >= 3.84 and word not in banned:
            expected[word] = (c[True], c[False], round(score, 6))
    got = {r["word"]: (r["resented"], r["others"], round(r["score"], 6)) for r in repairs.suggest_banned_words(spark, tables).collect()}
    assert got == expected and got


def test_reconciling_finds_lost_repeated_and_altered_messages(spark, scratch):
    tables = data_dir("odd")
    due = [r for r in batch.moderate_asof(spark, tables).collect()]
    wanted = lambda r: (r["key"], r["id"], r["senderId"], r["recipientId"], r["text"], r["timestamp"])
    # made-up outage: every fifth message is lost, the next one comes twice, the one after with another text
    sent = [row for i, r in enumerate(due) for row in ([], [r, r], [{**r.asDict(), "text": "altered"}], [r], [r])[i % 5]]
    schema = batch.moderate_asof(spark, tables).schema
    log = codecs.encode_messages(spark.createDataFrame([tuple(r[c] for c in schema.names) for r in sent], schema), epoch=True)
    log.select("key", "value").write.parquet(f"{scratch}/delivered")
    expected, came = Counter(map(wanted, due)), Counter(map(wanted, sent))
    rows = repairs.reconcile_filtered_log(spark, tables, spark.read.parquet(f"{scratch}/delivered")).collect()
    assert Counter((wanted(r), r["expected"], r["delivered"]) for r in rows) == Counter(
        (m, expected[m], came[m]) for m in expected.keys() | came.keys() if expected[m] != came[m])


def test_repeated_reads_match_a_replay_of_the_commits(spark, monkeypatch):
    tables = data_dir("odd")
    orders = batch.decode_orders(spark, tables).collect()
    commits = {r["commit_id"]: r for r in spark.read.parquet(f"{tables}/{upkeep.COMMITS}.parquet").collect()}
    position, reads = {}, Counter()
    for _, c in sorted(commits.items()):
        last = position.get((c["group"], c["partition"]))
        position[c["group"], c["partition"]] = c["last_seq"]
        if c["last_seq"] is not None:
            reads.update((c["group"], o["id"], o["partition"], o["seq"]) for o in orders if o["partition"] == c["partition"]
                         and (last is None or o["seq"] > last) and o["seq"] <= c["last_seq"])
    expected = defaultdict(lambda: [0, 0])
    for (group, order, _, _), n in reads.items():
        expected[group, order][0] += 1
        expected[group, order][1] += n
    expected = {k: tuple(v) for k, v in expected.items() if v[1] > 1}
    for size in (repairs.RANGE, 7):
        monkeypatch.setattr(repairs, "RANGE", size)
        got = {(r["group"], r["order_id"]): (r["records"], r["reads"]) for r in repairs.repeated_order_reads(spark, tables).collect()}
        assert got == expected and any(v[0] > 1 for v in got.values())


def names_user(log, r, users):
    if log == batch.BLOCKS:
        return r["key"] is not None and any(r["key"].startswith(u + ":") or r["key"].endswith(":" + u) for u in users)
    if r["key"] in users:
        return True
    try:
        value = json.loads(r["value"] or "")
    except ValueError:
        value = None
    if isinstance(value, dict):
        return any(value.get(f) in users for f in ("senderId", "recipientId", "username"))
    return any(f'"{u}"' in (r["value"] or "") for u in users)


def test_erased_users_leave_no_record(spark):
    tables = data_dir("odd")
    senders = [r["senderId"] for r in batch.decode_messages(spark, tables).where("senderId is not null").select("senderId")
               .distinct().orderBy("senderId").limit(60).collect()]
    names = [r["username"] for r in batch.decode_orders(spark, tables).where("username is not null").select("username").distinct().limit(5).collect()]
    users = {*senders, *names, 'id", "senderId'}  # made up: an id with quotes stands in broken payloads only
    rest = repairs.erase_users(spark, tables, spark.createDataFrame([(u,) for u in users] + [(None,)], "user string")).collect()
    assert len(rest) == len({(r["log"], r["partition"], r["seq"]) for r in rest})
    for log in (batch.CHAT, batch.BLOCKS, batch.ORDERS):
        rows = {(r["partition"], r["seq"]): r for r in batch.log_table(spark, tables, log).collect()}
        expected = {at for at, r in rows.items() if not names_user(log, r, users)}
        assert {(r["partition"], r["seq"]) for r in rest if r["log"] == log} == expected
        assert len(expected) < len(rows)


def test_erasing_nobody_keeps_every_record(spark):
    rest = repairs.erase_users(spark, data_dir("odd"), spark.createDataFrame([], "user string"))
    logs = [batch.log_table(spark, data_dir("odd"), n).select("partition", "seq").distinct().count() for n in (batch.CHAT, batch.BLOCKS, batch.ORDERS)]
    assert rest.count() == sum(logs)
