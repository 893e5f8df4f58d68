import os

from pyspark.sql import functions as F

from conftest import data_dir
from hushflow.plans import batch, increments


def rows(df):
    return sorted(map(str, df.collect()))


def test_runs_over_a_growing_log_equal_one_full_run(spark, scratch):
    tables, chat, out = data_dir("odd"), f"{scratch}/chat log", f"{scratch}/out"
    log = batch.log_table(spark, tables, batch.CHAT)
    middle = log.agg(F.percentile_approx("seq", 0.5)).first()[0]
    log.where(F.col("seq") <= middle).coalesce(2).write.parquet(chat)
    first = increments.decode_new_messages(spark, chat, out)
    assert first.agg(F.max("seq")).first()[0] <= middle
    old = set(os.listdir(chat))
    log.where(F.col("seq") > middle - 5).coalesce(1).write.mode("append").parquet(chat)
    reached = spark.read.parquet(f"{out}/run=00000000/positions")
    read = increments.read_after(spark, chat, f"{out}/offsets", reached)
    assert not {f.rsplit("/", 1)[1] for f in read.inputFiles()} & old
    second = increments.decode_new_messages(spark, chat, out)
    assert second.agg(F.min("seq")).first()[0] > middle
    assert increments.decode_new_messages(spark, chat, out).count() == 0
    assert rows(increments.all_messages(spark, out)) == rows(batch.decode_messages(spark, tables))
    assert rows(increments.all_quarantined(spark, out)) == rows(batch.message_quarantine(spark, tables))


def test_a_run_without_positions_is_repeated(spark, scratch):
    chat, out = f"{data_dir('sf0.001')}/{batch.CHAT}.parquet", f"{scratch}/out"
    # made up: a run that stopped after it wrote its messages
    batch.decode_messages(spark, data_dir("sf0.001")).limit(3).write.parquet(f"{out}/run=00000000/messages")
    increments.decode_new_messages(spark, chat, out)
    assert rows(increments.all_messages(spark, out)) == rows(batch.decode_messages(spark, data_dir("sf0.001")))
