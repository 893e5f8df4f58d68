"""What jobs store and move, on small logs with long texts."""

import json
import random

from hushflow.functions.masking import fold
from hushflow.plans import batch, outputs, upkeep
from hushflow.session import shared_root
from logs import at, log_df, write_log
from pyspark.sql import functions as F


def write_tables(spark, folder, texts, words):
    """Made-up messages, one a second, under ``words``; nobody is blocked."""
    chat = [("ann", json.dumps({"id": f"m{i}", "senderId": "ann", "recipientId": "bob", "text": t}), 0, i, at(10, i // 60, i % 60))
            for i, t in enumerate(texts)]
    write_log(log_df(spark, chat), f"{folder}/chat_log.parquet")
    write_log(log_df(spark, [(w, "true", 0, i, at(9, i)) for i, w in enumerate(words)]), f"{folder}/word_changes.parquet")
    write_log(log_df(spark, [("ann:bob", "true", 0, 0, at(9))]), f"{folder}/block_changes.parquet")


def test_replay_stores_no_copy_of_the_texts(spark, scratch):
    made_up = random.Random(7)
    texts = ["spam " + "".join(made_up.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=50_000)) for _ in range(20)]
    write_tables(spark, scratch, texts, ["spam"])
    before = outputs.size(spark, shared_root(spark))
    rows = batch.moderate_asof(spark, scratch).collect()
    assert sorted(r["text"] for r in rows) == sorted("****" + t[4:] for t in texts)
    assert outputs.size(spark, shared_root(spark)) - before < 200_000


def test_long_forms_give_few_parts(spark, scratch):
    """Banned words of every length, in and at the ends of long forms, shorter than the part by which they are found too."""
    words = ["x", "ab", "spa", "spam", "spammy", "SPAMMYLAND", "😀"]
    write_tables(spark, scratch, ["Spammyland9 spamspam xab spam cab", "aspammylandx SPA", None, "𝒳spam"], words)
    texts = [fold(F.col("text")).alias("text")]
    forms = {w for r in batch.moderate_messages(spark, scratch).select(*texts).where("text is not null").collect() for w in r["text"].split()}
    expected = {(w.lower(), f) for w in words[:-1] for f in forms if w.lower() in f and w.lower() != f}
    assert {(r["word"], r["form"]) for r in upkeep.unmasked_word_forms(spark, scratch).collect()} == expected and len(expected) > 9
