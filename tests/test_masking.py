import random

import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from conftest import data_dir
from hushflow.functions import masking
from hushflow.functions.masking import mask_words, masking_rules
from hushflow.operators import moderation

# Text, active words, expected masked text.
CASES = [
    ("СПАМ Спам спам", ["спам"], "**** **** ****"),
    ("спамер антиспам", ["спам"], "спамер антиспам"),
    ("spam_x spam1 spam-x", ["spam"], "spam_x spam1 ****-x"),
    ("éle le", ["le"], "éle **"),
    ("ёж еж", ["ёж"], "** еж"),
    ("straße STRASSE", ["straße"], "****** STRASSE"),
    ("a.b axb", ["a.b"], "*** axb"),
    ("a\\Eb", ["a\\Eb"], "****"),
    ("c++ c++x", ["c++"], "c++ ***x"),
    ("x😀y", ["x😀y"], "****"),
    ("bad word", ["bad word", "bad"], "*** word"),
    ("a b c", ["b c", "a b"], "*** c"),
    ("x-a-y", ["a", "x-*-y"], "*****"),
    ("spam", ["SPAM"], "****"),
    ("hi", [], "hi"),
    ("hi", [""], "hi"),
    (None, ["x"], None),
    ("ΡΟΣ ρος", ["ροσ"], "*** ***"),
    ("Spam and spam", ["Spam", "spam"], "**** and ****"),
    ("café cafe", ["cafe"], "café ****"),
    ("tab\tspam\nspam", ["spam"], "tab\t****\n****"),
    ("спам, спам! (спам)", ["спам"], "****, ****! (****)"),
    ("trailing ", ["trailing "], "trailing "),
    ("x trailing y", ["trailing "], "x *********y"),
    ("İstanbul istanbul", ["istanbul"], "******** ********"),
    ("a - b a-b", [" - "], "a***b a-b"),
    ("xⒶy xⓐⓐy", ["ⓐ"], "x*y xⓐⓐy"),
    ("a-b-c", ["-b-", "***"], "a***c"),
    ("a-b-c", ["***", "-b-", "a***c"], "*****"),
]


def words_df(spark, words):
    return spark.createDataFrame([(w,) for w in words], "word string")


def mask_all(spark, texts, words):
    """The masked forms of ``texts``, in their order."""
    df = spark.createDataFrame([(0, i, None, t) for i, t in enumerate(texts)],
                               "partition int, seq bigint, ts timestamp, text string")
    ruled = moderation.with_rules(df, moderation.matching_rules(df, words_df(spark, words)))
    got = {r["seq"]: r["m"] for r in ruled.select("seq", mask_words(F.col("text"), F.col("rules")).alias("m")).collect()}
    return [got[i] for i in range(len(texts))]


def masked(spark, text, words):
    return mask_all(spark, [text], words)[0]


@pytest.mark.parametrize("text,words,expected", CASES)
def test_mask_cases(spark, text, words, expected):
    assert masked(spark, text, words) == expected


@pytest.mark.parametrize("text,words,expected", CASES)
def test_bruteforce_agrees_on_cases(text, words, expected):
    if "İ" in (text or ""):
        pytest.skip("the brute-force fold does not model dotted capital I")
    assert bf.mask(text, words) == expected


def test_order_of_given_words_does_not_matter(spark):
    assert masked(spark, "a b c", ["a b", "b c"]) == masked(spark, "a b c", ["b c", "a b"])


def test_lookup_pruning_equals_trying_every_word(spark):
    """The run-lookup shortcut gives the same text as applying every word's regex."""
    words = [r["key"] for r in spark.read.parquet(data_dir("odd") + "/word_changes.parquet")
             .where("key is not null").select("key").distinct().collect()]
    rules = sorted((r["rule"] for r in masking_rules(words_df(spark, words)).collect()),
                   key=lambda r: r["word"].encode("utf-8"))
    texts = [r["t"] for r in spark.read.parquet(data_dir("sf0.001") + "/chat_log.parquet").select(
        F.get_json_object("value", "$.text").alias("t")).distinct().collect()]
    plain = F.col("t")
    for r in rules:
        plain = F.regexp_replace(plain, F.lit(r["pattern"]), F.lit(r["mask"]))
    expected = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", plain.alias("m"))
    assert mask_all(spark, texts, words) == [r["m"] for r in expected.orderBy("i").collect()]


def test_word_list_may_be_long(spark):
    """50,000 made-up words mask like one."""
    words = [f"word{i}" for i in range(50_000)]
    assert mask_all(spark, ["word49999 and word50000", "no"], words) == ["********* and word50000", "no"]


def test_random_texts_match_bruteforce(spark):
    """Made-up texts built from the banned words, their case variants and separators."""
    rng = random.Random(7)
    words = ["spam", "Spam", "bad", "bad word", "c++", "a.b", "ёж", "straße", "x-y", "ροσ", "end_"]
    pieces = words + ["SPAM", "Bad", "BAD WORD", "C++", "ЁЖ", "STRASSE", "ΡΟΣ", "x", "y", "_", "-", " ", ".",
                      "\t", "é", "́", "1", "+", "*", "😀"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 12))) for _ in range(300)]
    assert mask_all(spark, texts, words) == [bf.mask(t, words) for t in texts]


def test_key_bitmap_misses_no_word_and_stops_most_others(spark):
    words = spark.range(5000).select(F.concat(F.lit("word"), "id").alias("word"))
    extra = spark.createDataFrame([("**",), ("-",), ("ÄÖ x",), ("",), (None,)], "word string")
    rules = masking.masking_rules(words.unionByName(extra))
    bits = masking.key_bitmap(rules).scalar()
    assert rules.where(~masking.may_have_word("lookup", bits)).isEmpty() and rules.count() == 5003
    others = spark.range(5000).select(F.concat(F.lit("other"), "id").alias("lookup"))
    assert others.where(masking.may_have_word("lookup", bits)).count() < 100
    none = masking.key_bitmap(masking.masking_rules(extra.where("word = ''"))).scalar()
    assert others.where(masking.may_have_word("lookup", none)).isEmpty()

def test_single_words_of_a_long_text_are_masked_in_one_pass(spark):
    """Made-up words of one run each, between two that are not."""
    words = [f"w{i}é" for i in range(1000)]
    rules = {r["rule"]["word"]: r["rule"] for r in masking_rules(words_df(spark, [*words, "a b", "w5é-x", "x😀", "𐐀"])).collect()}
    assert sorted(w for w, r in rules.items() if r["is_run"]) == sorted(words)
    text = "_".join(words[:2]) + " " + "-".join(w.upper() for w in words) + "-x a b 𐐀 w1é w1é𐐀 w2é\nw1é"
    assert mask_all(spark, [text], [*words, "a b", "w5é-x", "𐐀"]) == [bf.mask(text, [*words, "a b", "w5é-x", "𐐀"])]
