"""Rules that drop broken and untypical texts, in DataFrame functions alone.

Two rules look at the text's form.  The last asks whether its words and word pairs
are those of trusted documents or of the corpus at large: each distinct one is counted
in both, and gets the logarithm of how much more often trusted documents hold it than
their size lets expect.  A text's mean over its words and pairs must reach a threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hushflow.llm.texts import NO_ID, given_id, keyed, stored

SPACES = " \t\n\x0b\f\r"
SIGNS = "#*$%&|<>"


def _hashed(docs: DataFrame, *kept: str) -> DataFrame:
    """For each text a hash of every word, and the words' number and characters.  The words themselves go no further:
    rows stay small from here on."""
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    return docs.select(*kept, words.alias("words")).select(
        *kept, F.size("words").cast("long").alias("n_words"), F.transform("words", lambda w: F.xxhash64(w)).alias("ones"),
        F.aggregate("words", F.lit(0), lambda a, w: a + F.length(w)).cast("long").alias("word_chars"))


def _pairs(left: str, right: str, apart: int) -> Column:
    """A hash of each element of ``left`` with the one of ``right`` that stands ``apart`` places later."""
    n = F.greatest(F.size(right) - apart, F.lit(0))
    return F.zip_with(F.slice(left, 1, n), F.slice(right, apart + 1, n), lambda a, b: F.xxhash64(a, b))


def _with_grams(rows: DataFrame, *kept: str) -> DataFrame:
    """A row with its ``hash`` for every word and word pair of every text."""
    return _hashed(rows, *kept).select(*kept, F.explode(F.concat("ones", _pairs("ones", "ones", 1))).alias("hash"))


def mean_ratios(docs: DataFrame, trusted: DataFrame, prior: float) -> DataFrame:
    """``row``, which names an id with its text, and ``ratio``, the mean log-likelihood ratio of trusted texts to the corpus.

    All documents count for the corpus, and all whose ids are ``trusted`` for trusted texts.
    ``prior`` occurrences are added to what trusted texts hold of a word or pair and to what is expected there, so that rare
    ones say little.  Ratios are summed in thousandths: whole numbers give the same sum in any order.
    """
    chosen = trusted.select("doc").distinct().withColumn("trusted", F.lit(1))
    counts = (_with_grams(docs.join(chosen, "doc", "left"), "trusted")
              .groupBy("hash").agg(F.count("*").alias("raw"), F.count("trusted").alias("good")))
    counts = stored(counts, "gram_counts")
    raw, good = counts.agg(F.coalesce(F.sum("raw"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0))).first()
    expected = F.col("raw") * F.lit(good / max(raw, 1))
    ratios = counts.select("hash", F.round(1000 * F.log((F.col("good") + prior) / (expected + prior))).cast("long").alias("ratio"))
    # rows that share id and text share their mean, too
    return (_with_grams(docs.withColumn("row", _row()), "row").join(ratios, "hash")
            .groupBy("row").agg((F.sum("ratio") / F.count("*") / 1000).alias("ratio")))


def _row() -> Column:
    return F.xxhash64("doc", "text")


def _with_repeats(rows: DataFrame) -> DataFrame:
    """Adds the number of words inside windows of five that occur more than once in the text."""
    rows = rows.withColumn("fives", _pairs("fours", "ones", 4)).drop("fours", "ones")
    several = F.size("fives") > F.size(F.array_distinct("fives"))
    rows = rows.withColumn("sorted", F.when(several, F.sort_array(F.transform("fives", lambda g, i: F.struct(g.alias("g"), i.alias("i"))))))
    same = lambda x, k: F.coalesce(F.get("sorted", k)["g"] == x["g"], F.lit(False))
    found = F.filter("sorted", lambda x, k: F.when(k > 0, same(x, k - 1)).otherwise(False) | same(x, k + 1))
    rows = rows.withColumn("places", F.sort_array(F.transform(found, lambda x: x["i"])))
    # the last window covers five words, any other those up to the next window
    covered = F.aggregate(F.zip_with("places", F.slice("places", 2, F.greatest(F.size("places"), F.lit(0))),
                                     lambda p, q: F.least(F.lit(5), F.coalesce(q - p, F.lit(5)))), F.lit(0), lambda a, b: a + b)
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))


def judge_quality(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = -0.12,
                  prior: float = 1.5) -> DataFrame:
    """For every document, its measures and whether it is kept.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines``
    (lines with a word that equal an earlier one), ``n_repeat_words`` (words in windows of five that occur again),
    ``base_failed`` (under ten words, or over a fifth of them repeated), ``ratio`` and ``kept``.

    ``trusted`` names typical documents by ``id_col``.  ``ratio`` is the text's mean log-likelihood ratio; a text is kept if
    no rule failed and the ratio reaches ``threshold``.  Without any trusted document no ratio speaks against a text.
    A null text has no words and fails.
    """
    docs = keyed(docs, id_col, text_col)
    trusted = trusted.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"))
    docs = docs.withColumn("text", F.coalesce("text", F.lit("")))
    ratios = mean_ratios(docs, trusted, prior)
    lines = F.filter(F.split("text", "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACES))) > 0)
    signs = sum((F.octet_length("text") - F.octet_length(F.replace("text", F.lit(s), F.lit(""))) for s in SIGNS), F.lit(0))
    signs = F.when(F.col("text").rlike(f"[{SIGNS}]"), signs).otherwise(0)
    rows = _hashed(docs.withColumn("row", _row()).withColumn("n_symbols", signs.cast("long")).withColumn("lines", lines)
                   .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")), "row", "doc", "n_symbols", "n_dup_lines")
    rows = rows.withColumn("twos", _pairs("ones", "ones", 1)).withColumn("fours", _pairs("twos", "twos", 2)).drop("twos")
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored = _with_repeats(rows).select("row", "doc", *measures).join(ratios, "row", "left").withColumn("ratio", F.coalesce("ratio", F.lit(0.0)))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return scored.select(given_id().alias("doc_id"), *measures, failed.alias("base_failed"), "ratio",
                         (~failed & (F.col("ratio") >= threshold)).alias("kept"))
