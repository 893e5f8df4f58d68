"""Masking banned words in Unicode text.

Semantics (one rule at a time, applied in ascending UTF-8 byte order of the
words, each to the previous result):

* a word matches its literal text, compared per character with simple Unicode
  case mapping (``СПАМ`` matches ``спам``, ``ß`` never matches ``SS``);
* both ends of a match must be word boundaries: exactly one of the two
  neighbouring characters is a word character (letter, mark, decimal digit,
  connector punctuation such as ``_``, or a join control); text edges count as
  non-word, so ``-`` separates words and ``_`` does not;
* the mask is ``*`` repeated the word's length in UTF-16 code units;
* the empty word changes nothing and null text stays null.

Scaling.  Running one regex pass per banned word over every message costs
``words x characters`` per message.  Instead words and texts meet in an equi
join: each word has one key (:func:`masking_rules`), each text the set of keys
its words could have (:func:`text_keys`), and only the words whose key stands
in a text run their exact regex on it, in byte order.  The word list may be of
any size; Spark broadcasts it when it is small.

The shortcut is exact.  Matches end at word boundaries, so masking only ever
replaces whole runs of word characters, and what is left are runs that stood
in the original text.  A word that matches at its turn therefore has its first
run of word characters in the original text as a whole run.  A word without
word characters can only match all that stands between two runs.  Only words
of ``*`` and other non-word characters can match what masking wrote; their key
is one that every text has.

Keys are folded character by character, as the regex compares them, so runs
that it treats as equal share a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Word characters: letters, marks, decimal digits, connector punctuation, ZWNJ, ZWJ.
# Most are letters, and a nested class lets the regex engine ask for the others only where there is none.
_NO_LETTER = r"\p{M}\p{Nd}\p{Pc}\x{200C}\x{200D}"
WORD_CHAR = rf"[\p{{L}}[{_NO_LETTER}]]"
WORD_RUN = WORD_CHAR + "+"

# Runs of word characters and what stands between them.
ANY_RUN = rf"{WORD_RUN}|[^\p{{L}}{_NO_LETTER}]+"

# The key that every text has.
EVERY_TEXT = ""

# 128 KiB: with 100,000 words, one key in ten passes without a word.
BITMAP_LONGS = 1 << 14


def _folded(char: str) -> str:
    """The simple lower-case mapping of a character's simple upper-case mapping.

    Where Python's upper case has several characters, the simple mapping is the character itself or a title-case
    form with the same lower case.  Of İ in lower case, the first character is the simple mapping.
    """
    upper = char.upper()
    return (upper if len(upper) == 1 else char).lower()[0]


# Every character that folding changes, with its folded form.  Planes beyond the second have no letters with case.
_FOLDS = {c: _folded(c) for c in map(chr, range(0x20000)) if _folded(c) != c}


def fold(text: Column) -> Column:
    """``text`` with each character folded by simple case mapping, whatever stands around it."""
    return F.translate(text, "".join(_FOLDS), "".join(_FOLDS.values()))


def masking_rules(words: DataFrame) -> DataFrame:
    """``lookup, rule`` for each distinct word of column ``word``: its key, and how it matches and masks.

    ``rule`` is a struct ``word, pattern, mask, is_run``.  ``is_run`` tells that the word is a single run of word
    characters, each one UTF-16 code unit long.  The pattern is ``(?iu)`` +
    ``\\Q word \\E`` + start check + end check.  A boundary before a word that
    starts with a word character means "not preceded by a word character";
    before a word that starts with any other character it means "preceded by a
    word character".  The same holds at the end.  ``\\E`` inside the word is
    re-quoted so the word stays literal.  Empty and null words have no rule:
    they change nothing.
    """
    word = F.col("word")
    quoted = F.concat(F.lit("\\Q"), F.replace(word, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    first_is_word = F.substring(word, 1, 1).rlike("^" + WORD_CHAR + "$")
    last_is_word = F.substring(word, -1, 1).rlike("^" + WORD_CHAR + "$")
    # The literal comes first so the scan rejects most positions on one folded
    # character; the start boundary is then checked behind the match.
    before = F.concat(F.when(first_is_word, F.lit("(?<!")).otherwise(F.lit("(?<=")),
                      F.lit(WORD_CHAR), quoted, F.lit(")"))
    after = F.when(last_is_word, F.lit(f"(?!{WORD_CHAR})")).otherwise(F.lit(f"(?={WORD_CHAR})"))
    pattern = F.concat(F.lit("(?iu)"), quoted, before, after)
    utf16_units = (F.octet_length(F.encode(word, "UTF-16BE")) / 2).cast("int")
    is_run = word.rlike(f"^{WORD_RUN}\\z") & (utf16_units == F.length(word))
    first_run = F.regexp_extract(fold(word), WORD_RUN, 0)
    lookup = (F.when(first_run != "", first_run)
              .when(F.contains(word, F.lit("*")), F.lit(EVERY_TEXT)).otherwise(fold(word)))
    return (words.where(word != "").select("word").distinct()
            .select(lookup.alias("lookup"), F.struct(
                "word", pattern.alias("pattern"), F.repeat(F.lit("*"), utf16_units).alias("mask"),
                is_run.alias("is_run")).alias("rule")))


def key_runs(rules: DataFrame) -> DataFrame:
    """One row with ``runs``: the pattern of the runs that keys of ``rules`` can be.

    Words without word characters are rare, and what stands between words is only looked at where there are some.
    """
    between = F.bool_or((F.col("lookup") != EVERY_TEXT) & ~F.col("lookup").rlike(WORD_CHAR))
    return rules.agg(F.when(between, F.lit(ANY_RUN)).otherwise(F.lit(WORD_RUN)).alias("runs"))


def text_keys(text: Column, runs: Column) -> Column:
    """The keys of all words that could match in ``text``, of the runs that ``runs`` matches; null for null."""
    found = F.array_distinct(F.regexp_extract_all(fold(text), runs, 0))
    return F.array_append(found, F.lit(EVERY_TEXT))


def _slot(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(64 * BITMAP_LONGS))


def key_bitmap(rules: DataFrame) -> DataFrame:
    """One row with ``bits``: a bitmap, in longs, in which each ``lookup`` key of ``rules`` has set one bit.

    Its size is fixed.  Of a longer word list more bits are set, so more keys pass that no word has; none is missed.
    """
    spark = rules.sparkSession
    at = _slot("lookup")
    longs = (rules.select(F.floor(at / 64).alias("i"), F.lit(1).cast("long").alias("one"), (at % 64).cast("int").alias("bit"))
             .select("i", F.expr("shiftleft(one, bit)").alias("bits"))
             .unionByName(spark.range(BITMAP_LONGS).select(F.col("id").alias("i"), F.lit(0).cast("long").alias("bits")))
             .groupBy("i").agg(F.bit_or("bits").alias("bits")))
    return longs.agg(F.transform(F.array_sort(F.collect_list(F.struct("i", "bits"))), lambda x: x["bits"]).alias("bits"))


def may_have_word(key: str, bits: Column) -> Column:
    """Whether the bitmap ``bits`` has the bit of a text's key."""
    at = _slot(key)
    return F.getbit(F.get(bits, F.floor(at / 64).cast("int")), (at % 64).cast("int")) == 1


def _mask_runs(text: Column, words: Column) -> Column:
    """``text`` with the runs masked that equal one of ``words``, joined by ``|``, in one pass.

    A match is one character: the first of such a run, or the one behind the last match.
    """
    pattern = F.concat(F.lit(rf"(?iu)(?:\G(?!\A)|(?<!\p{{L}})(?<![{_NO_LETTER}])(?=(?:"), words, F.lit(rf")(?!{WORD_CHAR}))){WORD_CHAR}"))
    return F.when(words == "", text).otherwise(F.regexp_replace(text, pattern, F.lit("*")))


def mask_words(text: Column, rules: Column) -> Column:
    """``text`` with ``rules`` applied, an array of rule structs in byte order of their words (null: none).

    Rules of single runs mask different runs and none changes what another one sees.  So those that follow each other
    are applied in one pass: long texts have many rules, and a pass for each would take time by the square of the length.
    """
    start = F.struct(text.alias("text"), F.lit("").alias("runs"))

    def step(acc, r):
        runs = F.when(acc["runs"] == "", r["word"]).otherwise(F.concat(acc["runs"], F.lit("|"), r["word"]))
        masked = F.regexp_replace(_mask_runs(acc["text"], acc["runs"]), r["pattern"], r["mask"])
        return F.when(r["is_run"], F.struct(acc["text"].alias("text"), runs.alias("runs"))).otherwise(
            F.struct(masked.alias("text"), F.lit("").alias("runs")))

    masked = F.aggregate(rules, start, step, lambda acc: _mask_runs(acc["text"], acc["runs"]))
    return F.when(text.isNull() | rules.isNull(), text).otherwise(masked)


def mask_words_with_hits(text: Column, rules: Column) -> Column:
    """``struct(text, hits)``: the masked text and the words that changed it, in order.

    A word is a hit when applying it, at its turn, changed the text; this is
    exactly the set of rules that masked the row.
    """
    start = F.struct(text.alias("text"), F.array().cast("array<string>").alias("hits"))

    def step(acc, r):
        new = F.regexp_replace(acc["text"], r["pattern"], r["mask"])
        hits = F.when(new != acc["text"], F.array_append(acc["hits"], r["word"])).otherwise(acc["hits"])
        return F.struct(new.alias("text"), hits.alias("hits"))

    return F.when(text.isNull() | rules.isNull(), start).otherwise(F.aggregate(rules, start, step))
