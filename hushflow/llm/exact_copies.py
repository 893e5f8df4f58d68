"""Groups of documents with equal texts, by distributed radix partitioning on the texts' leading bytes.

All texts start in one group.  Each pass takes the next bytes of every text, its next digit, and splits each group
by them.  A text alone in its group leaves.  A text that ends inside a digit equals all that are still with it.
Digits grow from pass to pass, so that long texts need few passes, and every byte belongs to exactly one digit.
Texts are compared byte by byte: no digest decides anything.

Copies that stand in one batch of rows are joined by the same splitting first, and only one of them goes on.  So a
text that fills a third of the corpus is a few rows for each task when groups are formed.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hushflow.llm.texts import given_id, keyed, stored, text_bytes

FIRST_DIGIT, GROWTH = 64, 4


def digits(most: int = 2**31) -> Iterator[tuple[int, int]]:
    """Where each digit starts and how many bytes it has, for texts of up to ``most`` bytes."""
    start, width = 0, FIRST_DIGIT
    while start <= most:
        yield start, width
        start, width = start + width, width * GROWTH


def equal_texts(texts: list[bytes]) -> Iterator[list[int]]:
    """The places of equal texts, together."""
    groups = [(list(range(len(texts))), 0, FIRST_DIGIT)]
    while groups:
        members, start, width = groups.pop()
        by_digit = defaultdict(list)
        for k in members:
            by_digit[texts[k][start:start + width]].append(k)
        for digit, same in by_digit.items():
            if len(same) == 1 or len(digit) < width:
                yield same
            else:
                groups.append((same, start + width, width * GROWTH))


def _join_near_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row with the first row of its batch that has the same text; only that one keeps the text."""
    for batch in batches:
        data, at = text_bytes(batch.column("text"))
        texts = [data[a:b].tobytes() for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
        rows = batch.column("row").to_pylist()
        first, sums, kept = [0] * len(rows), [""] * len(rows), [None] * len(rows)
        for same in equal_texts(texts):
            digest = hashlib.sha256(texts[same[0]]).hexdigest()
            kept[same[0]] = texts[same[0]]
            for k in same:
                first[k], sums[k] = rows[same[0]], digest
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("doc"), pa.array(first, pa.int64()), pa.array(sums, pa.string()), pa.array(kept, pa.binary())],
            ["row", "doc", "first", "sum", "text"])


def _split(texts: DataFrame) -> DataFrame:
    """``row, group`` for the rows that share their whole text with others; ``texts`` has a column for every digit.

    What is left grows with the corpus, so both sides of each join are sorted and neither is sent to every task.
    """
    equal, left = None, None
    for k, (_, width) in enumerate(digits()):
        digit = texts.where(f"digit{k} is not null").select("row", F.col(f"digit{k}").alias("digit"))
        digit = digit.withColumn("group", F.lit(0).cast("long")) if left is None else digit.join(left.hint("merge"), "row")
        # counted before rows move, so a large group is no burden
        several = (digit.groupBy("group", "digit").agg(F.min("row").alias("next"), F.count("*").alias("n"))
                   .where("n > 1").select("group", "digit", "next"))
        split = stored(digit.join(several.hint("merge"), ["group", "digit"])
                       .select("row", F.col("next").alias("group"), (F.octet_length("digit") < width).alias("ended")), "exact_copies")
        ended = split.where("ended").drop("ended")
        equal = ended if equal is None else equal.unionByName(ended)
        left = split.where("not ended").drop("ended")
        if left.isEmpty():
            return equal
    return equal


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every document, the one of its group of equal texts that stays: the one with the largest id.

    Returns a row for each row of ``docs``: ``doc_id``, ``keep_id`` (the id of the row that stays), ``group_size``,
    ``kept`` (whether it is this row) and ``text_sha256``.  A null text is empty, and empty texts are equal.  A null
    id is smaller than any other.  Of rows that share the largest id, one stays.
    """
    numbered = keyed(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id())
    joined = numbered.mapInArrow(_join_near_copies, "row long, doc long, first long, sum string, text binary")
    pieces = [F.when(F.octet_length("text") >= start, F.substring("text", start + 1, width)).alias(f"digit{k}")
              for k, (start, width) in enumerate(digits())]
    rows = stored(joined.select("row", "doc", "first", "sum", *pieces), "exact_copies")

    parts = rows.groupBy("first").agg(F.count("*").alias("n"), F.max(F.struct("doc", "row")).alias("last"))
    groups = _split(rows).withColumnRenamed("row", "first")
    parts = parts.join(groups, "first", "left").withColumn("group", F.coalesce("group", "first"))
    whole = parts.groupBy("group").agg(F.sum("n").alias("group_size"), F.max("last").alias("last"))
    result = rows.select("row", "doc", "first", "sum").join(parts.select("first", "group").join(whole, "group"), "first")
    return result.select(given_id().alias("doc_id"), given_id("last.doc").alias("keep_id"), "group_size",
                         (F.col("row") == F.col("last.row")).alias("kept"), F.col("sum").alias("text_sha256"))
