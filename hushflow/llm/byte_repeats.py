"""Removing long strings of bytes that stand earlier in the corpus.

Suffixes are ordered by a radix sort, most significant digit first, that stops at
the threshold: after that depth, suffixes that are still together share their
first ``length`` bytes, so the groups are exactly the repeated strings.  The first
digit is the anchor by which suffixes are dealt to tasks (``repeats``); the next
digits are eight bytes each.  A suffix alone in its group leaves the sort.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hushflow.llm.repeats import Windows, merged, repeated_spans, window_starts
from hushflow.llm.texts import NO_ID, given_id, joined_on_doc, keyed, text_bytes


def radix_groups(data: np.ndarray, at: np.ndarray, group: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of ``data`` at ``at`` that share ``group`` and ``length`` bytes with another: their indexes
    and groups.  Suffixes of one group keep their order."""
    digits = np.ndarray((max(len(data) - 7, 0),), ">u8", data, strides=(1,))
    who = np.argsort(group, kind="stable")
    group = group[who]
    for depth in [None, *range(0, length - 8, 8), length - 8]:
        if depth is not None:
            digit = digits[at[who] + depth].astype(np.uint64)
            order = np.lexsort((digit, group))
            who, group, digit = who[order], group[order], digit[order]
            new = np.r_[True, (np.diff(group) != 0) | (digit[1:] != digit[:-1])]
        else:
            new = np.r_[True, np.diff(group) != 0]
        label = np.cumsum(new) - 1
        several = np.bincount(label)[label] > 1
        who, group = who[several], label[several]
        if not len(who):
            break
    return who, group


def _repeated(length: int):
    def find(seed, doc, start, lead, units):
        data, at = text_bytes(units)
        data = data[at[0]:at[-1]]
        which, place, begin, distance = window_starts(start, lead, np.diff(at), length)
        order = np.lexsort((begin, doc[which]))
        which, place, begin, distance = which[order], place[order], begin[order], distance[order]
        seeds = np.cumsum(np.r_[False, np.diff(seed) != 0])
        who, group = radix_groups(data, place, seeds[which] * 256 + distance, length)
        doc, begin = doc[which[who]], begin[who]
        first = np.maximum.accumulate(np.where(np.r_[True, np.diff(group) != 0], np.arange(len(group)), 0)) if len(group) else group
        again = (doc != doc[first]) | (begin != begin[first])
        return doc[again], begin[again]
    return find


def span_lists(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each row, its merged spans."""
    spans = batch.column("spans")
    size, items = spans.value_lengths().fill_null(0).to_numpy(), spans.flatten()
    start, stop = items.field(0).to_numpy().astype(np.int64), items.field(1).to_numpy().astype(np.int64)
    at = 0
    for n in size.tolist():
        yield merged(start[at:at + n], stop[at:at + n]) if n else (start[:0], stop[:0])
        at += n


def _cut(batches: Iterator[pa.RecordBatch], characters: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, at = text_bytes(batch.column("text"))
        rows = []
        for k, (start, stop) in enumerate(span_lists(batch)):
            text = data[at[k]:at[k + 1]].tobytes()
            if characters:  # a character of which only a part is repeated stays
                within = [(s, e) for s, e in zip(start.tolist(), stop.tolist(), strict=True)]
                start, stop = [], []
                for s, e in within:
                    while s < e and text[s] & 0xC0 == 0x80:
                        s += 1
                    while s < e < len(text) and text[e] & 0xC0 == 0x80:
                        e -= 1
                    start.append(s), stop.append(e)
            else:
                start, stop = start.tolist(), stop.tolist()
            kept = b"".join(text[a:b] for a, b in zip([0, *stop], [*start, len(text)], strict=True)) if start else text
            rows.append((len(text), len(text) - len(kept), len(start), kept))
        n, gone, runs, kept = zip(*rows, strict=True) if rows else ((),) * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), pa.array(n, pa.int64()), pa.array(gone, pa.int64()), pa.array(runs, pa.int64()),
             pa.array(kept, pa.string()) if characters else pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string())],
            ["doc", "n_bytes", "n_removed", "n_spans", "text" if characters else "kept_sha256"])


def _found(docs: DataFrame, length: int) -> DataFrame:
    """``docs`` with their spans.  The search and this join shuffle the same columns, so Spark does it once."""
    spec = Windows(length, seed=32)
    return joined_on_doc(docs, repeated_spans(docs, spec, _repeated(length), "byte_repeats"))


def measure_byte_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """For each document, how much of its text strings of ``length`` bytes cover that also start earlier:
    in a document with a smaller id, or earlier in the same one.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``; the last is the SHA-256 of the bytes left.
    A null text is empty.  Rows that share an id and a text are one document and don't repeat each other.
    """
    found = _found(keyed(docs, id_col, text_col), length)
    return found.mapInArrow(lambda b: _cut(b, False), "doc long, n_bytes long, n_removed long, n_spans long, kept_sha256 string").select(
        given_id().alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_sha256")


def remove_byte_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """``docs`` with the repeated strings cut out of ``text_col``, and the number of bytes cut as ``n_removed``.

    Characters are kept whole.  Null texts become empty.  Other columns stay as they are, in their order.
    """
    inner = {c: f"column{k}" for k, c in enumerate(docs.columns) if c != text_col}
    keyed_docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"), F.col(text_col).alias("text"),
                             *(F.col(f"`{c}`").alias(n) for c, n in inner.items()))
    found = _found(keyed_docs, length)
    others = keyed_docs.select(*inner.values())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _cut([batch], True):
                yield pa.RecordBatch.from_arrays([part.column("n_removed"), part.column("text"), *(batch.column(n) for n in inner.values())],
                                                 ["n_removed", "text", *inner.values()])

    schema = T.StructType([T.StructField("n_removed", T.LongType()), T.StructField("text", T.StringType()), *others.schema.fields])
    return found.mapInArrow(cut, schema).select(*(F.col(inner.get(c, "text")).alias(c) for c in docs.columns), "n_removed")
