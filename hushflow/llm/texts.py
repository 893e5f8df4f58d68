"""Whole texts as byte arrays, and small shared steps of the corpus operators.

Operators read a text column straight from Arrow's buffers.  Null texts count
as empty.  A null id sorts before every other id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hushflow.session import run_dir

NO_ID = -(2**63)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_MIX_A, _MIX_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_SYMBOLS = np.random.default_rng(11).integers(1, 2**63, 256, np.uint64)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back, so that later steps neither
    repeat its work nor depend on the executors that did it."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id, never null, as ``doc`` and the text as ``text``."""
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"),
                       F.col(text_col).alias("text"))


def given_id(doc: str | Column = "doc") -> Column:
    """The id that ``keyed`` was given."""
    c = F.col(doc) if isinstance(doc, str) else doc
    return F.when(c != NO_ID, c)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and the offsets of its rows in them."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), at.astype(np.int64)


def blocks(column: pa.Array, size: int = 1 << 17) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows in runs of about ``size`` bytes, small enough for a processor's cache; a longer text is a run
    of its own.  Yields the first row, the bytes with a space before, between and after texts, and where
    each text starts and ends in them."""
    data, at = text_bytes(column)
    row, rows = 0, len(at) - 1
    while row < rows:
        stop = max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1)
        starts = at[row:stop] - at[row] + np.arange(1, stop - row + 1)
        ends = starts + np.diff(at[row:stop + 1])
        out = np.full(int(ends[-1]) + 1, 32, np.uint8)
        for k, (s, e) in enumerate(zip(starts.tolist(), ends.tolist(), strict=True)):
            out[s:e] = data[at[row + k]:at[row + k + 1]]
        yield row, out, starts, ends
        row = stop


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One 64-bit hash of each pair of 64-bit values."""
    x = a * _MIX_A
    x += b
    x ^= x >> np.uint64(29)
    x *= _MIX_B
    x ^= x >> np.uint64(32)
    return x


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        base = 0x5851F42D4C957F2D
        size = 1 << max(18, n.bit_length())
        tables = []
        for b in (base, pow(base, -1, 2**64)):
            x = np.full(size, b, np.uint64)
            x[0] = 1
            tables.append(np.multiply.accumulate(x))
        _powers = tables[0], tables[1]
    return _powers


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a run of texts start and end; words are separated by ASCII white space."""
    edge = np.flatnonzero(np.diff(SPACE[data].view(np.int8)))
    return edge[::2] + 1, edge[1::2] + 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word."""
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_SYMBOLS[data] * up[:len(data)], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts], (ends - starts).astype(np.uint64))


def joined_on_doc(docs: DataFrame, other: DataFrame) -> DataFrame:
    """``docs`` with the columns that ``other`` holds for the same ``doc``, null where it holds none."""
    return docs.join(other, "doc", "left")


def empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)
