"""Ranked search for documents that share rare terms with a query.

The index lies over a grid of terms and documents.  A point is a term's impact in a document: how much the document
gains from it, before the term's rarity counts.  Each block of documents has a quadtree of its own.  A cell of the
tree stores the greatest impact inside it, and cells without points are not stored.

A query descends the tree along the rows of all its terms at once, over ranges of documents.  The cells on those rows
bound what any document of a range can reach.  The most promising ranges are halved first; the search ends when no
range left can beat the results found.  Nothing is estimated: what is left out could not have been among the best.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hushflow.llm.texts import blocks, given_id, keyed
from hushflow.session import run_dir

# Terms are runs of ASCII letters, digits and all characters beyond ASCII, in ASCII lower case.
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = np.array([c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower()], np.uint8)

BLOCK_BYTES = 4 << 20
SIDE = 5  # a leaf has 2**SIDE terms and documents
QUERY_TERMS = 1_000_000  # terms of the queries that one pass over the index takes along


def _words(data: np.ndarray, starts: np.ndarray) -> tuple[pa.StringArray, np.ndarray]:
    """The terms of a run of texts, and each one's text."""
    data = _LOWER[data]
    inside = data != 32
    edge = np.flatnonzero(np.diff(inside.view(np.int8))) + 1
    first, size = edge[::2], edge[1::2] - edge[::2]
    offsets = np.r_[0, np.cumsum(size)].astype(np.int32)
    terms = pa.StringArray.from_buffers(len(size), pa.py_buffer(offsets), pa.py_buffer(data[inside]))
    return terms, np.searchsorted(starts, first, "right") - 1


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs = terms = 0
        for _, data, starts, _ in blocks(batch.column("text")):
            inside = _LOWER[data] != 32
            before = np.cumsum(inside[1:] & ~inside[:-1])
            own = np.diff(np.r_[0, before[np.r_[starts[1:] - 1, len(data) - 1] - 1]])
            docs, terms = docs + int((own > 0).sum()), terms + int(own.sum())
        yield pa.RecordBatch.from_arrays([pa.array([docs]), pa.array([terms])], ["docs", "terms"])


def _spread(x: np.ndarray) -> np.ndarray:
    """The bits of each number with a zero before every one of them."""
    x = x.astype(np.int64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << shift) & mask
    return x


def _cell(row: np.ndarray, column: np.ndarray) -> np.ndarray:
    return _spread(row) << 1 | _spread(column)


def _place(row: np.ndarray, column: np.ndarray) -> np.ndarray:
    """A point's leaf, and its row and column there, as one number."""
    low = (1 << SIDE) - 1
    return _cell(row >> SIDE, column >> SIDE) << 2 * SIDE | (row & low) << SIDE | column & low


def _pack(values: np.ndarray) -> bytes:
    """Numbers from 0 on, in as many bytes as the largest needs.  All highest bytes stand together, which compresses well."""
    width = max(int(values.max(initial=0)).bit_length() + 7 >> 3, 1)
    return bytes([width]) + values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    parts = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    values = np.zeros((parts.shape[1], 8), np.uint8)
    values[:, :data[0]] = parts.T
    return values.view("<i8").ravel()


@dataclass
class Quadtree:
    """Points in the order of their places, and above them the cells of each level with their greatest impacts."""

    places: np.ndarray
    impacts: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray, width: int) -> Quadtree:
        places = _place(rows, columns)
        order = np.argsort(places)
        places, impacts = places[order], impacts[order]
        levels, cells, most = [], places >> 2 * SIDE, impacts
        for _ in range((max(width - 1, 0) >> SIDE).bit_length() + 1):
            first = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]]) if len(cells) else cells
            most = np.maximum.reduceat(most, first) if len(cells) else most
            levels.append((cells[first], most))
            cells = cells[first] >> 2
        return cls(places, impacts, levels)

    def pack(self) -> dict:
        cells = [{"cells": _pack(np.diff(c, prepend=0)), "most": _pack(m)} for c, m in self.levels]
        return {"places": _pack(np.diff(self.places, prepend=0)), "impacts": _pack(self.impacts), "levels": cells}

    @classmethod
    def unpack(cls, row: dict) -> Quadtree:
        return cls(np.cumsum(_unpack(row["places"])), _unpack(row["impacts"]),
                   [(np.cumsum(_unpack(x["cells"])), _unpack(x["most"])) for x in row["levels"]])

    def bounds(self, level: int, rows: np.ndarray, weights: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """What documents in each column of a level's cells can reach at most."""
        cells, most = self.levels[level]
        wanted = _spread(columns)[:, None] | (_spread(rows >> SIDE + level) << 1)[None, :]
        at = np.minimum(np.searchsorted(cells, wanted), len(cells) - 1)
        return np.where(cells[at] == wanted, most[at], 0) @ weights

    def scores(self, rows: np.ndarray, weights: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and their scores in columns of leaves."""
        start = _place(rows[None, :], columns[:, None] << SIDE).ravel()
        first, stop = np.searchsorted(self.places, start), np.searchsorted(self.places, start + (1 << SIDE))
        n = stop - first
        at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        found = np.zeros(len(columns) << SIDE, np.int64)
        column = np.repeat(np.repeat(np.arange(len(columns)), len(rows)), n) << SIDE | self.places[at] & (1 << SIDE) - 1
        np.add.at(found, column, self.impacts[at] * np.repeat(np.tile(weights, len(columns)), n))
        some = np.flatnonzero(found)
        return columns[some >> SIDE] << SIDE | some & (1 << SIDE) - 1, found[some]

    def best(self, rows: np.ndarray, weights: np.ndarray, docs: np.ndarray, most: int, wave: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """The ``most`` documents with the highest scores, of equal ones those with the smallest ids, in that order."""
        top = len(self.levels) - 1
        column = np.zeros(1, np.int64)
        waiting = {top: (column, self.bounds(top, rows, weights, column))}
        ids, scores, least = docs[:0], np.zeros(0, np.int64), 1
        while waiting:
            level = max(waiting, key=lambda k: waiting[k][1].max())
            columns, bounds = waiting.pop(level)
            columns, bounds = columns[bounds >= least], bounds[bounds >= least]
            if not len(columns):
                continue
            order = np.argsort(-bounds)
            now, later = columns[order[:wave]], order[wave:]
            if len(later):
                waiting[level] = columns[later], bounds[later]
            if level:
                halves = (now[:, None] << 1 | np.arange(2)).ravel()
                reach = self.bounds(level - 1, rows, weights, halves)
                halves, reach = halves[reach >= least], reach[reach >= least]
                if len(halves):
                    old = waiting.get(level - 1, (halves[:0], reach[:0]))
                    waiting[level - 1] = np.r_[old[0], halves], np.r_[old[1], reach]
                continue
            found, reached = self.scores(rows, weights, now)
            ids, scores = np.r_[ids, docs[found]], np.r_[scores, reached]
            order = np.lexsort((ids, -scores))[:most]
            ids, scores = ids[order], scores[order]
            if len(ids) == most:
                least = max(int(scores[-1]), 1)
        return ids, scores


INDEX = ("docs array<long>, filled long, terms array<string>, holders array<int>, places binary, impacts binary, "
         "levels array<struct<cells: binary, most: binary>>")
_ARROW = pa.schema([("docs", pa.list_(pa.int64())), ("filled", pa.int64()), ("terms", pa.list_(pa.string())), ("holders", pa.list_(pa.int32())),
                    ("places", pa.binary()), ("impacts", pa.binary()),
                    ("levels", pa.list_(pa.struct([("cells", pa.binary()), ("most", pa.binary())])))])


def _index(batches: Iterator[pa.RecordBatch], filled: int, total: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs = batch.column("doc").to_numpy()
        for row, data, starts, _ in blocks(batch.column("text"), BLOCK_BYTES):
            words, text = _words(data, starts)
            if not len(words):
                continue
            coded = words.dictionary_encode()
            width = len(starts)
            size = np.bincount(text, minlength=width)
            pairs, times = np.unique(coded.indices.to_numpy().astype(np.int64) * width + text, return_counts=True)
            terms, columns = np.divmod(pairs, width)
            length = 75 + 25 * size * filled // total
            impacts = 1_000_000_000 * times // (1000 * times + 12 * length[columns])
            block = {"docs": docs[row:row + width], "filled": int((size > 0).sum()), "terms": coded.dictionary, "holders": np.bincount(terms).astype(np.int32)}
            yield pa.RecordBatch.from_pylist([block | Quadtree.build(terms, columns, impacts, width).pack()], _ARROW)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """An index of all ``docs``, stored below the shared checkpoint folder; save it elsewhere to search it later.

    A row is a block of documents.  Null and empty texts, and those without terms, are in no result.
    """
    docs = keyed(docs, id_col, text_col)
    filled, total = docs.mapInArrow(_count, "docs long, terms long").agg(F.sum("docs"), F.sum("terms")).first()
    path = run_dir(docs.sparkSession, "search_index")
    # Writers and readers hold a row group at a time, and blocks are large rows.  By default the size of a row group is
    # looked at only after every hundred rows.
    (docs.mapInArrow(lambda b: _index(b, filled or 0, total or 1), INDEX)
     .write.option("compression", "zstd").option("parquet.block.size", 16 << 20).option("parquet.page.size.row.check.min", 1).parquet(path))
    return docs.sparkSession.read.schema(INDEX).parquet(path)


def _holders(batches: Iterator[pa.RecordBatch], wanted: pa.Array) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms, holders = batch.column("terms").flatten(), batch.column("holders").flatten()
        asked = pc.is_in(terms, wanted)
        yield pa.RecordBatch.from_arrays([terms.filter(asked), holders.filter(asked)], ["term", "holders"])


FOUND = "item int, doc long, score long"


def _search(batches: Iterator[pa.RecordBatch], queries: list[dict[str, int]], most: int) -> Iterator[pa.RecordBatch]:
    names = pa.array(sorted({t for q in queries for t in q}), pa.string())
    number = {t: k for k, t in enumerate(names.to_pylist())}
    asked = [(np.array([number[t] for t in q], np.int64), np.array(list(q.values()), np.int64)) for q in queries]
    for batch in batches:
        for k in range(batch.num_rows):
            block = {c: batch.column(c)[k].as_py() for c in ("places", "impacts", "levels")}
            tree, docs = Quadtree.unpack(block), batch.column("docs")[k].values.to_numpy()
            place = pc.fill_null(pc.index_in(names, batch.column("terms")[k].values), -1).to_numpy()
            parts = []
            for item, (terms, weights) in enumerate(asked):
                rows = place[terms].astype(np.int64)
                if (here := rows >= 0).any():
                    ids, scores = tree.best(rows[here], weights[here], docs, most)
                    parts.append((np.full(len(ids), item), ids, scores))
            if parts:
                item, ids, scores = (np.concatenate(x) for x in zip(*parts, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(ids), pa.array(scores)], ["item", "doc", "score"])


def _passes(queries: DataFrame) -> Iterator[list[tuple[int, Counter]]]:
    """The queries' terms, in parts that are small enough to go to every task."""
    part, size = [], 0
    for row in queries.toLocalIterator():
        terms = Counter(TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), row["text"] or "")))
        part.append((row["doc"], terms))
        size += len(terms)
        if size >= QUERY_TERMS:
            yield part
            part, size = [], 0
    yield part


def search(index: DataFrame, queries: DataFrame, most: int = 20, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """For each row of ``queries`` its ``most`` best documents: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    A term that few documents hold weighs more, and one that the query repeats weighs as often.  Documents with equal
    scores come by id.  A query without a term that any document holds has no rows.  Rows of ``queries`` that share an
    id are ranked each on their own.
    """
    spark = index.sparkSession
    filled = index.agg(F.sum("filled")).first()[0] or 0
    out = None
    for part in _passes(keyed(queries, id_col, text_col)):
        wanted = pa.array(sorted({t for _, terms in part for t in terms}), pa.string())
        held = index.select("terms", "holders").mapInArrow(lambda b, w=wanted: _holders(b, w), "term string, holders int")
        weight = {r.term: floor(1000 * log((2 * filled + 2) / (2 * r.n + 1))) for r in held.groupBy("term").agg(F.sum("holders").alias("n")).collect()}
        weighted = [{t: n * weight[t] for t, n in terms.items() if weight.get(t)} for _, terms in part]
        found = index.mapInArrow(lambda b, q=weighted: _search(b, q, most), FOUND)
        rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc"))
        ids = spark.createDataFrame([(k, item) for k, (item, _) in enumerate(part)], "item int, query long")
        best = found.withColumn("rank", rank).where(F.col("rank") <= most).join(ids, "item").select(
            given_id("query").alias("item_id"), "rank", given_id().alias("doc_id"), "score")
        out = best if out is None else out.unionByName(best)
    return out
