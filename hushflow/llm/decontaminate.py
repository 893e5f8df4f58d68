"""Finding benchmark questions and answers inside training texts.

Items and texts are reduced to lower-case words joined by one space.  One
Aho-Corasick automaton holds every window of an item's words, and reads each text
once.  What it finds is traced back to the words of the text and to their places in
the original.  A benchmark too large for one automaton is divided among several, and
the texts are read once for each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hushflow.llm.repeats import merged
from hushflow.llm.texts import given_id, keyed, stored, text_bytes

# ASCII letters in lower case, digits, and everything beyond ASCII are parts of words; the rest separates them.
_WORDS = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_WORD = regex.compile(rb"[0-9A-Za-z\x80-\xFF]+")


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORDS).split()


def windows_of(items: list[tuple], size: int) -> dict[str, tuple[int, set]]:
    """Each window's text, its number of words and the items that hold it; an item of fewer words is one window."""
    found: dict[str, tuple[int, set]] = {}
    for item, text in items:
        words = words_of((text or "").encode())
        for k in range(max(len(words) - size, 0) + 1 if words else 0):
            part = words[k:k + size]
            found.setdefault(" %s " % b" ".join(part).decode("latin-1"), (len(part), set()))[1].add(item)
    return found


def _automaton(items: list[tuple], size: int):
    machine = ahocorasick.Automaton()
    for window, (count, names) in windows_of(items, size).items():
        machine.add_word(window, (count, tuple(names)))
    machine.make_automaton()
    return machine


FOUND = "doc long, text string, items array<string>, hits array<struct<start: int, stop: int>>"
HITS = "doc long, n_words long, n_hit long, n_items long, items_sha256 string, items array<string>, spans array<struct<start: int, stop: int>>"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))


def _find(batches: Iterator[pa.RecordBatch], items: list[tuple], size: int) -> Iterator[pa.RecordBatch]:
    """Add the items that stand in each text, and the runs of words that they hit, to what was found before."""
    machine = _automaton(items, size)
    for batch in batches:
        data, at = text_bytes(batch.column("text"))
        names, hits = ((batch.column(c).to_pylist() if c in batch.schema.names else [[] for _ in range(batch.num_rows)]) for c in ("items", "hits"))
        for k in range(batch.num_rows):
            words = words_of(data[at[k]:at[k + 1]].tobytes())
            found = list(machine.iter(" %s " % b" ".join(words).decode("latin-1"))) if words and len(machine) else []
            if found:
                ends = np.cumsum([len(w) + 1 for w in words])  # where the space after each word stands
                last = np.searchsorted(ends, [e for e, _ in found])
                start, stop = merged(np.r_[last + 1 - [n for _, (n, _) in found], [h["start"] for h in hits[k]]].astype(np.int64),
                                     np.r_[last + 1, [h["stop"] for h in hits[k]]].astype(np.int64))
                hits[k] = [{"start": a, "stop": b} for a, b in zip(start.tolist(), stop.tolist(), strict=True)]
                names[k] = sorted({*names[k], *(str(i) for _, (_, those) in found for i in those)})
        yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("text"), pa.array(names, pa.list_(pa.string())), pa.array(hits, _SPANS)],
                                         ["doc", "text", "items", "hits"])


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, at = text_bytes(batch.column("text"))
        rows = []
        for k, (names, hits) in enumerate(zip(batch.column("items").to_pylist(), batch.column("hits").to_pylist(), strict=True)):
            text = data[at[k]:at[k + 1]].tobytes()
            place = [m.span() for m in _WORD.finditer(text)] if hits else []
            spans = [{"start": place[h["start"]][0], "stop": place[h["stop"] - 1][1]} for h in hits]
            rows.append((len(words_of(text)), sum(h["stop"] - h["start"] for h in hits), len(names),
                         hashlib.sha256(",".join(names).encode()).hexdigest(), names, spans))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.string()), _SPANS)
        columns = list(zip(*rows, strict=True)) or [()] * 6
        yield pa.RecordBatch.from_arrays([batch.column("doc"), *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))],
                                         ["doc", "n_words", "n_hit", "n_items", "items_sha256", "items", "spans"])


def _parts(items: DataFrame, most_bytes: int) -> Iterator[list[tuple]]:
    """Distinct items in parts of about ``most_bytes``."""
    part, size = [], 0
    for row in items.distinct().toLocalIterator():
        part.append(tuple(row))
        size += len((row[1] or "").encode())
        if size >= most_bytes:
            yield part
            part, size = [], 0
    yield part


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text", window: int = 13, most_bytes: int = 1 << 19) -> DataFrame:
    """How much of every document stands in benchmark items.

    Returns ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated, items, spans``.  A word is hit where
    ``window`` consecutive words of an item, or all of a shorter item, stand around it.  A document is contaminated if
    a twentieth of its words or more are hit.  ``spans`` are the hit passages' byte offsets in the original text.
    Null texts and items without words hit nothing; a null item id is called "None".

    Every task holds one automaton at a time, of about ``most_bytes`` of items: half a megabyte of them takes about 250
    megabytes of memory.  A larger benchmark costs one more reading and writing of the texts for each further part.
    """
    context, found, last = docs.sparkSession.sparkContext, keyed(docs, id_col, text_col), None
    for part in _parts(benchmark.select(item_col, item_text_col), most_bytes):
        if last is not None:
            found = stored(found.mapInArrow(lambda b, items=last: _find(b, items.value, window), FOUND), "contamination")
        last = context.broadcast(part)
    return (found.mapInArrow(lambda b: _report(_find(b, last.value, window)), HITS)
            .select(given_id().alias("doc_id"), "n_words", "n_hit", "n_items", "items_sha256",
                    ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"), "items", "spans"))
