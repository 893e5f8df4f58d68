"""Finding windows of a fixed length that occur more than once in a corpus.

A corpus has a window for every unit of text (byte or word), far too many to
shuffle.  Each window therefore goes by its anchor: the seed, a short run of
units inside it, whose hash is least.  Equal windows have equal anchors at equal
distances, and about one unit in 35 is an anchor.  One anchor stands for all
windows that chose it, and for the stretch of text that these cover.

1. Each task keeps the first of the equal stretches among its own texts, so a
   passage that fills a third of the corpus leaves each task once.
2. Anchors meet by seed.  A seed seen once has no repeat.  A stretch equal to an
   earlier one is repeated as a whole.
3. Only different stretches around one seed are left to compare.  Their texts are
   fetched, and the caller's method orders the windows in them.  Where very many
   stretches share a seed, each window goes by a hash of its whole length instead.

Shuffled rows are a fixed share of the text.  Groups are read in sorted order and
held up to a bound, so that memory does not depend on how often a seed occurs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hushflow.llm.texts import blocks, joined_on_doc, mixed, stored, word_bounds, word_hashes

ANCHORS = "seed long, content long, doc long, start int, stop int, lead int"
_COVERED, _COMPARE, _CROWDED = 0, 1, 2


@dataclass(frozen=True)
class Windows:
    """What counts as a repeat: ``length`` units, of bytes or ``words``; ``within`` a document or only across."""

    length: int
    seed: int
    words: bool = False
    within: bool = True
    crowd: int = 1_000

    def __post_init__(self):
        if not self.seed < self.length <= self.seed + 127 or self.seed & (self.seed - 1) or not self.words and self.seed < 8:
            raise ValueError("a window must be longer than its seed, by 127 units at most; a seed is a power of 2")


def _units(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, spec: Windows):
    """For one run of texts: a value for each unit, how many units a value spans, each text's first unit and end."""
    if spec.words:
        a, b = word_bounds(data)
        return word_hashes(data, a, b), 1, np.searchsorted(a, starts), np.searchsorted(a, ends)
    n = max(len(data) - 7, 0)
    return np.ndarray((n,), "<u8", data, strides=(1,)).astype(np.uint64), 8, starts, ends


def _grams(values: np.ndarray, width: int, size: int) -> np.ndarray:
    while width < size:
        values = mixed(values[:-width], values[width:]) if len(values) > width else values[:0]
        width *= 2
    return values


def _content(grams: np.ndarray, first: np.ndarray, size: np.ndarray, spec: Windows, most: int) -> np.ndarray:
    """A hash of ``size`` units from ``first`` on, from the hashes of seeds that cover them."""
    h = size.astype(np.uint64)
    for k in range(-(-most // spec.seed)):
        h = mixed(h, grams[first + np.minimum(k * spec.seed, size - spec.seed)])
    return h


def _anchors(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, spec: Windows):
    """Anchors of a run of texts: row, start and stop of the stretch in the text, the seed's place in it, seed and content hash."""
    values, width, starts, ends = _units(data, starts, ends, spec)
    grams = _grams(values, width, spec.seed)
    windows = (int(ends[-1]) if len(ends) else 0) - spec.length + 1
    if windows <= 0:
        return None
    inside = np.ones(windows, bool)
    for s, e in zip(starts.tolist(), ends.tolist(), strict=True):
        inside[max(e - spec.length + 1, s):e + (not spec.words)] = False
    least = ((grams >> np.uint64(39)) << np.uint64(7)).astype(np.uint32)
    span, places = 1, spec.length - spec.seed + 1
    while span < places:
        step = min(span, places - span)
        least = np.minimum(least[:-step], least[step:] + np.uint32(step))
        span += step
    if not spec.words:
        inside[0] = False
    at = np.flatnonzero(inside)
    if not len(at):
        return None
    rows = np.searchsorted(starts, at, "right") - 1
    chosen = at + (least[at] & np.uint32(127)).astype(np.int64)
    new = np.flatnonzero(np.r_[True, (np.diff(chosen) != 0) | (np.diff(at) != 1)])
    first, last, row = at[new], at[np.r_[new[1:], len(at)] - 1], rows[new]
    size = last - first + spec.length
    content = _content(grams, first, size, spec, spec.length + places - 1)
    return (row, first - starts[row], first - starts[row] + size, chosen[new] - first,
            grams[chosen[new]].view(np.int64), content.view(np.int64))


def _not_first(content: np.ndarray, doc: np.ndarray, start: np.ndarray, within: bool) -> np.ndarray:
    """Of rows sorted by content, document and start: whether an equal content stands earlier."""
    if not len(content):
        return np.zeros(0, bool)
    run = np.maximum.accumulate(np.where(np.r_[True, np.diff(content) != 0], np.arange(len(content)), 0))
    return (doc != doc[run]) | (start != start[run]) if within else doc != doc[run]


def merged(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of spans as sorted spans that do not touch."""
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(stop[order])
    new = np.r_[True, start[1:] > reach[:-1]]
    return start[new], reach[np.r_[np.flatnonzero(new)[1:], len(start)] - 1]


def _batch(schema: str, *columns) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c.astype(kinds[t].to_pandas_dtype()))
                                       for c, (_, t) in zip(columns, fields, strict=True)], [f for f, _ in fields])


def find_anchors(batches: Iterator[pa.RecordBatch], spec: Windows) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs, found = batch.column("doc").to_numpy(), []
        for row, data, starts, ends in blocks(batch.column("text")):
            if (x := _anchors(data, starts, ends, spec)) is not None:
                found.append((x[0] + row, *x[1:]))
        if not found:
            continue
        row, start, stop, lead, seed, content = (np.concatenate(x) for x in zip(*found, strict=True))
        doc = docs[row]
        order = np.lexsort((start, doc, content))
        doc, start, stop, lead, seed, content = (x[order] for x in (doc, start, stop, lead, seed, content))
        again = _not_first(content, doc, start, spec.within)
        yield _batch(ANCHORS, *(x[~again] for x in (seed, content, doc, start, stop, lead)))
        if again.any():
            d, s, e = merged_by_doc(doc[again], start[again], stop[again])
            yield _batch(ANCHORS, d, d, d, s, e, np.full(len(d), -1))


def merged_by_doc(doc: np.ndarray, start: np.ndarray, stop: np.ndarray):
    """The union of spans in each document."""
    names, which = np.unique(doc, return_inverse=True)
    shift = which.astype(np.int64) << 32
    s, e = merged(start + shift, stop + shift)
    return names[s >> 32], s & 0xFFFFFFFF, e - (s >> 32 << 32)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, most: int) -> Iterator[tuple[pa.Table, bool]]:
    """Rows sorted by ``key``, in tables that hold whole groups.  A group of over ``most`` rows comes in
    parts that hold nothing else, marked True."""
    held: list[pa.RecordBatch] = []
    crowded = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        if crowded is not None:
            part = int(np.searchsorted(keys != crowded, True))
            if part:
                yield pa.Table.from_batches([batch.slice(0, part)]), True
                batch, keys = batch.slice(part), keys[part:]
            if not len(keys):
                continue
            crowded = None
        edge = int(np.flatnonzero(np.r_[True, np.diff(keys) != 0])[-1])
        if held and held[-1].column(key)[-1].as_py() != keys[0] or edge:
            whole = [*held, batch.slice(0, edge)] if edge else held
            if sum(len(x) for x in whole):
                yield pa.Table.from_batches(whole), False
            held, batch = [], batch.slice(edge)
        held.append(batch)
        if sum(len(x) for x in held) > most:
            yield pa.Table.from_batches(held), True
            held, crowded = [], keys[-1]
    if held:
        yield pa.Table.from_batches(held), False


SETTLED = "doc long, start int, stop int, lead int, seed long, state int"


def settle(batches: Iterator[pa.RecordBatch], spec: Windows) -> Iterator[pa.RecordBatch]:
    """Decide anchors sorted by seed, content, document and start: repeated as a whole, to be compared, or neither."""
    for table, crowded in whole_groups(batches, "seed", 20 * spec.crowd):
        seed, content, doc, start, stop, lead = (table.column(c).to_numpy() for c in ("seed", "content", "doc", "start", "stop", "lead"))
        done = lead < 0
        yield _batch(SETTLED, doc[done], start[done], stop[done], lead[done], seed[done], np.zeros(done.sum()))
        seed, content, doc, start, stop, lead = (x[~done] for x in (seed, content, doc, start, stop, lead))
        if not len(seed):
            continue
        again = _not_first(mixed(seed.view(np.uint64), content.view(np.uint64)), doc, start, spec.within)
        d, s, e = merged_by_doc(doc[again], start[again], stop[again]) if again.any() else (doc[:0],) * 3
        yield _batch(SETTLED, d, s, e, s, d, np.full(len(d), _COVERED))
        new_seed = np.r_[True, np.diff(seed) != 0]
        group = np.cumsum(new_seed) - 1
        contents = np.bincount(group, np.r_[True, np.diff(content) != 0] | new_seed)
        left = ~again & ((contents[group] > 1) | crowded)
        many = crowded | (np.bincount(group, left) > spec.crowd)
        yield _batch(SETTLED, *(x[left] for x in (doc, start, stop, lead, seed)), np.where(many, _CROWDED, _COMPARE)[group[left]])


STRETCHES = "seed long, content long, doc long, start int, stop int, lead int, units binary"


def fetch(batches: Iterator[pa.RecordBatch], spec: Windows) -> Iterator[pa.RecordBatch]:
    """The units of the stretches that are to be compared; of crowded seeds, each window by its own hash."""
    for batch in batches:
        some = np.flatnonzero(batch.column("todo").is_valid().to_numpy(zero_copy_only=False))
        batch = batch.take(pa.array(some))
        todo, text, docs = batch.column("todo"), batch.column("text"), batch.column("doc").to_numpy()
        size, items = todo.value_lengths().to_numpy(), todo.flatten()
        start, stop, lead, seed, state = (items.field(k).to_numpy() for k in range(5))
        first = np.r_[0, np.cumsum(size)]
        for row, data, starts, ends in blocks(text):
            own = slice(first[row], first[row + len(starts)])
            if own.start == own.stop:
                continue
            at = np.repeat(np.arange(len(starts)), size[row:row + len(starts)])
            values, width, begin, _ = _units(data, starts, ends, spec)
            s, e, crowded = start[own], stop[own], state[own] == _CROWDED
            doc = docs[row + at]
            unit = values.astype("<u4") if spec.words else data
            pieces = [unit[a:b].tobytes() for a, b in zip((begin[at] + s)[~crowded].tolist(), (begin[at] + e)[~crowded].tolist(), strict=True)]
            keep = ~crowded
            if pieces:
                yield _batch(STRETCHES, seed[own][keep], np.zeros(keep.sum()), doc[keep], s[keep], e[keep], lead[own][keep], pa.array(pieces, pa.binary()))
            if crowded.any():
                count = (e - s - spec.length + 1)[crowded]
                place = np.repeat(s[crowded], count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                grams, where, doc = _grams(values, width, spec.seed), np.repeat(begin[at][crowded], count) + place, np.repeat(doc[crowded], count)
                content = _content(grams, where, np.full(len(where), spec.length), spec, spec.length)
                order = np.lexsort((place, doc, content))
                content, doc, place, where = content[order], doc[order], place[order], where[order]
                key = mixed(grams[where], grams[where + spec.length - spec.seed]).view(np.int64)
                again = _not_first(content, doc, place, spec.within)
                yield _batch(STRETCHES, *(x[~again] for x in (key, content.view(np.int64), doc, place, place + spec.length, np.zeros_like(place))),
                             pa.nulls(int((~again).sum()), pa.binary()))
                if again.any():
                    d, s, e = merged_by_doc(doc[again], place[again], place[again] + spec.length)
                    yield _batch(STRETCHES, d, d, d, s, e, np.full(len(d), -1), pa.nulls(len(d), pa.binary()))


SPANS = "doc long, start int, stop int"


def compare(batches: Iterator[pa.RecordBatch], spec: Windows, repeated: Callable) -> Iterator[pa.RecordBatch]:
    """Repeated windows among the stretches around each seed; ``repeated`` finds them."""
    carried = None
    for table, _ in whole_groups(batches, "seed", 40 * spec.crowd):
        done = pc.less(table.column("lead"), 0)
        if pc.any(done).as_py():
            yield pa.RecordBatch.from_arrays([table.filter(done).column(c).combine_chunks() for c in ("doc", "start", "stop")], ["doc", "start", "stop"])
            table = table.filter(pc.invert(done))
        if not len(table):
            continue
        seed, content, doc, start, lead = (table.column(c).to_numpy() for c in ("seed", "content", "doc", "start", "lead"))
        alone = table.column("units").combine_chunks().is_null().to_numpy(zero_copy_only=False)
        if alone.any():  # windows that go by their own hash: all but the first of a group are repeated
            s, c, d, p = seed[alone], content[alone], doc[alone], start[alone]
            new = np.r_[True, (np.diff(s) != 0) | (np.diff(c) != 0)]
            run = np.maximum.accumulate(np.where(new, np.arange(len(s)), 0))
            first_doc, first_start = d[run], p[run]
            if carried and carried[:2] == (s[0], c[0]):  # the group began in the part before
                first_doc[run == 0], first_start[run == 0] = carried[2:]
            carried = s[-1], c[-1], first_doc[-1], first_start[-1]
            again = (d != first_doc) | (p != first_start) if spec.within else d != first_doc
            if again.any():
                yield _batch(SPANS, *merged_by_doc(d[again], p[again], p[again] + spec.length))
        if not alone.all():
            keep = ~alone
            units = table.column("units").combine_chunks().filter(pa.array(keep))
            d, s = repeated(seed[keep], doc[keep], start[keep].astype(np.int64), lead[keep].astype(np.int64), units)
            if len(d):
                yield _batch(SPANS, *merged_by_doc(d, s, s + spec.length))


def window_starts(start: np.ndarray, lead: np.ndarray, sizes: np.ndarray, length: int):
    """For each window in the given stretches: its stretch, its place in all units, its start in the document and its distance to the seed."""
    count = sizes - length + 1
    which = np.repeat(np.arange(len(sizes)), count)
    step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return which, (np.cumsum(sizes) - sizes)[which] + step, start[which] + step, lead[which] - step


def repeated_spans(docs: DataFrame, spec: Windows, repeated: Callable, job: str) -> DataFrame:
    """One row for each document (``doc``, ``text``) with repeats: ``spans``, the units that windows
    which also start earlier cover.  Spans may overlap."""
    settled = stored(
        docs.select("doc", "text").mapInArrow(lambda b: find_anchors(b, spec), ANCHORS)
        .repartition("seed").sortWithinPartitions("seed", "content", "doc", "start")
        .mapInArrow(lambda b: settle(b, spec), SETTLED), job)
    todo = (settled.where(F.col("state") != _COVERED).groupBy("doc")
            .agg(F.collect_list(F.struct("start", "stop", "lead", "seed", "state")).alias("todo")))
    compared = (joined_on_doc(docs, todo).where("todo is not null")
                .mapInArrow(lambda b: fetch(b, spec), STRETCHES)
                .repartition("seed").sortWithinPartitions("seed", "content", "doc", "start")
                .mapInArrow(lambda b: compare(b, spec, repeated), SPANS))
    covered = settled.where(F.col("state") == _COVERED).select("doc", "start", "stop").unionByName(compared)
    return covered.groupBy("doc").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
