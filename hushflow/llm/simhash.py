"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint is cut into segments.  Of two fingerprints that differ in at most
``bits`` bits, some segment differs in at most ``bits // segments``.  So every
fingerprint is filed under each of its segments, and looked up under all values
within that small distance of each.  What meets there is compared in full.

Fingerprints are filed once, however many documents share them.  A task returns
which fingerprints of a bucket hang together, not every pair of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hushflow.llm.components import least_reachable
from hushflow.llm.repeats import whole_groups
from hushflow.llm.texts import given_id, joined_on_doc, keyed, stored, text_bytes

_LANES = np.uint64(0x0101010101010101)


def _shingle_hashes(text: bytes, words: int) -> list[int]:
    found = text.lower().split()
    if not found:
        return []
    line, digest = b" ".join(found), xxhash.xxh64_intdigest
    stops = (np.cumsum([len(w) + 1 for w in found]) - 1).tolist()
    starts = [0, *(s + 1 for s in stops)]
    return [digest(line[a:b], 42) for a, b in zip(starts, stops[words - 1:] or stops[-1:], strict=False)]


def _majority(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each run of hashes a fingerprint: the bits set in over half of them.  Eight bits at a time are
    counted in the bytes of a word, 255 hashes at most, so that no count overflows."""
    out = np.zeros(len(sizes), np.uint64)
    some = np.flatnonzero(sizes)
    if not len(some):
        return out
    size = sizes[some]
    parts = -(-size // 255)
    first = np.cumsum(size) - size
    part = np.cumsum(parts) - parts
    at = np.repeat(first, parts) + 255 * (np.arange(parts.sum()) - np.repeat(part, parts))
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, at)
        counts = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), part)
        most = (2 * counts > size[:, None]).astype(np.uint64)
        out[some] |= (most << (np.arange(8, dtype=np.uint64) * np.uint64(8) + np.uint64(bit))).sum(1, dtype=np.uint64)
    return out


def _fingerprints(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, at = text_bytes(batch.column("text"))
        prints, hashes, sizes = [], [], []
        for k in range(batch.num_rows):
            found = _shingle_hashes(data[at[k]:at[k + 1]].tobytes(), words)
            hashes.append(np.array(found, np.uint64)), sizes.append(len(found))
            if k + 1 == batch.num_rows or k % 500 == 499:
                prints.append(_majority(np.concatenate(hashes), np.array(sizes)))
                hashes, sizes = [], []
        if prints:
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(np.concatenate(prints).view(np.int64))], ["doc", "print"])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``doc`` and ``print``, the SimHash of the text's shingles of ``words`` words, for documents given as ``doc, text``."""
    return docs.mapInArrow(lambda b: _fingerprints(b, words), "doc long, print long")


def _segments(count: int) -> list[tuple[int, int]]:
    """Where each segment starts, and its width."""
    edges = [64 * k // count for k in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:], strict=False)]


FILED = "bucket long, asks int, print long, doc long"


def _file(batches: Iterator[pa.RecordBatch], bits: int, segments: int) -> Iterator[pa.RecordBatch]:
    """Each fingerprint under its segments' own values (``asks`` 0) and, to ask for others, nearby values.
    Two values differ in bits that one has and the other lacks: at ``far`` such bits each clears its own."""
    far = bits // segments
    for batch in batches:
        prints, doc = batch.column("print").to_numpy().view(np.uint64), batch.column("doc").to_numpy()
        for k, (start, width) in enumerate(_segments(segments)):
            value = (prints >> np.uint64(start)) & np.uint64((1 << width) - 1)
            tag = np.uint64(k << 56)
            yield _filed(value | tag, 0, prints, doc)
            for n in range(1, far + 1):
                for flips in combinations(range(width), n):
                    mask = np.uint64(sum(1 << b for b in flips))
                    # of a pair that differs in one bit, only the side that has it asks
                    who = (value & mask) != 0 if n == 1 else np.ones(len(value), bool)
                    if who.any():
                        yield _filed((value[who] ^ mask) | tag, 1, prints[who], doc[who])


def _filed(bucket: np.ndarray, asks: int, prints: np.ndarray, doc: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(bucket.view(np.int64)), pa.array(np.full(len(doc), asks, np.int32)),
                                       pa.array(prints.view(np.int64)), pa.array(doc)], ["bucket", "asks", "print", "doc"])


def _together(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same ids as the pairs ``a, b`` do, at most one for each id."""
    names, where = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = where[:len(a)], where[len(a):]
    least = np.arange(len(names))
    while True:
        low = np.minimum(least[a], least[b])
        new = least.copy()
        for side in (a, b):
            np.minimum.at(new, least[side], low)
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == least).all():
            break
        least = new
    moved = least != np.arange(len(names))
    return names[moved], names[least[moved]]


def _meet(batches: Iterator[pa.RecordBatch], bits: int, pairs: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Compare what was filed in each bucket; rows come sorted by bucket, and those that don't ask first."""
    held = None
    for table, crowded in whole_groups(batches, "bucket", 200_000):
        bucket, asks, doc = (table.column(c).to_numpy() for c in ("bucket", "asks", "doc"))
        prints = table.column("print").to_numpy().view(np.uint64)
        filed = np.flatnonzero(asks == 0)
        if crowded:  # one bucket in parts: all that is filed in it stays in memory, 16 bytes each
            if held is None or held[0] != bucket[0]:
                held = bucket[0], prints[:0], doc[:0]
            held = bucket[0], np.concatenate([held[1], prints[filed]]), np.concatenate([held[2], doc[filed]])
            to_print, to_doc, first, count = held[1], held[2], np.zeros(len(doc), np.int64), np.full(len(doc), len(held[2]))
        else:
            to_print, to_doc = prints[filed], doc[filed]
            first = np.searchsorted(bucket[filed], bucket)
            count = np.searchsorted(bucket[filed], bucket, "right") - first
        some = np.flatnonzero(count > (asks == 0))
        edge = np.cumsum(count[some])
        low = 0
        while low < len(some):
            high = max(low + 1, int(np.searchsorted(edge, (edge[low - 1] if low else 0) + pairs)))
            who = some[low:high]
            n = count[who]
            left = np.repeat(who, n)
            right = np.repeat(first[who], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            near = np.bitwise_count(prints[left] ^ to_print[right]) <= bits
            a, b = doc[left[near]], to_doc[right[near]]
            apart = a != b
            if apart.any():
                a, b = _together(a[apart], b[apart])
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
            low = high


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, bits: int = 4, segments: int = 3) -> DataFrame:
    """For every document ``doc_id``, its ``fingerprint`` in hexadecimal digits and ``component_id``, the least id that
    it reaches over fingerprints that differ in ``bits`` bits at most.

    Shingles are ``words`` words in ASCII lower case, repeats included; a shorter text is one shingle.  A null text,
    or one without words, has fingerprint zero, which links like any other.

    ``segments`` doesn't change the result.  Fewer segments mean more look-ups but smaller buckets: 3 suit millions
    of different fingerprints, 2 billions.
    """
    prints = stored(fingerprints(keyed(docs, id_col, text_col), words), "fingerprints")
    different = prints.groupBy("print").agg(F.min("doc").alias("doc"))
    links = (different.mapInArrow(lambda b: _file(b, bits, segments), FILED)
             .repartition("bucket").sortWithinPartitions("bucket", "asks")
             .mapInArrow(lambda b: _meet(b, bits), "a long, b long"))
    least = least_reachable(links).select(F.col("a").alias("doc"), F.col("b").alias("least"))
    groups = joined_on_doc(different, least).select("print", F.coalesce("least", "doc").alias("least"))
    return prints.join(groups, "print").select(
        given_id().alias("doc_id"), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), given_id("least").alias("component_id"))
