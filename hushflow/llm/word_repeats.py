"""Removing passages of words that stand in an earlier document.

Suffixes are dealt out by prefixes of varying length, so that each group fits in
memory: first by their anchor (``repeats``), then by as many more words as it takes.
Each group becomes a subtree, held as its sorted suffixes and the lengths of the
prefixes that neighbours share.  An internal node at the depth of a window or below
joins all places where a maximal repeat stands.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hushflow.llm.byte_repeats import span_lists
from hushflow.llm.repeats import Windows, repeated_spans, window_starts
from hushflow.llm.texts import given_id, joined_on_doc, keyed, text_bytes


def _by_prefix(words: np.ndarray, at: np.ndarray, group: np.ndarray, depth: int, fits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Suffixes in groups of at most ``fits`` that share a prefix, or all words down to ``depth``; alone ones go."""
    who, known = np.argsort(group, kind="stable"), 0
    group = group[who]
    while len(who):
        size = np.bincount(group)[group]
        small = (size <= fits) & (known > 0) if known < depth else np.ones(len(who), bool)
        small, who, group = small[size > 1], who[size > 1], group[size > 1]
        ready, names = who[small], group[small]
        cut = 0
        while cut < len(ready):  # as many whole groups as fit
            end = len(ready) if len(ready) - cut <= fits else int(np.searchsorted(names, names[cut + fits]))
            end = end if end > cut else int(np.searchsorted(names, names[cut], "right"))
            yield ready[cut:end], names[cut:end]
            cut = end
        who, group = who[~small], group[~small]
        if len(who):
            word = words[at[who] + known]
            order = np.lexsort((word, group))
            who, group, word = who[order], group[order], word[order]
            group = np.cumsum(np.r_[False, (np.diff(group) != 0) | (word[1:] != word[:-1])])
            known += 1


def deep_nodes(words: np.ndarray, at: np.ndarray, group: np.ndarray, depth: int, fits: int = 50_000) -> tuple[np.ndarray, np.ndarray]:
    """Leaves below the highest internal nodes at ``depth`` words or more, and the node of each, for the
    suffixes of ``words`` at ``at``.  A node joins suffixes of one ``group`` only."""
    leaves, nodes, count = [at[:0]], [at[:0]], 0
    for who, names in _by_prefix(words, at, group, depth, fits):
        rows = np.empty((len(who), depth + 1), ">u4")
        rows[:, 0] = np.cumsum(np.r_[False, np.diff(names) != 0])
        rows[:, 1:] = words[at[who][:, None] + np.arange(depth)]
        order = np.argsort(rows.view(f"S{4 * (depth + 1)}")[:, 0], kind="stable")
        rows, who = rows[order], who[order]
        differ = rows[1:] != rows[:-1]
        shared = np.where(differ.any(1), differ.argmax(1), depth + 1)
        node = np.cumsum(np.r_[False, shared <= depth])
        several = np.bincount(node)[node] > 1
        leaves.append(who[several]), nodes.append(node[several] + count)
        count += int(node[-1]) + 1
    return np.concatenate(leaves), np.concatenate(nodes)


def _repeated(length: int):
    def find(seed, doc, start, lead, units):
        data, at = text_bytes(units)
        words = np.frombuffer(data[at[0]:at[-1]].tobytes(), "<u4")
        which, place, begin, distance = window_starts(start, lead, np.diff(at) // 4, length)
        seeds = np.cumsum(np.r_[False, np.diff(seed) != 0])
        group = np.unique(seeds[which] * 256 + distance, return_inverse=True)[1]
        leaf, node = deep_nodes(words, place, group, length)
        doc, begin = doc[which[leaf]], begin[leaf]
        least = np.full(int(node.max(initial=-1)) + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, node, doc)
        again = doc != least[node]
        return doc[again], begin[again]
    return find


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, at = text_bytes(batch.column("text"))
        total, gone, kept = [], [], []
        for k, (start, stop) in enumerate(span_lists(batch)):
            words = data[at[k]:at[k + 1]].tobytes().split()
            total.append(len(words))
            if len(start):
                words = [w for a, b in zip([0, *stop.tolist()], [*start.tolist(), len(words)], strict=True) for w in words[a:b]]
            gone.append(total[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), pa.array(total, pa.int64()), pa.array(gone, pa.int64()),
             pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string()), pa.array(kept, pa.string())],
            ["doc", "n_words", "n_removed", "kept_sha256", "text"])


def remove_word_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Texts without the words that windows of ``length`` words cover which also start in a document with a smaller id.

    Returns ``doc_id, n_words, n_removed, kept_sha256, text``: the kept words joined by one space, and their
    SHA-256.  Words are separated by ASCII white space.  A null text has none.  A repeat inside one document stays.
    """
    docs = keyed(docs, id_col, text_col)
    spans = repeated_spans(docs, Windows(length, seed=8, words=True, within=False), _repeated(length), "word_repeats")
    return joined_on_doc(docs, spans).mapInArrow(_cut, "doc long, n_words long, n_removed long, kept_sha256 string, text string").select(
        given_id().alias("doc_id"), "n_words", "n_removed", "kept_sha256", "text")
