"""Finding licence notices in texts, also where words were changed, added or left out.

Templates and texts are cut into overlapping runs of three words.  Winnowing keeps the
run with the least hash of every two neighbours, so a shared passage of four words
always shares a fingerprint.  An inverted index of the templates' fingerprints picks
candidates; each is aligned word by word within a band around the place of the match.
Words that tell a licence from its relatives must stand in the passage unchanged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hushflow.llm.license_texts import NOTICES
from hushflow.llm.texts import blocks, given_id, keyed, mixed, word_bounds, word_hashes

_RUN, _NEIGHBOURS = 3, 2
_LETTERS = np.array([b | 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)
_TELLING = regex.compile(r"\{([^{}]*)\}")
_WORD = regex.compile(rb"[0-9A-Za-z\x80-\xFF]+")


def winnowed(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of a row of word hashes, and the word where each begins."""
    if len(words) < _RUN:
        return words[:0], np.zeros(0, np.int64)
    runs = mixed(mixed(words[:-2], words[1:-1]), words[2:])
    if len(runs) < _NEIGHBOURS:
        return runs, np.arange(len(runs))
    at = np.unique(np.arange(len(runs) - 1) + (runs[1:] < runs[:-1]))
    return runs[at], at


def align(words: list, template: list, shift: int, band: int) -> tuple[int, int, int]:
    """The best local alignment with ``template[k]`` near ``words[k + shift]``: matched words, and where they start and stop.

    A match adds 2, a changed, added or missing word takes 1 away.  Cells further than ``band`` from the diagonal are left out.
    """
    best, before = (0, 0, 0, 0), {}
    for k, wanted in enumerate(template):
        row: dict[int, tuple] = {}
        for j in range(max(k + shift - band, 0), min(k + shift + band + 1, len(words))):
            score, hits, start = before.get(j - 1, (0, 0, j))
            if score <= 0:
                score, hits, start = 0, 0, j
            same = words[j] == wanted
            cell = (score + (2 if same else -1), hits + same, start)
            cell = max(cell, *((s - 1, h, b) for s, h, b in (before.get(j, cell), row.get(j - 1, cell))))
            if cell[0] > 0:
                row[j] = cell
                if same and (cell[0], cell[1]) > best[:2]:
                    best = (*cell, j + 1)
        before = row
    return best[1], best[2], best[3]


FOUND = "doc long, notices array<struct<license: string, coverage: double, start: int, stop: int>>"
_FOUND = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("stop", pa.int32())]))


def _line(words: list[bytes]) -> bytes:
    """Words with a space before and after each, so that one run of words can be looked for in another."""
    return b" %b " % b" ".join(words)


class Templates:
    def __init__(self, notices: tuple[tuple[str, tuple[str, ...]], ...]):
        self.names, self.words, self.telling, self.index = [], [], [], {}
        for name, texts in notices:
            for text in texts:
                (_, data, _, _), = blocks(pa.array([text]))
                data = _LETTERS[data]
                prints, at = winnowed(word_hashes(data, *word_bounds(data)))
                for p, k in zip(prints.tolist(), at.tolist(), strict=True):
                    self.index.setdefault(p, []).append((len(self.names), k))
                self.names.append(name), self.words.append(data.tobytes().split())
                self.telling.append([_line(run.encode().translate(_LETTERS.tobytes()).split()) for run in _TELLING.findall(text)])
        self.prints = np.array(sorted(self.index), np.uint64)

    def notices_in(self, text: bytes, hits: list[tuple[int, int]], least: float, band: int) -> list[dict]:
        """``hits`` are fingerprints and their words.  Of notices that overlap, the one with most matched words counts, less those it lacks."""
        places = [m.span() for m in _WORD.finditer(text)]
        words = [text[a:b].translate(_LETTERS.tobytes()) for a, b in places]
        line = _line(words)
        able = {t for t in {t for value, _ in hits for t, _ in self.index[value]} if all(run in line for run in self.telling[t])}
        near = Counter((t, (at - k) // (band + 1)) for value, at in hits for t, k in self.index[value] if t in able)
        tried, found = set(), []
        for value, at in hits:
            for t, k in self.index[value]:
                shift, size = at - k, len(self.words[t])
                place = shift // (band + 1)
                if t not in able or (t, place) in tried:
                    continue
                tried.add((t, place))
                # a long text shares many fingerprints, so that a phrase in common is no reason to align all of it
                if sum(near[t, place + d] for d in range(-2, 3)) < size // 100 * 5:
                    continue
                count, start, stop = align(words, self.words[t], shift, 2 * band)
                if count >= least * size and all(run in _line(words[start:stop]) for run in self.telling[t]):
                    found.append((2 * count - size, count / size, start, stop, self.names[t]))
        kept: list[tuple] = []
        for f in sorted(found, key=lambda f: (-f[0], -f[1], f[2], f[4])):
            if all(f[3] <= k[2] or k[3] <= f[2] for k in kept):
                kept.append(f)
        return [{"license": n, "coverage": c, "start": places[a][0], "stop": places[b - 1][1]} for _, c, a, b, n in sorted(kept, key=lambda k: k[2])]


@cache
def _templates(notices: tuple) -> Templates:
    """Made once in each process: full texts take a while to index."""
    return Templates(notices)


def _scan(batches: Iterator[pa.RecordBatch], notices: tuple, least: float, band: int) -> Iterator[pa.RecordBatch]:
    templates = _templates(notices)
    for batch in batches:
        found: list[list] = [[] for _ in range(batch.num_rows)]
        for row, data, starts, ends in blocks(batch.column("text")):
            plain = _LETTERS[data]
            a, b = word_bounds(plain)
            prints, at = winnowed(word_hashes(plain, a, b))
            if not len(prints) or not len(templates.prints):
                continue
            near = np.minimum(np.searchsorted(templates.prints, prints), len(templates.prints) - 1)
            hit = np.flatnonzero(templates.prints[near] == prints)
            owner = np.searchsorted(starts, a[at[hit]], "right") - 1
            for k in np.unique(owner).tolist():
                mine, first = hit[owner == k], int(np.searchsorted(a, starts[k]))
                hits = list(zip(prints[mine].tolist(), (at[mine] - first).tolist(), strict=True))
                found[row + k] = templates.notices_in(data[starts[k]:ends[k]].tobytes(), hits, least, band)
        yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(found, _FOUND)], ["doc", "notices"])


def find_licenses(docs: DataFrame, notices: dict[str, list[str]] = NOTICES, id_col: str = "doc_id", text_col: str = "text",
                  least: float = 0.8, band: int = 4) -> DataFrame:
    """For every document ``doc_id``, ``n_notices`` and ``notices``: each with its ``license``, the share of the template's words
    that stand there in order (``coverage``, at least ``least``) and the byte offsets of the passage.

    ``notices`` has the templates of each licence.  One needs four words to be found; runs of words in braces must stand in the passage as they are.  Up to ``band`` words may be added or missing before a match is
    looked for anew.  Case and punctuation don't matter.  Null and empty texts have no notice.
    """
    given = tuple((name, tuple(texts)) for name, texts in notices.items())
    return (keyed(docs, id_col, text_col).mapInArrow(lambda b: _scan(b, given, least, band), FOUND)
            .select(given_id().alias("doc_id"), F.size("notices").alias("n_notices"), "notices"))
