"""Counting a text's tokens under a byte-pair vocabulary without making them.

A word starts as one symbol for each byte.  A heap holds its adjacent pairs by merge
rank and a linked list joins the symbols; the lowest pair is merged again and again.
Each merge takes one symbol away, so a word has as many tokens as bytes less merges.
Words recur, so a worker remembers the counts of those that it has seen.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hushflow.llm.texts import given_id, keyed

REMEMBERED_WORDS = 1_000_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: printable bytes stand for themselves,
    the others for the letters from U+0100 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(spare)) for b in range(256)]


class PairMerger(dict):
    """Tokens of each word, counted when first asked for."""

    def __init__(self, merges: list[tuple[str, str]], end: str):
        super().__init__()
        self.ranks = {tuple(pair): (rank, pair[0] + pair[1]) for rank, pair in reversed(list(enumerate(merges)))}
        self.letters, self.end = byte_letters(), end

    def __missing__(self, word: str) -> int:
        symbols = [self.letters[b] for b in word.encode()]
        symbols[-1] += self.end
        count = self.merge(symbols)
        if len(self) < REMEMBERED_WORDS:
            self[word] = count
        return count

    def merge(self, symbols: list[str]) -> int:
        """Merge ``symbols`` as far as the ranks go; returns how many are left."""
        ranks, left = self.ranks, len(symbols)
        after, before = list(range(1, left + 1)), list(range(-1, left - 1))
        heap = [(ranks[pair][0], k, pair) for k, pair in enumerate(zip(symbols, symbols[1:], strict=False)) if pair in ranks]
        heapify(heap)
        last = left
        while heap:
            _, k, pair = heappop(heap)
            n = after[k]
            if n >= last or symbols[k] != pair[0] or symbols[n] != pair[1]:
                continue  # one of the two has been merged since
            symbols[k], symbols[n] = ranks[pair][1], ""
            left -= 1
            after[k] = n = after[n]
            if n < last:
                before[n] = k
                if (pair := (symbols[k], symbols[n])) in ranks:
                    heappush(heap, (ranks[pair][0], k, pair))
            if (b := before[k]) >= 0 and (pair := (symbols[b], symbols[k])) in ranks:
                heappush(heap, (ranks[pair][0], b, pair))
        return left


class TokenCounter(dict):
    """Counts as the vocabulary's own library does: it lower-cases, splits into words, numbers and signs, and
    takes special strings inside a text as one token each.  No token and no step of this crosses white space,
    so what stands between white space is counted once and remembered."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        super().__init__()
        spec = json.loads(vocabulary)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        self.parts = regex.compile(split["pattern"]["Regex"])
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.split = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))))
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.merger = PairMerger(merges, model["end_of_word_suffix"] or "")
        self.normalizer = Tokenizer.from_str(vocabulary).normalizer

    def __missing__(self, piece: str) -> int:
        lowered = piece.lower() if piece.isascii() else self.normalizer.normalize_str(piece)
        count = sum(map(self.merger.__getitem__, self.parts.findall(lowered)))
        if len(self) < REMEMBERED_WORDS:
            self[piece] = count
        return count

    def count(self, text: str) -> int:
        if any(s in text for s in self.special):
            parts = self.split.split(text)
            return len(parts) - 1 + sum(map(self.count, parts))
        # Python also splits at these four controls, which aren't white space to the vocabulary
        pieces = regex.split(r"\s+", text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()
        return sum(map(self.__getitem__, pieces))


_counters: dict[str, TokenCounter] = {}


def _counter(vocabulary: str) -> TokenCounter:
    """One counter for each worker process, so that words stay known from task to task."""
    if vocabulary not in _counters:
        _counters.clear()
        _counters[vocabulary] = TokenCounter(vocabulary)
    return _counters[vocabulary]


def read_vocabulary(spark: SparkSession, path: str | None = None) -> str:
    """The text of a vocabulary file; by default the lower-casing word vocabulary in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    if os.path.exists(path):
        with open(path, encoding="utf-8") as f:
            return f.read()
    return spark.read.text(path, wholetext=True).first()[0]


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 2048) -> DataFrame:
    """For every document ``doc_id, n_bytes, n_tokens, over_limit``, over its whole text.

    ``vocabulary`` is the text of a tokenizer file with byte-level pairs and word ends.  A null text is empty and has no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array([len(t) if t.isascii() else len(t.encode()) for t in texts], pa.int64()),
                 pa.array([counter.count(t) for t in texts], pa.int64())], ["doc", "n_bytes", "n_tokens"])

    return (keyed(docs, id_col, text_col).mapInArrow(count, "doc long, n_bytes long, n_tokens long")
            .select(given_id().alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
