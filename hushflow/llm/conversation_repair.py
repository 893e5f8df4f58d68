"""Mending the structure of conversations: turns that are lost, doubled, empty, cut off or given to the wrong speaker.

A sound conversation is an optional system turn followed by pairs of a user's and an assistant's turn.  Each turn is
kept, given to the other speaker or deleted, and empty turns may be inserted; each edit has a price.  The cheapest
edits are found by iterative-deepening A*: depth-first searches under a growing bound on the price.  Edits are tried
in the order of their letters, so the first complete path is the answer, the least of equally cheap ones.  What a
failed search has learned about a state, the least that its rest must cost, is kept for the next search.

Turns come sorted, one conversation after the other.  A task holds a few bytes for each turn of one conversation;
texts pass through, so a conversation may be far larger than memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
ENDINGS = ".!?"
SPEAKERS = {"u": "user", "a": "assistant"}
DELETE, INSERT, KEEP, REROLE = "DIKR"
PRICES = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
UNENDED = 1  # what a truncated turn costs more, unless it is deleted

# Turns that a search looks ahead at most.  Longer conversations are solved from their end, part by part.
REACH = 48


def next_speaker(last: str) -> str:
    """Whose turn follows one whose role has the initial ``last``; none has spoken yet where it is empty."""
    return "a" if last == "u" else "u"


def _edits(turns: tuple[str, ...], place: int, last: str) -> Iterator[tuple[str, int, int, str]]:
    """Possible edits in the order of their letters: the letter, its price, and the place and last speaker after it."""
    due = next_speaker(last)
    turn = turns[place] if place < len(turns) else None
    if turn is not None:
        yield DELETE, PRICES[DELETE], place + 1, last
    yield INSERT, PRICES[INSERT], place, due
    if turn is not None and turn[1:] != "x":
        more = UNENDED if turn[1:] == "t" else 0
        if turn[0] == due or turn[0] == "s" and last == "":
            yield KEEP, PRICES[KEEP] + more, place + 1, turn[0]
        yield REROLE, PRICES[REROLE] + more, place + 1, due


def cheapest_edits(turns: tuple[str, ...]) -> tuple[int, str]:
    """The price and the letters of the cheapest edits, the least letters of several.

    A turn is the initial of its role, followed by ``x`` if it must be deleted or ``t`` if it is truncated.
    """
    n = len(turns)
    due = [0] * (n + 1)  # what the rest costs at least, whoever has spoken last
    least: dict[tuple[int, str], int] = {}
    solved: dict[tuple[int, str], tuple[str, int, str]] = {}

    def search(place: int, last: str, bound: int) -> int:
        """The least that the rest must cost; exact if it is within ``bound``."""
        state = place, last
        known = least.get(state, due[place])
        if state in solved or known > bound:
            return known
        if place == n and last in ("", "a"):
            return 0
        failed = None
        for letter, price, then, speaker in _edits(turns, place, last):
            cost = price + search(then, speaker, bound - price)
            if cost <= bound:
                least[state], solved[state] = cost, (letter, then, speaker)
                return cost
            failed = cost if failed is None else min(failed, cost)
        least[state] = failed
        return failed

    def deepen(place: int, last: str) -> int:
        bound = least.get((place, last), due[place])
        while (cost := search(place, last, bound)) > bound:
            bound = cost
        return cost

    for end in range(n, -1, -REACH):
        if end < n:
            due[end] = min(deepen(end, last) for last in ("", "s", "u", "a"))
        for k in range(end - 1, max(end - REACH, 0) - 1, -1):  # faults have their price in any case
            due[k] = due[k + 1] + (PRICES[DELETE] if turns[k][1:] == "x" else UNENDED if turns[k][1:] == "t" else 0)
    total, letters, state = deepen(0, ""), [], (0, "")
    while state in solved:
        letter, *then = solved[state]
        letters.append(letter)
        state = tuple(then)
    return total, "".join(letters)


_often = lru_cache(100_000)(cheapest_edits)

SUMMARY = ("conv long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


class _Conversation:
    """What is remembered of one conversation's turns."""

    def __init__(self, conv: int | None):
        self.conv, self.codes, self.seen, self.turns = conv, [], set(), [None, None, 0]

    def add(self, turn: int | None, role: str, text: str) -> None:
        first, last, count = self.turns
        if turn is not None and turn != last:  # turns come sorted
            self.turns = [turn if first is None else first, turn, count + 1]
        content = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        body = text.rstrip(SPACES)
        fault = "b" if not body else "d" if content in self.seen else "" if body[-1] in ENDINGS else "t"
        self.seen.add(content)
        self.codes.append((role[:1] or " ") + fault)

    def summary(self) -> tuple:
        faults = [c[1:] for c in self.codes]
        illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in pairwise(self.codes))
        turns = tuple(c[0] + ("x" if c[1:] in ("b", "d") else c[1:]) for c in self.codes)
        first, last, count = self.turns
        gaps = last - first + 1 - count if count else 0
        return (self.conv, gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal,
                *(_often if len(turns) <= REACH else cheapest_edits)(turns))


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string()}
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, (_, t) in zip(columns, fields, strict=True)], [f for f, _ in fields])


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now = None
    for batch in batches:
        done = []
        for conv, turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv", "turn", "role", "text")), strict=True):
            if now is None or now.conv != conv:
                if now is not None:
                    done.append(now.summary())
                now = _Conversation(conv)
            now.add(turn, role, text)
        yield _rows(done, SUMMARY)
    if now is not None:
        yield _rows([now.summary()], SUMMARY)


def _turns(conversations: DataFrame) -> DataFrame:
    blank = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
    return conversations.select(F.col("conv_id").cast("long").alias("conv"), F.col("turn").cast("long").alias("turn"), blank("role"), blank("text"))


def judge_conversations(conversations: DataFrame) -> DataFrame:
    """One row for each conversation: its faults and the cheapest edits that mend it.

    ``conversations`` has ``conv_id, turn, role, text``; other columns are ignored.  A null role or text counts as one
    space.  Turns are read in the order of ``turn``, null first; those that share a number, by role and text.

    Returns ``conv_id``; ``gaps``, turn numbers missing between the first and the last; ``blank``, ``duplicate`` and
    ``truncated`` turns, each counted under the first of these that holds; ``illegal`` neighbours, whose speakers can't
    follow each other; ``cost`` and ``audit``, the edits' price and letters: D(elete), I(nsert), K(eep), R(erole).
    """
    sorted_turns = _turns(conversations).repartition("conv").sortWithinPartitions("conv", "turn", "role", "text")
    return sorted_turns.mapInArrow(_judge, SUMMARY).withColumnRenamed("conv", "conv_id")


REPAIRED = "conv long, place long, role string, text string"


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that the edits leave.  Each conversation starts with the row that holds its edits."""
    letters, conv, last, place = "", None, "", 0
    for batch in batches:
        out = []
        for key, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv", "audit", "role", "text")), strict=True):
            if audit is not None:
                letters, conv, last, place, at = audit, key, "", 0, 0
            elif letters[at] == DELETE:
                at += 1
            else:
                last = role[:1] if letters[at] == KEEP else next_speaker(last)
                out.append((conv, place, role if letters[at] == KEEP else SPEAKERS[last], text))
                at, place = at + 1, place + 1
            while at < len(letters) and letters[at] == INSERT:  # before the next turn, or at the end
                last = next_speaker(last)
                out.append((conv, place, SPEAKERS[last], ""))
                at, place = at + 1, place + 1
        yield _rows(out, REPAIRED)


def _edited(conversations: DataFrame, judged: DataFrame) -> DataFrame:
    edits = judged.select(F.col("conv_id").alias("conv"), "audit", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"))
    turns = _turns(conversations).withColumn("audit", F.lit(None).cast("string"))
    return (edits.unionByName(turns).withColumn("edits", F.col("audit").isNull()).repartition("conv")
            .sortWithinPartitions("conv", "edits", "turn", "role", "text").drop("edits").mapInArrow(_apply, REPAIRED))


def repair_conversations(conversations: DataFrame, judged: DataFrame | None = None) -> DataFrame:
    """The mended conversations: ``conv_id, turn, role, text``, with turns numbered from 0.

    ``judged`` is the result of :func:`judge_conversations` for the same rows, where it is there already.
    Inserted turns have an empty text.  A conversation of which nothing is left has no rows.
    """
    return (_edited(conversations, judge_conversations(conversations) if judged is None else judged)
            .withColumnsRenamed({"conv": "conv_id", "place": "turn"}))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, running = None, None
    for batch in batches:
        done = []
        for key, place, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv", "place", "role", "text")), strict=True):
            if place == 0:
                if running is not None:
                    done.append((conv, running.hexdigest()))
                conv, running = key, hashlib.sha256()
            running.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield _rows(done, "conv long, sum string")
    if running is not None:
        yield _rows([(conv, running.hexdigest())], "conv long, sum string")


def repair_digests(conversations: DataFrame, judged: DataFrame) -> DataFrame:
    """``judged`` with ``repaired_sha256``: the SHA-256 of each mended conversation's ``role:text`` lines."""
    sums = _edited(conversations, judged).mapInArrow(_digest, "conv long, sum string")
    nothing = hashlib.sha256().hexdigest()
    return (judged.join(sums, judged["conv_id"].eqNullSafe(sums["conv"]), "left")
            .withColumn("repaired_sha256", F.coalesce("sum", F.lit(nothing))).drop("conv", "sum"))
