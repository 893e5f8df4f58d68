"""Mixing a corpus so that its domains have the wanted shares of tokens.

Texts seldom belong to one domain alone, and most aren't labelled.  A classifier of
labelled documents gives every text a probability for each domain.  Each document then
gets a rate, how often to read it.  The expected tokens of a domain are the sum of
rate, length and probability over all documents.  The rates, none below zero, match
the targets by least squares, and of all that do are the closest to reading all once.

Such rates follow from one number for each domain, its pull: a document's rate is 1
less the pulls of its domains, by probability.  Newton's method finds the pulls.  A
step needs only the domains' totals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hushflow.llm.subwords import Recipe, scores, train
from hushflow.llm.texts import NO_ID, SPACE, blocks, given_id, keyed, stored

DOMAINS = Recipe(most_rows=4_000, sizes=(3,), passes=3)


def _belonging(docs: DataFrame, labelled: DataFrame, domains: list[str], recipe: Recipe) -> DataFrame:
    """``doc``, the number of words and the probability of each domain; none for a domain without a label."""
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labelled, recipe))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model.value
        for batch in batches:
            found, shares = scores(m, batch.column("text")), np.zeros((batch.num_rows, len(domains)))
            for k, d in enumerate(domains):
                if d in m.classes:
                    shares[:, k] = found[:, m.classes.index(d)]
            words = np.zeros(batch.num_rows, np.int64)
            for row, data, starts, _ in blocks(batch.column("text")):
                begins = ~SPACE[data] & np.r_[True, SPACE[data[:-1]]]
                words[row:row + len(starts)] = np.add.reduceat(begins, starts - 1, dtype=np.int64)
            flat = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1) * len(domains), pa.int32()), pa.array(shares.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(words), flat], ["doc", "tokens", "shares"])

    return docs.mapInArrow(judge, "doc long, tokens long, shares array<double>")


def _rates(shares: np.ndarray, pull: np.ndarray) -> np.ndarray:
    return np.maximum(1 - shares @ pull, 0)


def _shares(batch: pa.RecordBatch, count: int) -> np.ndarray:
    return batch.column("shares").flatten().to_numpy().reshape(-1, count)


def _totals(known: DataFrame, pull: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """The domains' expected tokens, how they fall with each domain's pull, and the tokens times their squared rates."""
    count = len(pull)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count + 2, count))
        for batch in batches:
            shares, tokens = _shares(batch, count), batch.column("tokens").to_numpy()
            rates = _rates(shares, pull)
            total[0] += (tokens * rates) @ shares
            total[1:-1] += shares.T @ (shares * (tokens * (rates > 0))[:, None])
            total[-1, 0] += tokens @ rates**2
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    rows = known.mapInArrow(add, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    out = np.zeros((count + 2) * count)
    for r in rows:
        out[r.cell] = r.value
    out = out.reshape(count + 2, count)
    return out[0], out[1:-1], out[-1, 0]


def fit_rates(known: DataFrame, weights: dict[str, float], near: float = 1e-4, firm: float = 1e-7) -> tuple[np.ndarray, float]:
    """The pulls that give the rates for documents given as ``tokens`` and ``shares``, and the largest distance of a
    domain from its target, as a share of all targets.

    The targets add up to as many tokens as it takes to read the best-covered domain once, so mixing repeats
    scarce domains and doesn't thin out the others.  Steps go on until all domains are ``near`` their targets, or until no
    rates come closer.  ``firm`` is what staying close to a rate of 1 counts beside the targets.
    """
    weight = np.array(list(weights.values()), float)
    weight /= weight.sum()
    pull = np.zeros(len(weight))
    now, spread, squares = _totals(known, pull)
    have = now > 0
    target = weight * max((now[have] / np.maximum(weight[have], 1e-12) * (weight[have] > 0)).max(initial=0), 0)
    whole = max(target.sum(), 1e-12)
    held = firm * np.where(have, now, 1)  # a domain's error counts by its size
    # the pulls are where this convex function is least
    cost = lambda p, sq: sq / 2 + target[have] @ p[have] + held @ p**2 / 2
    while (np.abs(now - target)[have] > near * whole).any():
        slope = np.where(have, target - now + held * pull, 0)
        if np.abs(slope).max() <= 1e-9 * whole:
            break
        step, part = np.linalg.solve(spread + np.diag(held), slope), 1.0
        before = cost(pull, squares)
        while part > 1e-9:
            tried = pull - part * step
            found = _totals(known, tried)
            if cost(tried, found[2]) < before - 1e-4 * part * (slope @ step):
                break
            part /= 2
        else:
            break  # no better within the precision of the sums
        pull, (now, spread, squares) = tried, found
    return pull, float(np.abs(now - target).max() / whole)


def mix(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], id_col: str = "doc_id", text_col: str = "text",
        domain_col: str = "domain", recipe: Recipe = DOMAINS) -> DataFrame:
    """For every document ``doc_id``, ``n_tokens`` (words), its probability for each domain (``domains``, a map), its ``rate`` and
    ``missed``, the same in every row: by how much of all tokens the domain furthest from its target misses it.

    ``labelled`` has ids and their ``domain_col``.  ``weights`` are the wanted shares of tokens by domain; other domains are
    not learnt.  Without any labelled document, every rate is 1.  A null text has no tokens; its rate follows from the domains'
    shares in training.
    """
    docs, domains = keyed(docs, id_col, text_col), list(weights)
    labelled = labelled.where(F.col(domain_col).isin(domains)).select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"), F.col(domain_col).alias("label"))
    known = stored(_belonging(docs, labelled, domains, recipe), "domains")
    pull, missed = fit_rates(known, weights)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_rates(_shares(batch, len(domains)), pull))], [*batch.schema.names, "rate"])

    return known.mapInArrow(rate, "doc long, tokens long, shares array<double>, rate double").select(
        given_id().alias("doc_id"), F.col("tokens").alias("n_tokens"), F.map_from_arrays(F.array(*map(F.lit, domains)), "shares").alias("domains"), "rate",
        F.lit(missed).alias("missed"))


def copies(rate: str = "rate", doc: str = "doc_id"):
    """How often to read a document in one pass: the rate, rounded up or down by chance that depends on the id alone."""
    chance = F.pmod(F.xxhash64(F.col(doc), F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    return F.floor(F.col(rate) + chance).cast("int")
