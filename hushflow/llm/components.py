"""Groups of linked ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hushflow.llm.texts import stored


def _least(edges: DataFrame) -> DataFrame:
    """Each id with the least id it is linked to or is itself.  Counted before rows move, so a much-linked id is no burden."""
    return edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def least_reachable(links: DataFrame, job: str = "components") -> DataFrame:
    """For every id in ``links`` (``a``, ``b``) that reaches a smaller one: ``a`` and the least that it reaches, ``b``.

    Each round hangs an id's larger neighbours, then its smaller ones, under the least of them, until nothing
    changes.  Rounds grow with the logarithm of the longest chain.  Every round is written to the shared folder.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), job)
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_least(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = stored(larger.where("a != b").distinct(), job)
        least = _least(larger)
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
        edges = stored(smaller.where("a != b").distinct(), job)
    return edges
