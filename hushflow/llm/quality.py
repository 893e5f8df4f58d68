"""Scoring texts for quality with a classifier learnt from labelled documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hushflow.llm.subwords import Recipe, scores, train
from hushflow.llm.texts import NO_ID, given_id, keyed

KEEP_FROM = 0.7


def held_out(doc: str = "doc_id"):
    """A quarter of all documents, told by their ids, from which no label is learnt."""
    return F.coalesce(F.crc32(F.col(doc).cast("string")) % 4 == 2, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", recipe: Recipe = Recipe()) -> DataFrame:
    """For every document the probability of label 1, judged by its whole text alone.

    Returns ``doc_id, held_out, score, predicted``; ``predicted`` is 1 from a score of 0.7.  Documents that are
    held out, and null labels, teach nothing.  A null text is empty; it gets the share of label 1 among the
    labelled.  With no label 1 to learn from, every score is 0; with no other label, it is 1.
    """
    labelled = labels.where(~held_out(id_col)).select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"),
                                                      F.col(label_col).cast("int").alias("label"))
    docs = keyed(docs, id_col, text_col)
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labelled, recipe))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model.value
        for batch in batches:
            good = scores(m, batch.column("text"))[:, m.classes.index("1")] if "1" in m.classes else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(good)], ["doc", "score"])

    return (docs.mapInArrow(score, "doc long, score double")
            .select(given_id().alias("doc_id"), "score")
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted")))
