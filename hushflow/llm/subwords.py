"""A text classifier on hashed subwords.

Every word, every pair of neighbouring words and every run of 3 to 5 bytes inside
a word has a vector, found by its hash.  A text is the average of its vectors, and
a softmax over that average gives its classes.  All of it is trained together, by
stochastic gradient descent in numpy.  A word that follows itself counts as one
pair whatever the word, so that stuttering text can be learnt.

Because the average and the softmax's inputs are linear, a trained model is one
number for each hash and class.  Scoring adds these up over whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hushflow.llm.texts import SPACE, blocks, mixed, word_bounds, word_hashes

_BYTES = np.where(SPACE, 32, np.arange(256)).astype(np.uint32) * np.uint32(0x9E3779B1) ^ np.uint32(0x5BD1E995)


@dataclass(frozen=True)
class Recipe:
    """How a classifier is trained.  ``most_rows`` bounds the labelled texts it learns from."""

    most_rows: int = 8_000
    bits: int = 17
    sizes: tuple[int, ...] = (3, 4, 5)
    width: int = 8
    passes: int = 4
    rate: float = 20.0
    seed: int = 7


@dataclass(frozen=True)
class Model:
    classes: tuple
    weights: np.ndarray  # a row for each hash, a column for each class
    bias: np.ndarray
    sizes: tuple[int, ...]


def _features(data: np.ndarray, bits: int, sizes: tuple[int, ...]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the features of a run of texts, and where each begins."""
    a, b = word_bounds(data)
    words = word_hashes(data, a, b)
    shift = np.uint64(64 - bits)
    yield (words * np.uint64(0x9E3779B97F4A7C15)) >> shift, a
    if len(a) > 1:
        near = mixed(words[:-1], words[1:])
        near[words[:-1] == words[1:]] = 1
        yield (near * np.uint64(0xC2B2AE3D27D4EB4F)) >> shift, a[:-1]
    grams, inner = _BYTES[data], None
    space, step = SPACE[data], np.uint32(0x01000193)
    for n in range(2, max(sizes) + 1):
        grams = grams[:-1] * step
        grams += _BYTES[data[n - 1:]]
        if n > 2:
            here = ~space[1:len(grams) + 1]
            inner = here if n == 3 else inner[:len(grams)] & ~space[n - 2:len(grams) + n - 2]
        if n in sizes and len(grams):
            at = np.flatnonzero(inner)
            yield (grams[at] * np.uint32(0x85EBCA6B)) >> np.uint32(32 - bits), at


def scores(model: Model, column: pa.Array) -> np.ndarray:
    """The probability of each class for every text; a text without words has the classes' shares in training."""
    bits, out = len(model.weights).bit_length() - 1, np.zeros((len(column), len(model.classes)))
    if not model.classes:
        return out
    for row, data, starts, _ in blocks(column):
        total = np.zeros((len(starts), len(model.classes) + 1))
        for feature, at in _features(data, bits, model.sizes):
            # a pair of words that spans two texts starts in the first and is left out by its end
            edge = np.searchsorted(at, starts - 1)
            for k in range(len(model.classes)):
                sums = np.r_[0, np.cumsum(model.weights[:, k][feature], dtype=np.float64)]
                total[:, k] += np.diff(sums[np.r_[edge, len(at)]])
            total[:, -1] += np.diff(np.r_[edge, len(at)])
        z = total[:, :-1] / np.maximum(total[:, -1:], 1) + model.bias
        z = np.exp(z - z.max(1, keepdims=True))
        out[row:row + len(starts)] = z / z.sum(1, keepdims=True)
    return out


def fit(texts: pa.Array, labels: list, recipe: Recipe) -> Model:
    """Learn to tell ``labels`` from texts, in the order given."""
    classes = tuple(sorted(set(labels)))
    rng = np.random.default_rng(recipe.seed)
    rows = []
    for k in range(len(texts)):
        for _, data, _, _ in blocks(texts.slice(k, 1)):
            found = [f.astype(np.int64) for f, _ in _features(data, recipe.bits, recipe.sizes)]
            count = np.bincount(np.concatenate(found), minlength=1)
            used = np.flatnonzero(count)
            rows.append((used.astype(np.int32), (count[used] / max(count.sum(), 1)).astype(np.float32), classes.index(labels[k])))
    vectors = rng.normal(0, 0.1, (1 << recipe.bits, recipe.width)).astype(np.float32)
    out = rng.normal(0, 0.1, (len(classes), recipe.width)).astype(np.float32)
    share = np.bincount([r[2] for r in rows], minlength=len(classes)) / max(len(rows), 1)
    bias = np.log(share).astype(np.float32)
    steps, done = recipe.passes * len(rows), 0
    for _ in range(recipe.passes):
        for k in rng.permutation(len(rows)):
            used, share, label = rows[k]
            rate = recipe.rate * (1 - done / steps)
            done += 1
            if not len(used):
                continue
            mean = share @ vectors[used]
            z = out @ mean + bias
            p = np.exp(z - z.max())
            p /= p.sum()
            p[label] -= 1
            back = out.T @ p
            out -= (min(rate, 1.0) * p)[:, None] * mean
            bias -= min(rate, 1.0) * 0.01 * p
            vectors[used] -= (rate * share)[:, None] * back
    return Model(classes, (vectors @ out.T).astype(np.float32), bias, recipe.sizes)


def train(docs: DataFrame, labelled: DataFrame, recipe: Recipe) -> Model:
    """A model of ``labelled`` (``doc``, ``label``), whose texts stand in ``docs`` (``doc``, ``text``).

    It learns from the ``most_rows`` labelled documents whose ids hash lowest, so the sample doesn't depend
    on how rows are stored.  These ids are few enough to send to every task.
    """
    chosen = (labelled.where("doc is not null and label is not null")
              .orderBy(F.xxhash64("doc"), "doc", "label").limit(recipe.most_rows))
    texts = docs.join(F.broadcast(chosen), "doc").select("doc", F.col("label").cast("string").alias("label"), "text")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [b for b in batches if b.num_rows]
        if table:
            rows = pa.Table.from_batches(table)
            order = np.lexsort((rows["label"].to_numpy(), rows["doc"].to_numpy()))
            rows = rows.take(pa.array(order)).combine_chunks()
            model = fit(rows["text"].chunk(0), rows["label"].to_pylist(), recipe)
            yield pa.RecordBatch.from_pydict({"classes": [list(model.classes)], "weights": [model.weights.tobytes()], "bias": [model.bias.tolist()]})

    found = texts.repartition(1).mapInArrow(learn, "classes array<string>, weights binary, bias array<double>").collect()
    if not found:
        return Model((), np.zeros((1 << recipe.bits, 0), np.float32), np.zeros(0, np.float32), recipe.sizes)
    row = found[0]
    weights = np.frombuffer(row.weights, np.float32).reshape(-1, len(row.classes))
    return Model(tuple(row.classes), weights, np.array(row.bias, np.float32), recipe.sizes)
