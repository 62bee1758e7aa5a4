"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

Training follows the regularised leader with per-coordinate rates (FTRL-proximal).
Its L1 term leaves most weights at zero, so the model is a short list of features
that every task can hold.  A text's features are the distinct words, word pairs and
pairs with one word between that occur anywhere in it, and the distinct beginnings
of words, which stand for all endings of a word in inflected languages.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.llm.dealing import evenly_dealt
from cadastra.llm.words import ALPHANUMERIC, mix, text_slices, word_hashes

BITS = 22
#: Bytes that make the beginning of a word.
STEM = 5
#: Labelled rows that training looks at, at most about so many.
TRAINING_ROWS = 20_000
EPOCHS = 3


class Model(NamedTuple):
    features: np.ndarray
    weights: np.ndarray
    bias: float


def _features(texts: list[bytes]):
    """Text number and feature of every word, pair and skipping pair, kind by kind."""
    words, bounds = word_hashes(texts, ALPHANUMERIC)
    text = np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(bounds))
    shift = np.uint64(64 - BITS)
    yield text, (words >> shift).astype(np.int64)
    stems, _ = word_hashes(texts, ALPHANUMERIC, lead=STEM)
    yield text, (mix(stems + np.uint64(STEM)) >> shift).astype(np.int64)
    for gap in (1, 2):
        if len(words) > gap:
            same = text[gap:] == text[:-gap]
            pairs = mix(words[:-gap] * np.uint64(2 * gap + 1) + (words[gap:] ^ np.uint64(gap)))
            yield text[gap:][same], (pairs >> shift).astype(np.int64)[same]


def _distinct(parts) -> np.ndarray:
    """Distinct (text, feature) pairs, as one number each."""
    return np.unique(np.concatenate([(text << BITS) | feature for text, feature in parts]))


def fit_ftrl(rows: list[np.ndarray], labels: np.ndarray, alpha: float = 1.0, beta: float = 1.0, l1: float = 10.0,
             l2: float = 0.0) -> Model:
    """Weights for rows of feature numbers, visited in turn for each epoch."""
    size = (1 << BITS) + 1
    z, n, bias = np.zeros(size), np.zeros(size), size - 1
    shrunk = np.full(size, l1)
    shrunk[bias] = 0

    def weights(i):
        return -np.sign(z[i]) * np.maximum(np.abs(z[i]) - shrunk[i], 0) / ((beta + np.sqrt(n[i])) / alpha + l2)

    for _ in range(EPOCHS):
        for features, label in zip(rows, labels):
            i = np.append(features, bias)
            w = weights(i)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
            n[i] += g * g
    used = np.flatnonzero(np.abs(z[:-1]) > l1)
    return Model(used, weights(used), float(weights(np.array([bias]))[0]))


def train(labelled: DataFrame) -> Model:
    """Fit a model to ``text`` and ``toxic`` (0 or 1) of ``labelled``.

    At most about ``TRAINING_ROWS`` rows take part, chosen by a hash of their id and
    text, so that copies of a text are chosen one by one; fewer are all used.  They are read in many tasks and fitted in one.  Rows
    without a label are left out; without any row every text scores a half.
    """
    rows = labelled.filter("toxic IS NOT NULL").select("text", F.col("toxic").cast("double").alias("toxic"),
                                                       F.xxhash64("doc_id", "text").alias("at"))
    share = TRAINING_ROWS / max(1, rows.count())
    chosen = rows if share >= 1 else rows.filter(F.pmod("at", F.lit(1 << 20)) < int(share * (1 << 20)))

    def features(batches):
        for batch in batches:
            rows = []
            for texts in text_slices(batch.column("text")):
                pairs = _distinct(_features(texts))
                ends = np.searchsorted(pairs, np.arange(len(texts) + 1) << BITS)
                found = (pairs & ((1 << BITS) - 1)).astype(np.int32)
                rows += [found[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("at"), batch.column("toxic"), pa.array(rows, pa.binary())], ["at", "toxic", "features"])

    def fit(batches):
        table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if table is not None:
            model = fit_ftrl([np.frombuffer(x, np.int32) for x in table.column("features").to_pylist()], table.column("toxic").to_numpy())
            yield pa.RecordBatch.from_pydict({"features": [model.features.tolist()], "weights": [model.weights.tolist()], "bias": [model.bias]})

    model = (chosen.mapInArrow(features, "at bigint, toxic double, features binary").repartition(1).sortWithinPartitions("at", "toxic")
             .mapInArrow(fit, "features array<bigint>, weights array<double>, bias double").first())
    return Model(np.array(model[0], np.int64), np.array(model[1]), model[2]) if model else Model(np.empty(0, np.int64), np.empty(0), 0.0)


def score_texts(texts: list[bytes], model: Model, table: np.ndarray) -> np.ndarray:
    """Probability of each text to be toxic; ``table`` holds the model's weight of every feature."""
    hits = _distinct((text[known], feature[known]) for text, feature in _features(texts) for known in [table[feature] != 0])
    sums = np.bincount(hits >> BITS, weights=table[hits & ((1 << BITS) - 1)], minlength=len(texts))
    return 1 / (1 + np.exp(-np.clip(sums + model.bias, -35, 35)))


def with_scores(docs: DataFrame, model: Model) -> DataFrame:
    """``row`` (all columns of ``docs``) and its ``score`` from 0 to 1; null texts count as empty."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    def score(batches):
        model = shared.value
        table = np.zeros(1 << BITS, dtype=np.float32)
        table[model.features] = model.weights
        for batch in batches:
            scores = [score_texts(texts, model, table) for texts in text_slices(batch.column("row").field("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(np.concatenate([np.empty(0), *scores]))], ["row", "score"])

    rows = evenly_dealt(docs).select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return rows.mapInArrow(score, f"row {rows.schema['row'].dataType.simpleString()}, score double")


def remove_toxic(docs: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    return with_scores(docs, model).filter(F.col("score") < threshold).select("row.*")
