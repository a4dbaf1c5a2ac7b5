"""A text quality classifier from learned subword embeddings.

Every word and every run of three and of four bytes of a text is hashed to an embedding; the mean
of them goes through a softmax layer. A word that repeats the one before it has an embedding of its
own, whatever the word. Embeddings and output layer are learned together by stochastic gradient
descent in NumPy, on a bounded sample of labelled documents. For scoring, each embedding is first
multiplied with the output layer, so that a document costs one table lookup per feature.

Null and empty texts have no features; their score is the share of good documents among the labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policy_mart.llm.labelled import labelled_sample
from policy_mart.llm.words import NOT_BLANK, find_words, hash_words, row_blocks, utf8

TABLE_BITS = 16
RUNS = (3, 4)
#: One table for each length of byte runs, one for words, and one more place for repeated words.
PLACES = (len(RUNS) + 1 << TABLE_BITS) + 1
_STEP = 1 << 20


@dataclass
class QualityModel:
    """The weight of each hashed feature, averaged over a text's features and added to ``bias``."""

    weights: np.ndarray
    bias: float


def _run_places(data: np.ndarray, size: int, table: int) -> np.ndarray:
    """The hashed feature of the ``size`` bytes that start at each byte but the last ones."""
    count = max(0, len(data) - size + 1)
    keys = np.zeros(count, np.uint32)
    for offset in range(size):
        keys |= data[offset : offset + count].astype(np.uint32) << np.uint32(8 * offset)
    return (keys * np.uint32(2654435769) >> np.uint32(32 - TABLE_BITS)).astype(np.int64) + (table << TABLE_BITS)


def _word_places(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed feature of each word, and each row's border in them."""
    words = find_words(texts, NOT_BLANK)
    hashes = hash_words(words)
    places = (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64) + (len(RUNS) << TABLE_BITS)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (words.places()[1:] > 0)
    places[again] = PLACES - 1
    return places, words.first


def _sums(values: np.ndarray, borders: np.ndarray) -> np.ndarray:
    out = np.zeros(len(borders) - 1)
    full = np.flatnonzero(np.diff(borders))
    if len(full):
        out[full] = np.add.reduceat(values, borders[full], dtype=np.float64)
    return out


def score_texts(model: QualityModel, texts: pa.Array) -> np.ndarray:
    """The probability that each text is good."""
    data, borders = utf8(texts)
    lengths = np.diff(borders)
    places, first = _word_places(texts)
    total, count = _sums(model.weights[places], first), np.diff(first).astype(np.float64)
    for table, size in enumerate(RUNS):
        values = np.zeros(len(data), np.float32)
        for begin in range(0, len(data), _STEP):
            found = model.weights[_run_places(data[begin : begin + _STEP + size - 1], size, table)]
            values[begin : begin + len(found)] = found
        for back in range(1, size):
            values[(borders[1:] - back)[lengths >= back]] = 0
        total += _sums(values, borders)
        count += np.maximum(lengths - size + 1, 0)
    return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + model.bias, -500, 500)))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each sampled document's distinct features and the share of each."""
    for batch in batches:
        for row in range(len(batch)):
            text = batch.column("text")[row : row + 1]
            data, _ = utf8(text)
            counts = np.bincount(np.concatenate([_word_places(text)[0], *(_run_places(data, size, table) for table, size in enumerate(RUNS))]), minlength=PLACES)
            places = np.flatnonzero(counts)
            shares = (counts[places] / max(1, counts.sum())).astype(np.float32)
            columns = [batch.column("doc_id")[row : row + 1], batch.column("label")[row : row + 1], pa.array([places.astype(np.int32)], pa.list_(pa.int32())), pa.array([shares], pa.list_(pa.float32()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "label", "places", "shares"])


def _descend(labels: np.ndarray, places: list[np.ndarray], shares: list[np.ndarray], size: int, epochs: int, rate: float) -> tuple[np.ndarray, float]:
    """Learns the embeddings and the softmax layer; returns each feature's weight and the bias of class 1 against class 0."""
    random = np.random.default_rng(0)
    embeddings = random.uniform(-1 / size, 1 / size, (PLACES, size)).astype(np.float32)
    output, bias = np.zeros((2, size), np.float32), np.zeros(2, np.float32)
    steps = epochs * len(labels)
    for step, row in enumerate(np.concatenate([random.permutation(len(labels)) for _ in range(epochs)])):
        now = rate * (1 - step / steps)
        mean = shares[row] @ embeddings[places[row]]
        scores = output @ mean + bias
        error = np.exp(scores - scores.max())
        error /= error.sum()
        error[labels[row]] -= 1
        back = error @ output
        output -= now * np.outer(error, mean)
        bias -= now * error
        embeddings[places[row]] -= (now * len(places[row]) ** 0.5) * np.outer(shares[row], back)
    return embeddings @ (output[1] - output[0]), float(bias[1] - bias[0])


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 1500, size: int = 8, epochs: int = 6, rate: float = 1.0) -> QualityModel:
    """Learns from at most ``per_class`` documents of either label; the labels' overall shares set the prior."""
    sample, share = labelled_sample(docs, labels, label, per_class)
    table = sample.mapInArrow(_features, "doc_id bigint, label int, places array<int>, shares array<float>").toArrow().sort_by("doc_id")
    marks = table.column("label").to_numpy()
    share = float(np.clip(share, 1e-3, 1 - 1e-3))
    prior = np.log(share / (1 - share))
    if len(set(marks.tolist())) < 2:
        return QualityModel(np.zeros(PLACES, np.float32), prior)
    places, shares = ([row.values.to_numpy() for chunk in table.column(name).chunks for row in chunk] for name in ("places", "shares"))
    weights, bias = _descend(marks, places, shares, size, epochs, rate)
    sampled = marks.mean()
    return QualityModel(weights.astype(np.float32), bias + prior - np.log(sampled / (1 - sampled)))


def quality(model, text: Column | str) -> Column:
    """The score of a text column; ``model`` is a broadcast ``QualityModel``."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.concatenate([np.zeros(0), *(score_texts(model.value, texts[begin:end]) for begin, end in row_blocks(texts))]))

    return score(text)
