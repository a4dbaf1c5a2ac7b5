"""A toxicity classifier that weighs pairs of terms: a factorization machine over hashed words.

A linear model adds up single words. Here every term also has a short vector, and the products of
these vectors say how much two terms mean together, such as an insult and whom it is aimed at. The
cost stays proportional to the number of terms. A text's terms are its distinct words of letters and
digits, A-Z read as a-z, wherever they stand in it, and the stems of longer words, because many
languages inflect and compound.

The model learns from a bounded sample of labelled documents. A term gets a weight and a vector if it is
clearly more or less frequent in toxic ones (by a chi-squared test), or if it is so together with
another term, however harmless each is alone. Null and empty texts have no terms; their score is the
bias alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policy_mart.llm.labelled import labelled_sample
from policy_mart.llm.words import ALPHANUMERIC, Words, find_words, hash_words, lists, row_blocks

#: Terms are hashed to so many bits; only those with a weight are stored.
TERM_BITS = 40
#: Bytes of a word that count as a stem.
STEMS = (5, 6, 7)
#: So many of the most frequent terms are also tested in pairs, which need so many times the evidence.
PAIRED_TERMS = 2000
PAIR_EVIDENCE = 3


@dataclass
class ToxicityModel:
    """``terms`` (sorted hashes) with a weight and a vector each."""

    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    bias: float


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed terms of each word, and its row."""
    words = find_words(texts, ALPHANUMERIC, lower=True)
    rows, sizes = words.rows(), words.ends - words.starts
    hashes, owners = [hash_words(words)], [rows]
    for size in STEMS:
        longer = np.flatnonzero(sizes > size)
        starts = words.starts[longer]
        hashes.append(hash_words(Words(words.data, starts, starts + size, words.first)) ^ np.uint64(size << 56))
        owners.append(rows[longer])
    return (np.concatenate(hashes) >> np.uint64(64 - TERM_BITS)).astype(np.int64), np.concatenate(owners)


def score_texts(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """The probability that each text is toxic."""
    terms, rows = _terms(texts)
    logits = np.full(len(texts), model.bias)
    if len(model.terms):
        slots = np.minimum(np.searchsorted(model.terms, terms), len(model.terms) - 1)
        known = model.terms[slots] == terms
        rows, slots = np.divmod(np.unique(rows[known] * len(model.terms) + slots[known]), len(model.terms))
        logits += np.bincount(rows, model.weights[slots], len(texts))
        for vector in model.vectors.T:
            values = vector[slots]
            logits += 0.5 * (np.bincount(rows, values, len(texts)) ** 2 - np.bincount(rows, values * values, len(texts)))
    return 1 / (1 + np.exp(-np.clip(logits, -500, 500)))


def _distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, end in row_blocks(batch.column("text")):
            terms, rows = _terms(batch.column("text")[begin:end])
            order = np.lexsort((terms, rows))
            terms, rows = terms[order], rows[order]
            fresh = np.ones(len(terms), bool)
            fresh[1:] = (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1])
            found = lists(terms[fresh], np.searchsorted(rows[fresh], np.arange(end - begin + 1)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id")[begin:end], batch.column("label")[begin:end], found], ["doc_id", "label", "terms"])


def _association(seen: np.ndarray, seen_toxic: np.ndarray, documents: int, toxic: int) -> np.ndarray:
    """The chi-squared statistic of each presence count against the label."""
    expected = seen * (toxic / documents)
    spread = expected * (1 - toxic / documents) * (1 - seen / documents)
    return np.where(spread > 0, (seen_toxic - expected) ** 2 / np.where(spread > 0, spread, 1), 0)


def _telling_terms(marks: np.ndarray, sizes: np.ndarray, which: np.ndarray, count: int, evidence: float) -> np.ndarray:
    """Which terms say something about the label, alone or with another; ``which`` has the terms of all documents in turn.

    Pairs are tested among the ``PAIRED_TERMS`` most frequent terms. There are many, so one needs more
    evidence than a single term, and more than its terms have alone.
    """
    seen, toxic = np.bincount(which, minlength=count), marks.sum()
    alone = _association(seen, np.bincount(which, np.repeat(marks, sizes), count), len(marks), toxic)
    telling = alone >= evidence
    common = np.argsort(-seen, kind="stable")[:PAIRED_TERMS]
    place = np.full(count, -1)
    place[common] = np.arange(len(common))
    has = np.zeros((len(marks), len(common)), np.float32)
    has[np.repeat(np.arange(len(marks)), sizes)[place[which] >= 0], place[which][place[which] >= 0]] = 1
    together = _association(has.T @ has, has[marks == 1].T @ has[marks == 1], len(marks), toxic)
    needed = np.maximum(PAIR_EVIDENCE * evidence, 2 * np.maximum(alone[common], alone[common][:, None]))
    telling[common[(together >= needed).any(axis=0)]] = True
    return telling


def _descend(labels: np.ndarray, features: list[np.ndarray], count: int, rank: int, epochs: int, rate: float, decay: float) -> tuple[np.ndarray, np.ndarray, float]:
    """Stochastic gradient descent with a step size for each term that shrinks with its past gradients."""
    random = np.random.default_rng(0)
    weights, vectors, bias = np.zeros(count), random.normal(0, 0.01, (count, rank)), 0.0
    weight_past, vector_past, bias_past = np.full(count, 1.0), np.full((count, rank), 1.0), 1.0
    for row in np.concatenate([random.permutation(len(labels)) for _ in range(epochs)]):
        at = features[row]
        mine = vectors[at]
        total = mine.sum(0)
        logit = bias + weights[at].sum() + 0.5 * (total @ total - (mine * mine).sum())
        error = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[row]
        bias_past += error * error
        bias -= rate * error / bias_past**0.5
        step = error + decay * weights[at]
        weight_past[at] += step * step
        weights[at] -= rate * step / weight_past[at] ** 0.5
        step = error * (total - mine) + decay * mine
        vector_past[at] += step * step
        vectors[at] -= 0.1 * rate * step / vector_past[at] ** 0.5
    return weights, vectors, bias


def train_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = 4000, evidence: float = 12, rank: int = 4, epochs: int = 8, rate: float = 0.3, decay: float = 0.002
) -> ToxicityModel:
    """Learns from at most ``per_class`` documents of either label; the labels' overall shares set the prior."""
    sample, share = labelled_sample(docs, labels, label, per_class)
    table = sample.mapInArrow(_distinct_terms, "doc_id bigint, label int, terms array<bigint>").toArrow().sort_by("doc_id")
    marks = table.column("label").to_numpy()
    share = float(np.clip(share, 1e-3, 1 - 1e-3))
    prior = float(np.log(share / (1 - share)))
    if len(set(marks.tolist())) < 2:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), np.zeros((0, rank)), prior)
    documents = [row.values.to_numpy() for chunk in table.column("terms").chunks for row in chunk]
    terms, which = np.unique(np.concatenate(documents), return_inverse=True)
    terms = terms[_telling_terms(marks, np.array([len(found) for found in documents]), which, len(terms), evidence)]
    features = [np.flatnonzero(np.isin(terms, found, assume_unique=True)) for found in documents]
    weights, vectors, bias = _descend(marks, features, len(terms), rank, epochs, rate, decay)
    sampled = marks.mean()
    return ToxicityModel(terms, weights, vectors, float(bias + prior - np.log(sampled / (1 - sampled))))


def toxicity(model, text: Column | str) -> Column:
    """The score of a text column; ``model`` is a broadcast ``ToxicityModel``."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.concatenate([np.zeros(0), *(score_texts(model.value, texts[begin:end]) for begin, end in row_blocks(texts))]))

    return score(text)
