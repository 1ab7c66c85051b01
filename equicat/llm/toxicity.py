"""Toxic documents by a chain of linear classifiers.

Each category of a label table gets a sparse logistic model over the words of a text. The
categories form a chain: every model also sees the probabilities of the categories before
it. In training these come from models that have not seen the document (out-of-fold), so
that later models learn how far earlier ones can be trusted on new text.

Models are fitted on a bounded number of labelled documents, drawn by hash. Only words that
differ between the labels beyond chance enter a model, and its penalty removes most of the
rest, so that a long clean text does not add up many small weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equicat.llm.near_duplicates import word_hashes
from equicat.session import stage

CATEGORIES = ("quality", "toxic")
SLICE_ROWS = 1000
FITTED_ROWS = 12_000
FOLDS = 3
STRAY = 15.0  # chi-squared statistic from which a word counts as telling
RARE = 5
PENALTY = 1e-5
REJECTED = 0.25
NEVER = -20.0  # the constant of a category without any labelled example
_words = regex.compile(r"[\p{L}\p{M}\p{N}]+").findall


def different_words(text: str | None) -> np.ndarray:
    """Hashes of the different lower-case words of a text."""
    words = set(_words((text or "").lower()))
    return np.sort(word_hashes(" ".join(words).encode())) if words else np.empty(0, np.uint64)


@dataclass
class Rows:
    """Documents as numbers of features, all in one array."""

    feature: np.ndarray
    owner: np.ndarray
    count: int

    def sums(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner, weights[self.feature], self.count)

    def of(self, keep: np.ndarray) -> Rows:
        number = np.cumsum(keep) - 1
        inside = keep[self.owner]
        return Rows(self.feature[inside], number[self.owner[inside]], int(keep.sum()))


def fit_logistic(rows: Rows, earlier: np.ndarray, label: np.ndarray, features: int, steps: int = 150) -> np.ndarray:
    """Weights of the features, of the earlier probabilities and of the constant, by
    accelerated proximal gradient steps. Every weight has a step of its own, so rare
    words are learned as fast as common ones."""
    n, extra = rows.count, np.column_stack([earlier, np.ones(rows.count)])
    share = np.full(n, 1 / max(1, n))
    size = share * (rows.sums(np.ones(features)) + extra.sum(axis=1))
    step = 4 / (np.concatenate([np.bincount(rows.feature, size[rows.owner], features), size @ extra]) + 1e-12)
    step[:features][np.bincount(rows.feature, minlength=features) == 0] = 0
    w, t = np.zeros(features + extra.shape[1]), 1.0
    if not label.any():
        w[-1] = NEVER
        return w
    ahead = w
    for _ in range(steps):
        off = share * (sigmoid(rows.sums(ahead[:features]) + extra @ ahead[features:]) - label)
        slope = np.concatenate([np.bincount(rows.feature, off[rows.owner], features), off @ extra])
        new = ahead - step * slope
        new[:features] = np.sign(new[:features]) * np.maximum(np.abs(new[:features]) - step[:features] * PENALTY, 0)
        t, before = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        ahead, w = new + (before - 1) / t * (new - w), new
    return w


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


@dataclass
class Chain:
    categories: tuple[str, ...]
    words: np.ndarray  # hashes of the telling words, rising
    weights: list[np.ndarray]  # by category: of the words, of earlier probabilities, of the constant

    def probabilities(self, texts: list[np.ndarray]) -> np.ndarray:
        """One row for each text, given as hashes of its words."""
        rows = numbered(texts, self.words)
        known = np.zeros((rows.count, 0))
        for w in self.weights:
            own, constant = w[: len(self.words)], np.ones((rows.count, 1))
            known = np.hstack([known, sigmoid(rows.sums(own) + np.hstack([known, constant]) @ w[len(self.words) :])[:, None]])
        return known


def numbered(texts: list[np.ndarray], words: np.ndarray) -> Rows:
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    word = np.concatenate([*texts, np.empty(0, np.uint64)]).astype(np.uint64)
    at = np.minimum(np.searchsorted(words, word), max(0, len(words) - 1))
    known = words[at] == word if len(words) else np.zeros(len(word), bool)
    return Rows(at[known], owner[known], len(texts))


def telling_words(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Words whose share of documents differs between the two values of a label."""
    if not texts:
        return np.empty(0, np.uint64)
    words, at = np.unique(np.concatenate([*texts, np.empty(0, np.uint64)]), return_inverse=True)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    there, n, keep = np.bincount(at, minlength=len(words)), len(texts), np.zeros(len(words), bool)
    for label in labels.T:
        marked = np.bincount(at, label[owner], len(words))
        expected = there * label.mean()
        spread = expected * (1 - label.mean()) * (1 - there / n)
        keep |= (marked - expected) ** 2 > STRAY * np.maximum(spread, 1e-9)
    return words[keep & (there >= RARE)]


def fit_chain(texts: list[np.ndarray], labels: np.ndarray, categories: tuple[str, ...]) -> Chain:
    words = telling_words(texts, labels)
    rows = numbered(texts, words)
    fold = np.arange(len(texts)) % FOLDS
    earlier, weights = np.zeros((len(texts), 0)), []
    for label in labels.T:
        unseen = np.zeros(len(texts))
        for k in range(FOLDS):
            inside = fold != k
            w = fit_logistic(rows.of(inside), earlier[inside], label[inside], len(words))
            extra = np.column_stack([earlier, np.ones(len(texts))]) @ w[len(words) :]
            unseen[~inside] = sigmoid(rows.sums(w[: len(words)]) + extra)[~inside]
        weights.append(fit_logistic(rows, earlier, label, len(words)))
        earlier = np.column_stack([earlier, unseen])
    return Chain(categories, words, weights)


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, categories: tuple[str, ...] = CATEGORIES, rows: int = FITTED_ROWS,
    key: str = "doc_id", text: str = "text",
) -> Chain:
    """Fit the chain on at most ``rows`` documents that have a label for every
    category. ``labels`` holds 0 or 1 per category; the order of ``categories`` is the
    order of the chain. Labels that are null or belong to no document are not used;
    in a category without any labelled example no document is found."""
    whole = labels.select(F.col(key).alias("doc_id"), *[F.col(c).cast("int").alias(f"label_{i}") for i, c in enumerate(categories)])
    names = whole.columns[1:]
    drawn = whole.dropna().dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(words=[different_words(t).tobytes() for t in frame["text"]]).drop(columns="text")

    types = ", ".join(f"{n} int" for n in names)
    texts = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    joined = texts.join(F.broadcast(stage(drawn, "drawn-labels")), "doc_id")  # at most ``rows`` rows
    found = joined.select("doc_id", *names, "text").mapInPandas(words, f"doc_id {texts.schema[0].dataType.simpleString()}, {types}, words binary")
    fitted = found.toPandas().sort_values("doc_id")
    return fit_chain([np.frombuffer(w, np.uint64) for w in fitted["words"]], fitted[names].to_numpy(dtype=float).reshape(-1, len(names)), categories)


def score_toxicity(docs: DataFrame, chain: Chain, text: str = "text", to: str = "toxicity") -> DataFrame:
    """Add the probability of each category as the struct ``to``. A null or empty
    text is scored by the constants of the models alone."""

    @F.arrow_udf(", ".join(f"`{c}` double" for c in chain.categories))
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for at in range(0, max(1, len(texts)), SLICE_ROWS):
                found = chain.probabilities([different_words(t) for t in texts.slice(at, SLICE_ROWS).to_pylist()])
                yield pa.StructArray.from_arrays([pa.array(column) for column in found.T], list(chain.categories))

    return docs.withColumn(to, score(F.col(text)))
