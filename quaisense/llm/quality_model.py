"""Judging the quality of documents by a classifier that learns from labelled ones.

A text is read as words and as marks between them.  Single ones and neighbours
are hashed to features, and a logistic regression gives each feature a weight.
It learns with follow-the-regularised-leader updates: one document at a time,
with a learning rate for every feature and a penalty that keeps the weights
sparse.  A document's score is one sparse dot product.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 20
SAMPLE = 20_000  # labelled documents to learn from, about: the bound for any corpus
UPDATES = 60_000  # documents shown to the learner, each as often as it takes
ACCEPTED = 0.3
FOLDS = 5

TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xFF]+|[^\s0-9A-Za-z\x80-\xFF]+")
REPEATED = 1  # stands for a word that equals the one before, whatever the word


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of a text in rising order, and their values.

    Values are damped counts, scaled to length one.  A text without words has no features.
    """
    tokens = np.fromiter(map(zlib.crc32, TOKEN.findall((text or "").encode())), np.uint64)
    if not len(tokens):
        return np.empty(0, np.int64), np.empty(0)
    tokens[1:][tokens[1:] == tokens[:-1]] = REPEATED
    pairs = tokens[1:] + tokens[:-1] * np.uint64(0x9E3779B97F4A7C15)
    hashed = np.concatenate([tokens, pairs]) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - BITS)
    found, counts = np.unique(hashed.astype(np.int64), return_counts=True)
    values = np.log1p(counts)
    return found, values / np.sqrt(values @ values)


@dataclass
class Learner:
    """Follow-the-regularised-leader logistic regression over hashed features."""

    rate: float = 0.5
    smoothing: float = 1.0
    l1: float = 0.02
    l2: float = 0.5

    def __post_init__(self):
        self.pull, self.seen = np.zeros((2, (1 << BITS) + 1))

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        pull = self.pull[at]
        strength = (self.smoothing + np.sqrt(self.seen[at])) / self.rate + self.l2
        return -np.sign(pull) * np.maximum(np.abs(pull) - self.l1, 0) / strength

    def learn(self, found: np.ndarray, values: np.ndarray, label: int) -> None:
        at, x = np.append(found, 1 << BITS), np.append(values, 1.0)  # the last weight is the bias
        w = self.weights(at)
        slope = (1 / (1 + np.exp(-(w @ x))) - label) * x
        before = np.sqrt(self.seen[at])
        self.seen[at] += slope**2
        self.pull[at] += slope - (np.sqrt(self.seen[at]) - before) / self.rate * w

    def fitted(self) -> np.ndarray:
        return self.weights(slice(None)).astype(np.float32)


def held_out(id: str = "doc_id") -> Column:
    """Whether a document stays out of the learning: one in FOLDS, by a hash of its id."""
    return F.crc32(F.coalesce(F.col(f"`{id}`").cast("string"), F.lit("")).cast("binary")) % FOLDS == 0


def train(
    docs: DataFrame,
    labels: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    sample: int = SAMPLE,
    updates: int = UPDATES,
    seed: int = 3,
) -> np.ndarray:
    """Weights of all features, and last the bias.

    Learns from about ``sample`` documents with a label of 0 or 1 that are not
    :func:`held_out`, chosen and ordered by a hash of the id.  One task learns;
    only the weights reach the Spark driver.  Without labels all weights are 0.
    """
    of = F.col(f"`{id}`")
    marked = labels.where(~held_out(id) & F.col(f"`{label}`").isin(0, 1))
    share = min(1.0, sample / max(1, marked.count()))
    order = F.xxhash64("id", F.lit(seed))
    chosen = marked.select(of.alias("id"), F.col(f"`{label}`").cast("int").alias("label")).where(F.pmod(order, F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = docs.select(of.alias("id"), F.col(f"`{text}`").alias("text")).join(chosen, "id")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [features(t) for t in batch["text"]]
            yield pd.DataFrame({"order": batch["order"], "label": batch["label"], "at": [a for a, _ in found], "value": [v for _, v in found]})

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = [row for batch in batches for row in zip(batch["at"], batch["value"], batch["label"])]
        learner, rng = Learner(), np.random.default_rng(seed)
        for _ in range(-(-updates // len(seen)) if seen else 0):
            for k in rng.permutation(len(seen)):
                learner.learn(*seen[k])
        yield pd.DataFrame({"weights": [learner.fitted()]})

    hashed = rows.select(order.alias("order"), "label", "text").mapInPandas(read, "order long, label int, at array<int>, value array<float>")
    fitted = hashed.repartition(1).sortWithinPartitions("order", "label", F.xxhash64("at")).mapInPandas(learn, "weights array<float>")
    found = fitted.first()
    return np.array(found[0] if found else Learner().fitted(), np.float64)


def score(docs: DataFrame, weights: np.ndarray, text: str = "text", accepted: float = ACCEPTED) -> DataFrame:
    """``docs`` with ``score``, the probability of label 1, and ``predicted``, 1 from ``accepted`` on.

    Null and empty texts get the score of the bias alone.  Texts are read
    whole, repeated rows get equal scores, and an empty table gives an empty result.
    """

    @F.pandas_udf("double")
    def judged(texts: pd.Series) -> pd.Series:
        found = [features(t) for t in texts]
        sums = np.array([weights[at] @ values for at, values in found]) + weights[-1]
        return pd.Series(1 / (1 + np.exp(-sums)))

    own = [F.col(f"`{c}`") for c in docs.columns if c not in ("score", "predicted")]
    scored = docs.select(*own, judged(F.col(f"`{text}`")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= accepted).cast("int"))
