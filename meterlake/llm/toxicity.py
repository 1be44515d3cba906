"""Toxicity by a chain of linear classifiers.

The chain holds one logistic model per category, in order. Each model sees the
words of a text and the probabilities that the earlier models gave it. While
training, those probabilities come from models that did not see the document
(out-of-fold), so a later model learns how reliable they are on new texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# At most about this many labelled documents, spread evenly over the labels'
# combinations, are gathered to fit the models. Scoring covers every document.
SAMPLE_ROWS = 6_000
FEATURES = 300
MIN_DOCUMENTS = 4
PREFIX = 4
FOLDS = 5
THRESHOLD = 0.5
EDGES = "".join(map(chr, range(33, 48))) + ":;<=>?@[\\]^_`{|}~"


def text_features(text: str | None) -> set[str]:
    """The lower-cased words of a text without punctuation around them, and the
    first letters of the longer ones with a star, which stand for inflected forms."""
    words = {w.strip(EDGES) for w in (text or "").lower().split()}
    words.discard("")
    return words | {w[:PREFIX] + "*" for w in words if len(w) > PREFIX}


@dataclass
class LinearModel:
    """Logistic model on the presence of features and on earlier categories."""

    weights: dict[str, float]
    earlier: list[float]
    bias: float


@dataclass
class Chain:
    categories: list[str]
    models: list[LinearModel] = field(default_factory=list)

    def probabilities(self, text: str | None) -> list[float]:
        found = text_features(text)
        chances: list[float] = []
        for model in self.models:
            known = model.weights.keys() & found
            score = model.bias + sum(model.weights[w] for w in sorted(known)) + sum(
                w * p for w, p in zip(model.earlier, chances))
            chances.append(float(1 / (1 + np.exp(-np.clip(score, -30, 30)))))
        return chances


def _fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 15) -> np.ndarray:
    """Weights, the bias last, by Newton's method with a ridge penalty."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - y) + ridge * w
        curve = np.maximum(p * (1 - p), 1e-6)
        step = np.linalg.solve((x * curve[:, None]).T @ x + np.diag(ridge), gradient)
        w -= step
        if np.abs(step).max() < 1e-3:
            break
    return w


def _select_features(found: list[np.ndarray], y: np.ndarray, n_words: int, most: int) -> np.ndarray:
    """The words whose presence tells most about the label (chi-squared), by number."""
    count, hits = np.zeros(n_words), np.zeros(n_words)
    for present, label in zip(found, y):
        count[present] += 1
        hits[present] += label
    expected = count * y.mean()
    score = (hits - expected) ** 2 / (expected * (1 - y.mean()) + 1e-9)
    score[count < MIN_DOCUMENTS] = -1
    best = np.argsort(-score, kind="stable")[:most]
    return best[score[best] >= 0]


def fit_chain(texts: Sequence[str | None], labels: pd.DataFrame, folds: int = FOLDS) -> Chain:
    """Fit one model per column of ``labels`` (0/1), in the columns' order.

    A category with a single value in the sample gets a constant model.
    """
    # Words are numbered as they come, in sorted order within a text, so reruns agree.
    numbers: dict[str, int] = {}
    found = [
        np.array([numbers.setdefault(w, len(numbers)) for w in sorted(text_features(t))], np.int32)
        for t in texts
    ]
    names = list(numbers)
    fold = np.arange(len(found)) % folds
    chain = Chain(list(labels.columns))
    earlier = np.zeros((len(found), 0))
    for name in labels.columns:
        y = labels[name].to_numpy(float)
        if len(y) == 0 or y.min() == y.max():
            bias = 0.0 if len(y) == 0 else (10.0 if y[0] else -10.0)
            if len(y) == 0:
                bias = -10.0
            chain.models.append(LinearModel({}, [0.0] * earlier.shape[1], bias))
            earlier = np.hstack([earlier, np.full((len(found), 1), 1 / (1 + np.exp(-bias)))])
            continue
        words = _select_features(found, y, len(numbers), FEATURES)
        place = np.full(len(numbers), -1)
        place[words] = np.arange(len(words))
        x = np.zeros((len(found), len(words)))
        for i, present in enumerate(found):
            column = place[present]
            x[i, column[column >= 0]] = 1
        x = np.hstack([x, earlier])
        out_of_fold = np.full(len(found), y.mean())
        for k in range(folds):
            train, test = fold != k, fold == k
            if test.any() and train.any():
                w = _fit_logistic(x[train], y[train])
                out_of_fold[test] = 1 / (1 + np.exp(-np.clip(x[test] @ w[:-1] + w[-1], -30, 30)))
        w = _fit_logistic(x, y)
        chain.models.append(LinearModel(
            {names[word]: float(w[i]) for i, word in enumerate(words)},
            w[len(words):-1].tolist(), float(w[-1])))
        earlier = np.hstack([earlier, out_of_fold[:, None]])
    return chain


def train_on(docs: DataFrame, labels: DataFrame, categories: Sequence[str],
             sample_rows: int = SAMPLE_ROWS) -> Chain:
    """Fit the chain on a bounded sample of the labelled documents.

    Each combination of labels gets an equal share of the bound; within it the
    documents are chosen by a hash of their id, so reruns agree. Rows with a
    null label or id are left out, and repeated labels of a document count once.
    """
    clean = (
        labels.select("doc_id", *[F.col(c).cast("int").alias(c) for c in categories])
        .dropna().groupBy("doc_id").agg(*[F.max(c).alias(c) for c in categories])
    )
    sizes = clean.groupBy(*categories).agg(F.count("*").alias("size"))
    share = sample_rows / max(1, sizes.count())
    chosen = clean.join(F.broadcast(sizes), list(categories)).where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("size") < share * 1_000_000)
    rows = (
        docs.select("doc_id", F.col("text").cast("string").alias("text"))
        .join(F.broadcast(chosen.drop("size")), "doc_id").toPandas()
        .sort_values(["doc_id", "text"], ignore_index=True)
    )
    return fit_chain(rows["text"].tolist(), rows[list(categories)])


def score(docs: DataFrame, chain: Chain, text_col: str = "text",
          out_col: str = "toxicity") -> DataFrame:
    """``docs`` with the chain's probabilities, a struct of one double per category.

    Null and empty texts are scored as texts without words. An existing column
    named ``out_col`` is replaced.
    """
    fields = ", ".join(f"`{c}`: double" for c in chain.categories)

    @F.arrow_udf(f"struct<{fields}>")
    def chances(texts: pa.Array) -> pa.Array:
        rows = np.array([chain.probabilities(t.as_py()) for t in texts], float)
        rows = rows.reshape(len(texts), len(chain.categories))
        return pa.StructArray.from_arrays(
            [pa.array(rows[:, i]) for i in range(rows.shape[1])], chain.categories)

    return docs.withColumn(out_col, chances(F.col(text_col).cast("string")))
