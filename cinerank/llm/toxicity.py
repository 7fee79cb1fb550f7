"""Toxicity by a chain of classifiers.

Categories are predicted one after the other.  Each model sees the words of a
document and the probabilities of the categories before it.  In training these
come from models that had not seen the document, so that a later model learns
how far to trust an earlier one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.linear import (PART, Presence, logistic, probability, sample_features,
                                 telling_features)
from cinerank.llm.texts import id_and_text, map_columns, slices

#: Label columns in the order in which they are predicted; the last one decides.
CATEGORIES = ["quality", "toxic"]


def labelled(labels: DataFrame, limit: int, categories: list[str] = CATEGORIES) -> DataFrame:
    """``doc_id`` and the 0/1 columns ``categories`` for up to ``limit`` labelled
    documents, chosen by a hash of the id.  An id with several labels has a
    category if one of them says so; rows with a null are left out."""
    return (labels.select(F.col("doc_id").cast("long").alias("doc_id"),
                          *[F.col(c).cast("int").alias(c) for c in categories])
            .dropna().groupBy("doc_id").agg(*[F.max(c).alias(c) for c in categories])
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))


class Chain:
    """Models of all categories in order, over shared features."""

    def __init__(self, presence: Presence, models: list[np.ndarray], categories: list[str]):
        self.presence, self.models, self.categories = presence, models, categories

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Probabilities, one column per category."""
        x = self.presence.of_texts(texts)
        for weights in self.models:
            x = np.hstack([x, probability(x, weights)[:, None]])
        return x[:, len(x[0]) - len(self.models):]


def fit_chain(examples: DataFrame, docs: DataFrame, categories: list[str] = CATEGORIES,
              folds: int = 3, most: int = 400) -> Chain:
    """Fit the chain on ``examples`` (``doc_id`` and one 0/1 column per
    category, a bounded table).  Without examples every probability is a half
    at most, so nothing is called toxic."""
    rows = sample_features(docs, examples).orderBy("doc_id").collect()
    features = [np.frombuffer(row.features, "<u4").astype(np.int64) for row in rows]
    y = np.array([[row[c] for c in categories] for row in rows], float).reshape(-1, len(categories))
    chosen = [telling_features(features, y[:, c], most // len(categories))
              for c in range(len(categories))]
    presence = Presence(np.unique(np.concatenate(chosen)))
    x, models = presence.of_features(features), []
    fold = np.arange(len(rows)) % folds
    for c in range(len(categories)):
        unseen = np.zeros(len(rows))
        for k in range(folds):
            unseen[fold == k] = probability(x[fold == k], logistic(x[fold != k], y[fold != k, c]))
        models.append(logistic(x, y[:, c]))
        x = np.hstack([x, unseen[:, None].astype(np.float32)])
    return Chain(presence, models, categories)


def toxicity(docs: DataFrame, chain: Chain, threshold: float = 0.5) -> DataFrame:
    """Probability of every category and ``is_toxic``, one row per row of
    ``docs``; a null text is scored as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def columns(doc_id: pa.Array, text: pa.Array) -> list:
        p = shared.value.predict(text).astype(float)
        return [doc_id, *p.T, p[:, -1] > threshold]

    return map_columns(id_and_text(docs), columns, {
        "doc_id": "long", **{f"{c}_probability": "double" for c in chain.categories},
        "is_toxic": "boolean"}, PART)


def drop_toxic(docs: DataFrame, chain: Chain, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that are not toxic, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def run(batches):
        for batch in batches:
            for part in slices(batch, PART) if batch.num_rows else []:
                yield part.filter(pa.array(shared.value.predict(part.column("text"))[:, -1] <= threshold))

    return docs.mapInArrow(run, docs.schema)
