"""A quality classifier that needs no labelled documents.

Rough heuristics vote good, bad or nothing on every document.  They overlap and
disagree, and expectation maximisation estimates from that how often each is
right.  The resulting probabilities are the training labels of a linear scorer
over hashed word features, which then scores every document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.linear import (PART, Presence, logistic, probability, sample_features,
                                 telling_features)
from cinerank.llm.texts import id_and_text, map_columns
from cinerank.session import materialise

MARKS = "#*$%&|<>{}[]\\^~=_"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def votes(text: str | None) -> list[int]:
    """The votes of all heuristics: 1 for good, -1 for bad, 0 for no opinion.

    Most can only tell that something is wrong; prose earns its good votes by
    varied words and by sentences of a usual length."""
    text = text or ""
    words = text.split()
    size, n = max(len(text), 1), max(len(words), 1)
    count = lambda signs: sum(map(text.count, signs))
    lines = [line for line in text.split("\n") if line.strip()]
    varied = len(set(words)) / n
    stops = count(".?") / n
    return [
        -1 if count(MARKS) > 0.02 * size else 0,
        -1 if count(CAPITALS) > 0.3 * size or count("!") > 0.02 * size else 0,
        -1 if n > 30 and varied < 0.3 else int(n > 20 and varied > 0.5),
        -1 if n > 60 and stops < 0.004 else int(n > 20 and stops < 0.2),
        -1 if not 2.5 < size / n < 14 else 0,
        -1 if 10 * len(set(lines)) < 7 * len(lines) else 0,
        -1 if sum(map(str.isalpha, words)) < 0.5 * n else int(n > 20)]


def estimate_accuracies(votes: np.ndarray, times: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that a document with these votes is good, for each distinct
    row of ``votes`` that occurs ``times`` times.

    Each labeller has its own rates of voting 1, 0 and -1 on good and on bad
    documents.  The first guess is the majority; the estimate then alternates
    between the rates and the probabilities until they settle.  Where nobody
    votes, only the overall share of good documents counts.
    """
    good = 1 / (1 + np.exp(-votes.sum(1) * 1.5))
    cast = np.stack([votes == v for v in (-1, 0, 1)], 2).astype(float)
    silent = ~votes.any(1)
    for _ in range(rounds):
        logs = []
        for p in (good, 1 - good):
            weight = p * times
            rates = (np.einsum("r,rlv->lv", weight, cast) + 1) / (weight.sum() + 3)
            prior = (weight.sum() + 1) / (times.sum() + 2)
            told = np.einsum("rlv,lv->r", cast, np.log(rates))
            logs.append(np.log(prior) + np.where(silent, 0, told))
        new = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -30, 30)))
        if np.abs(new - good).max(initial=0) < 1e-6:
            return new
        good = new
    return good


def quality_scores(docs: DataFrame, sample: int = 10_000, most: int = 400,
                   threshold: float = 0.5) -> DataFrame:
    """``vote_probability`` (from the heuristics), ``score`` (from the scorer)
    and ``kept`` for every row of ``docs``.

    The votes of all documents count in the estimate.  The scorer is fitted on
    ``sample`` documents chosen by a hash of their id.  Null and empty texts
    hold no features and get the score of a document without any; they are not
    kept.
    """
    spark = docs.sparkSession

    def vote(doc_id: pa.Array, text: pa.Array) -> list:
        return [doc_id, [" ".join(map(str, votes(t))) for t in text.to_pylist()]]

    voted = materialise(map_columns(id_and_text(docs), vote, {"doc_id": "long", "votes": "string"}, PART),
                        "quality_votes")
    patterns = voted.groupBy("votes").count().collect()  # at most three votes per labeller
    good = estimate_accuracies(
        np.array([p.votes.split() for p in patterns], int).reshape(-1, len(votes(""))),
        np.array([p["count"] for p in patterns], float))
    posterior = dict(zip((p.votes for p in patterns), good.tolist()))
    targets = spark.createDataFrame(
        [(row.doc_id, posterior[row.votes]) for row in
         voted.dropna().dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id")
         .limit(sample).collect()], "doc_id long, target double")
    rows = sample_features(docs, targets).orderBy("doc_id").collect()
    features = [np.frombuffer(row.features, "<u4").astype(np.int64) for row in rows]
    y = np.array([row.target for row in rows])
    presence = Presence(telling_features(features, y, most))
    shared = spark.sparkContext.broadcast((presence, logistic(presence.of_features(features), y)))

    def columns(doc_id: pa.Array, text: pa.Array) -> list:
        presence, weights = shared.value
        texts = text.to_pylist()
        score = probability(presence.of_texts(text), weights).astype(float)
        filled = np.array([bool(t and t.strip()) for t in texts])
        return [doc_id, [posterior[" ".join(map(str, votes(t)))] for t in texts], score,
                (score >= threshold) & filled]

    return map_columns(id_and_text(docs), columns, {
        "doc_id": "long", "vote_probability": "double", "score": "double", "kept": "boolean"}, PART)
