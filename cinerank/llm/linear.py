"""Linear text classifiers over hashed word features.

A document's features are the words it holds, their first letters (which related
words share) and their shapes (``aa!``, ``a*``), hashed to integers.  A model
keeps the features that tell its classes apart best; a document is scored by the
presence of those, so its length does not matter.
"""

from __future__ import annotations

import re
import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.bpe import distinct
from cinerank.llm.texts import binaries, id_and_text, map_columns

BUCKETS = 1 << 20
PREFIX = 4
LETTERS = re.compile(r"[^\W\d_]+")
SIGNS = re.compile(r"[^\w\s]")
#: Bytes of text that a task scores at once, and words whose columns a worker remembers.
PART, WORDS = 4 << 20, 200_000


def word_features(word: str) -> tuple[int, ...]:
    parts = LETTERS.findall(word.lower())
    names = {f"w {part}" for part in parts} | {f"p {part[:PREFIX]}" for part in parts
                                               if len(part) > PREFIX}
    if SIGNS.search(word):
        shape = re.sub(r"(.)\1+", r"\1\1", re.sub(r"\d+", "0", LETTERS.sub("a", word)))
        names.add("s " + shape[:12])
    return tuple(zlib.crc32(name.encode()) % BUCKETS for name in names)


def split_words(texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    return distinct(pc.ascii_split_whitespace(pc.fill_null(texts, "")))


def sample_features(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """``features`` (distinct, as 32-bit integers) of the documents in
    ``targets``, with all columns of ``targets``.

    ``targets`` must be bounded: it travels to every task and its features to
    the driver, where the model is fitted."""
    def columns(doc_id: pa.Array, text: pa.Array) -> list:
        codes, words, pieces = split_words(text)
        held = list(map(word_features, words))
        found = [np.fromiter({f for code in set(part.tolist()) for f in held[code]}, "<u4")
                 for part in np.split(codes, np.cumsum(pieces)[:-1])]
        return [doc_id, binaries(np.concatenate(found), np.array([len(f) for f in found]))]

    picked = id_and_text(docs).join(F.broadcast(targets.select("doc_id")), "doc_id", "left_semi")
    features = map_columns(picked, columns, {"doc_id": "long", "features": "binary"}, PART)
    return features.join(F.broadcast(targets), "doc_id")


def logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, the intercept last, by Newton's method.
    ``y`` may hold probabilities."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    weights = np.zeros(x.shape[1])
    ridge = np.full(len(weights), penalty)
    ridge[-1] = 1e-3
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + ridge * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def telling_features(features: list[np.ndarray], y: np.ndarray, most: int) -> np.ndarray:
    """The features whose presence goes with ``y`` far more or less often than
    chance explains, strongest first."""
    rows = np.repeat(np.arange(len(features)), [len(f) for f in features])
    flat = np.concatenate(features) if features else np.empty(0, np.int64)
    held = np.bincount(flat, minlength=BUCKETS)
    positive = np.bincount(flat, weights=y[rows], minlength=BUCKETS)
    share = y.mean() if len(y) else 0.0
    spread = np.sqrt(np.maximum(held * share * (1 - share), 1e-9))
    score = np.where(held >= 2, np.abs(positive - held * share) / (spread + 1), 0)
    best = np.argsort(-score, kind="stable")[:most]
    return best[score[best] > 2]


class Presence:
    """Turns texts into a matrix with one column per chosen feature."""

    def __init__(self, chosen: np.ndarray):
        self.column = {int(f): i for i, f in enumerate(chosen)}
        self.known: dict[str, tuple[int, ...]] = {}

    def columns_of(self, words: list[str]) -> list[tuple[int, ...]]:
        """Columns that each word switches on; remembered in the worker."""
        if len(self.known) > WORDS:
            self.known = {}
        for word in words:
            if word not in self.known:
                self.known[word] = tuple(self.column[f] for f in word_features(word)
                                         if f in self.column)
        return [self.known[word] for word in words]

    def of_features(self, features: list[np.ndarray]) -> np.ndarray:
        x = np.zeros((len(features), len(self.column)), np.float32)
        for row, held in enumerate(features):
            x[row, [self.column[f] for f in held.tolist() if f in self.column]] = 1
        return x

    def of_texts(self, texts: pa.Array) -> np.ndarray:
        codes, words, pieces = split_words(texts)
        columns = self.columns_of(words)
        size = np.fromiter(map(len, columns), np.int64, len(columns))
        flat = np.fromiter(chain.from_iterable(columns), np.int64, size.sum())
        x = np.zeros((len(texts), len(self.column)), np.float32)
        at = np.flatnonzero(size[codes])
        rows, codes = np.repeat(np.arange(len(texts)), pieces)[at], codes[at]
        # A word's columns stand in a row in ``flat``; each occurrence switches on all of them.
        more = size[codes]
        first = (np.cumsum(size) - size)[codes] - (np.cumsum(more) - more)
        x[np.repeat(rows, more), flat[np.repeat(first, more) + np.arange(more.sum())]] = 1
        return x


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))
