"""Counting the tokens of documents without moving their words.

A word's token count depends on the word alone, since no token of the
vocabulary holds a space after its beginning.  Counts are looked up in two
tiers: a table of the vocabulary's own whole words, the frequent ones in any
text, travels to every worker; other words are encoded once per worker and kept
there.  Nothing is shuffled.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.bpe import distinct
from cinerank.llm.texts import id_and_text, map_columns

SPACE = "▁"


class WordCounts:
    """Token counts of words under a SentencePiece BPE model."""

    #: Runs of spaces, and spaces at either end, are words or parts of words.
    UNEVEN = "^ |  | $"
    CUT = re.compile("(?<=[^ ]) ")

    def __init__(self, model: str, limit: int = 1_500_000):
        self.processor = sentencepiece.SentencePieceProcessor(model_file=model)
        pieces = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        words = [p[1:] for p in pieces if p[:1] == SPACE and SPACE not in p[1:] and p != SPACE]
        self.frequent = dict(zip(words, self.encode(words)))
        self.recent: dict[str, int] = {}
        self.limit = limit

    def encode(self, words: list[str]) -> list[int]:
        return [len(ids) if word else 1  # an empty word is the space before it
                for word, ids in zip(words, self.processor.encode(words, num_threads=1))]

    def lookup(self, words: list[str]) -> np.ndarray:
        if len(self.recent) > self.limit:
            self.recent = {}
        rare = [w for w in words if w not in self.frequent and w not in self.recent]
        self.recent.update(zip(rare, self.encode(rare)))
        tiers = self.frequent.get, self.recent.get
        return np.fromiter((tiers[0](w) or tiers[1](w) for w in words), np.int64, len(words))

    def count(self, texts: pa.Array) -> np.ndarray:
        texts = pc.fill_null(texts, "")
        uneven = pc.match_substring_regex(texts, self.UNEVEN).to_numpy(zero_copy_only=False)
        counts = np.zeros(len(texts), np.int64)
        codes, words, pieces = distinct(pc.split_pattern(texts.filter(pa.array(~uneven)), " "))
        before = np.concatenate([[0], np.cumsum(self.lookup(words)[codes])])
        counts[~uneven] = np.diff(before[np.cumsum(pieces)], prepend=0)
        for i in np.flatnonzero(uneven).tolist():
            counts[i] = self.lookup(self.CUT.split(texts[i].as_py())).sum()
        counts[pc.equal(texts, "").to_numpy(zero_copy_only=False)] = 0
        return counts


def token_counts(docs: DataFrame, model: str, limit: int) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more
    than ``limit`` tokens) of every row of ``docs``.  A null text is empty: no
    bytes, no tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(WordCounts(model))

    def columns(doc_id: pa.Array, text: pa.Array) -> list:
        size = pc.cast(pc.binary_length(pc.fill_null(text, "")), pa.int64())
        return [doc_id, size, shared.value.count(text)]

    counted = map_columns(id_and_text(docs), columns,
                          {"doc_id": "long", "n_bytes": "long", "n_tokens": "long"})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
