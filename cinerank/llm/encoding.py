"""Byte-level BPE encoding and decoding of whole documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cinerank.llm.bpe import ByteEncoder, Encoder, gather
from cinerank.llm.texts import binaries, id_and_text, map_columns

#: Tokens that are spelt out at once.
SLICE = 1_000_000


def encode(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Token ids of every document: ``doc_id``, ``ids`` (little-endian unsigned
    32-bit integers).

    One row per input row, repeated ids included; a null text counts as empty
    and gives no ids.  The encoder travels as one broadcast, a vocabulary of
    fixed size, and stays in a Python worker with the pieces it has met.
    """
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    def columns(doc_id: pa.Array, text: pa.Array) -> list:
        ids, size = shared.value.encode(text)
        return [doc_id, binaries(ids, size)]

    return map_columns(id_and_text(docs), columns, {"doc_id": "long", "ids": "binary"}, encoder.SLICE)


def decode_all(encoder: ByteEncoder, ids: np.ndarray, size: np.ndarray) -> pa.Array:
    """The texts of consecutive stretches of ids.  Bytes that are not UTF-8 are
    replaced, as when a token sequence was cut inside a character."""
    flat, start, length = encoder.table.spelling()
    ends, parts = np.cumsum(size), []
    edges = np.flatnonzero(np.diff(ends // SLICE)) + 1  # so that index arrays stay small
    for a, b in zip([0, *edges], [*edges, len(size)]):
        part = ids[ends[a] - size[a]:ends[b - 1]]
        spelt = np.concatenate([[0], np.cumsum(length[part])])
        parts.append(binaries(gather(flat, start[part], length[part]),
                              np.diff(spelt[ends[a:b] - ends[a] + size[a]], prepend=0)))
    texts = pa.concat_arrays(parts)
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([t.decode(errors="replace") for t in texts.to_pylist()], pa.string())


def encode_and_decode(docs: DataFrame, encoder: ByteEncoder) -> DataFrame:
    """``doc_id``, ``ids`` as in :func:`encode`, and ``decoded``: the text that
    the ids stand for, to prove that nothing was lost."""
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    def columns(doc_id: pa.Array, text: pa.Array) -> list:
        ids, size = shared.value.encode(text)
        return [doc_id, binaries(ids, size), decode_all(shared.value, ids, size)]

    return map_columns(id_and_text(docs), columns,
                       {"doc_id": "long", "ids": "binary", "decoded": "string"})
