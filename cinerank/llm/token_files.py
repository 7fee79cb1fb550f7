"""Token ids in directly addressable files.

A file is a Parquet table of segments.  Each segment holds the ids of
consecutive documents, split into eight-bit chunks: level 0 has the low chunk of
every id, level 1 the next chunk of the ids that need one, and so on.  A bitmap
per level marks the ids that continue, and a directory counts the marks before
each block of 512 bits, so any token is found by a few lookups, without
decoding the ones before it.  Parquet carries the segments because every store
that Spark reads holds it.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.llm.bpe import Encoder
from cinerank.llm.texts import id_and_text, map_columns

BLOCK = 512
COUNTS = np.array([bin(b).count("1") for b in range(256)], np.uint8)


def to_levels(ids: np.ndarray) -> list[tuple[bytes, bytes, bytes]]:
    """``(chunks, bitmap, directory)`` of each level; none for no ids."""
    levels = []
    while len(ids):
        more = ids >> 8 > 0
        marks = np.packbits(more, bitorder="little")
        marks = np.pad(marks, (0, -len(marks) % (BLOCK // 8)))
        blocks = COUNTS[marks].reshape(-1, BLOCK // 8).sum(1, dtype=np.uint32)
        before = np.cumsum(blocks, dtype=np.uint32) - blocks
        levels.append(((ids & 255).astype(np.uint8).tobytes(), marks.tobytes(),
                       before.astype("<u4").tobytes()))
        ids = ids[more] >> 8
    return levels


def read_tokens(levels: list[tuple[bytes, bytes, bytes]], at: np.ndarray) -> np.ndarray:
    """The ids at positions ``at`` of a segment, in any order."""
    ids = np.zeros(len(at), np.uint32)
    rows = np.arange(len(at))
    for depth, (chunks, bitmap, directory) in enumerate(levels):
        ids[rows] |= np.frombuffer(chunks, np.uint8)[at].astype(np.uint32) << (8 * depth)
        marks = np.frombuffer(bitmap, np.uint8)
        on = marks[at >> 3] >> (at & 7) & 1 > 0
        rows, at = rows[on], at[on]
        if not len(at):
            break
        # Marks before a position: whole blocks from the directory, then bytes, then bits.
        inner = COUNTS[marks].reshape(-1, BLOCK // 8) if len(at) * 8 > len(marks) else None
        block, byte = at // BLOCK, at // 8 % (BLOCK // 8)
        before = np.frombuffer(directory, "<u4")[block].astype(np.int64)
        if inner is None:  # few positions: count only in their own blocks
            inner = COUNTS[marks.reshape(-1, BLOCK // 8)[block]]
            block = np.arange(len(at))
        before += (np.cumsum(inner, axis=1, dtype=np.int64) - inner)[block, byte]
        at = before + COUNTS[marks[at >> 3] & ((1 << (at & 7)) - 1)]
    return ids


def write_token_files(docs: DataFrame, encoder: Encoder, end_id: int, path: str) -> None:
    """Write the ids of all documents, each closed by ``end_id``, to the new
    table ``path`` in ascending order of ``doc_id`` (null ids first, rows with
    the same id in order of their text)."""
    shared = docs.sparkSession.sparkContext.broadcast(encoder)
    written = {"partition": -1, "segment": 0}

    def columns(doc_id: pa.Array, text: pa.Array) -> list:
        part = TaskContext.get().partitionId()
        if written["partition"] != part:
            written.update(partition=part, segment=0)
        written["segment"] += 1
        ids, size = shared.value.encode(text)
        ends = np.cumsum(size)
        ids = np.insert(ids, ends, end_id)
        chunks, bitmaps, directories = zip(*to_levels(ids))
        return [[part], [written["segment"]], [len(ids)], [doc_id.to_pylist()],
                [(ends + np.arange(1, len(ends) + 1)).tolist()],
                [list(chunks)], [list(bitmaps)], [list(directories)]]

    ordered = id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    map_columns(ordered, columns,
                {"part": "long", "segment": "long", "n_tokens": "long", "doc_ids": "array<long>",
                 "ends": "array<long>", "chunks": "array<binary>", "bitmaps": "array<binary>",
                 "directories": "array<binary>"}).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read every document back: ``doc_id``, ``start`` (tokens of all documents
    before it), ``n_tokens`` and ``ids_crc32`` (over little-endian unsigned
    32-bit ids)."""
    segments = spark.read.parquet(path)

    def columns(part, segment, doc_ids, all_ends, *levels) -> list:
        out: list[list] = [[], [], [], [], [], []]
        for row in range(len(part)):
            ends = all_ends[row].as_py()
            held = list(zip(*(level[row].as_py() for level in levels)))
            starts = [0, *ends[:-1]]
            n = len(ends)
            for column, values in zip(out, ([part[row].as_py()] * n, [segment[row].as_py()] * n,
                                            doc_ids[row].as_py(), starts,
                                            np.diff(ends, prepend=0).tolist(), crcs(held, ends))):
                column.extend(values)
        return out

    read = map_columns(segments.select("part", "segment", "doc_ids", "ends", "chunks", "bitmaps",
                                       "directories"), columns,
                       {"_part": "long", "_segment": "long", "doc_id": "long", "_start": "long",
                        "n_tokens": "long", "ids_crc32": "long"})
    # One small row per segment of millions of tokens.
    before = F.sum("n_tokens").over(Window.orderBy("part", "segment")) - F.col("n_tokens")
    starts = segments.select(F.col("part").alias("_part"), F.col("segment").alias("_segment"),
                             before.alias("_before"))
    return (read.join(starts, ["_part", "_segment"])
            .select("doc_id", (F.col("_before") + F.col("_start")).alias("start"), "n_tokens",
                    "ids_crc32"))


def look_up_tokens(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """Single tokens from the files: ``doc_id, place, token_id`` for each distinct
    ``doc_id, place`` of ``wanted``, where ``place`` counts from 0 in its document.

    Only segments that hold a wanted token are opened, and only these tokens are put
    together. Places outside a document, unknown documents and nulls give no row;
    each of several documents with the same id gives one."""
    segments = spark.read.parquet(path)
    starts = F.concat(F.array(F.lit(0).cast("long")), F.slice("ends", F.lit(1), F.size("ends") - 1))
    held = (segments.select("part", "segment", "doc_ids", starts.alias("starts"), "ends")
            .select("part", "segment", F.inline(F.arrays_zip("doc_ids", "starts", "ends"))))
    at = F.col("starts") + F.col("place")
    found = (wanted.select(F.col("doc_id").alias("doc_ids"), F.col("place").cast("long").alias("place"))
             .distinct().join(held, "doc_ids")
             .filter((F.col("place") >= 0) & (at < F.col("ends")))
             # Tokens are asked for in stretches of a segment, so that no list grows without bound.
             .groupBy("part", "segment", F.shiftright(at, 16).alias("stretch"))
             .agg(F.collect_list(F.struct("doc_ids", "place", at.alias("at"))).alias("tokens")))

    def columns(doc_ids, places, ats, *levels) -> list:
        ids = [read_tokens(list(zip(*(level[row].as_py() for level in levels))), np.array(ats[row].as_py()))
               for row in range(len(ats))]
        return [doc_ids.flatten(), places.flatten(), np.concatenate(ids).astype(np.int64)]

    opened = found.join(segments.select("part", "segment", "chunks", "bitmaps", "directories"),
                        ["part", "segment"])
    return map_columns(opened.select("tokens.doc_ids", "tokens.place", "tokens.at", "chunks", "bitmaps",
                                     "directories"), columns,
                       {"doc_id": "long", "place": "long", "token_id": "long"})


def crcs(levels: list, ends: list[int]) -> list[int]:
    """Checksums of all documents of a segment, read in slices of whole documents."""
    found, first = [], 0
    while first < len(ends):
        begin = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, begin + (1 << 21), "right")))
        ids = read_tokens(levels, np.arange(begin, ends[last - 1])).astype("<u4")
        edges = [begin, *ends[first:last]]
        found += [zlib.crc32(ids[a - begin:b - begin]) for a, b in zip(edges, edges[1:])]
        first = last
    return found
