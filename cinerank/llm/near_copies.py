"""Near duplicates by the Jaccard similarity of word n-grams.

Documents and n-grams form a sparse 0/1 matrix; the product with its transpose
counts the n-grams that two documents share.  The matrix is cut into blocks of
columns to find out which n-grams occur in several documents at all.  A document
with too many n-grams of its own cannot reach the wanted similarity with any
other and leaves.  The rest is cut into blocks of rows that share rare n-grams,
and each block pair is multiplied in one task, which keeps pairs within the
bound that their sizes set and returns how they hang together, never the pairs.

Equal n-gram sets count as one row.  Work on a group of near copies with
different texts grows with the square of its number of row blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.bpe import distinct
from cinerank.llm.components import components
from cinerank.llm.texts import binaries, id_and_text, map_columns
from cinerank.session import materialise

#: N-grams in a block of columns, and documents in a block of rows.
COLUMNS, ROWS = 1_000_000, 1024
#: Bytes of text that are cut into n-grams at once.
SLICE = 4 << 20
#: Odd multipliers that mix word hashes by place.
PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                   0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3],
                  np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of all texts in a row as 64-bit hashes, sorted
    within each text, and the number of each text.

    A to Z are lower-cased and words end at ASCII white space.  A text of fewer
    words than ``n`` has its whole sequence as one n-gram, an empty one none.
    """
    codes, words, pieces = distinct(pc.ascii_split_whitespace(pc.ascii_lower(
        pc.fill_null(texts, ""))))
    filled = np.fromiter(map(bool, words), bool, len(words))[codes]
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    word = np.concatenate([hashes[codes[filled]], np.zeros(n, np.uint64)])
    text = np.repeat(np.arange(len(texts)), pieces)[filled]
    count = np.bincount(text, minlength=len(texts))
    left = np.repeat(np.cumsum(count), count) - np.arange(len(text))  # words from here to the end
    first = left == count[text]
    gram = np.zeros(len(text), np.uint64)
    for place in range(n):
        gram += np.where(left > place, word[place:place + len(text)], np.uint64(place)) \
            * PLACES[place]
    whole = (left >= n) | first
    gram, text = mixed(gram[whole]), text[whole]
    order = np.argsort(gram, kind="stable")
    order = order[np.argsort(text[order], kind="stable")]
    gram, text = gram[order], text[order]
    new = np.ones(len(gram), bool)
    new[1:] = (gram[1:] != gram[:-1]) | (text[1:] != text[:-1])
    return gram[new], np.bincount(text[new], minlength=len(texts))


def set_keys(grams: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A 64-bit key of each set, whatever its order."""
    before = np.concatenate([[0], np.cumsum(size)])
    total = np.concatenate([[np.uint64(0)], np.cumsum(mixed(grams ^ PLACES[0]))])
    return mixed(total[before[1:]] - total[before[:-1]] + size.astype(np.uint64)).view(np.int64)


def least_overlap(size: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    """Shared n-grams that two sets need for a similarity of ``percent``."""
    return -(-percent * (size + other) // (100 + percent))


def column_blocks(docs: DataFrame, n: int, blocks: int) -> DataFrame:
    """The incidence matrix in blocks of columns: rows of ``column`` with the
    ``keys`` of sets, how many n-grams each has in the block (``counts``), and
    these (``grams``).

    In a large corpus most cells hold one n-gram of a set, so what stands beside
    it is kept short: a count is one byte, and more n-grams take several cells."""
    def columns(_: pa.Array, text: pa.Array) -> list:
        grams, size = shingle_sets(text, n)
        keys, kept = np.unique(set_keys(grams, size), return_index=True)
        row = np.repeat(np.arange(len(size)), size)
        only = np.isin(row, kept)
        grams, row = grams[only], row[only]
        block = (grams % np.uint64(blocks)).astype(np.int64)
        order = np.lexsort((row, block))
        grams, row, block = grams[order], row[order], block[order]
        run = np.flatnonzero(np.diff(block, prepend=-1) | np.diff(row, prepend=-1))
        inside = np.arange(len(row)) - np.repeat(run, np.diff(run, append=len(row)))
        start = np.flatnonzero(inside % 255 == 0)
        counts = np.diff(start, append=len(row)).astype(np.uint8)
        all_keys = np.empty(len(size), np.int64)
        all_keys[kept] = keys
        first = np.flatnonzero(np.diff(block[start], prepend=-1))
        cells = np.diff(first, append=len(start))
        return [block[start[first]], binaries(all_keys[row[start]], cells), binaries(counts, cells),
                binaries(grams, np.add.reduceat(counts, first, dtype=np.int64)
                         if len(first) else cells)]

    return map_columns(id_and_text(docs), columns, {
        "column": "long", "keys": "binary", "counts": "binary", "grams": "binary"}, SLICE)


def joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def shared_grams(blocks: int):
    """For a block of columns: the n-grams that several sets hold, dealt out to
    blocks of sets, with the number of sets that hold each."""
    def run(table: pa.Table) -> pa.Table:
        keys, counts = joined(table["keys"], "<i8"), joined(table["counts"], np.uint8)
        grams, row = joined(table["grams"], "<u8"), np.repeat(np.arange(len(keys)), counts)
        order = np.lexsort((keys[row], grams))
        grams, row = grams[order], row[order]
        new = np.ones(len(grams), bool)  # a set that several tasks have seen counts once
        new[1:] = (grams[1:] != grams[:-1]) | (keys[row[1:]] != keys[row[:-1]])
        grams, row = grams[new], row[new]
        start = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])[:len(grams)])
        held = np.diff(start, append=len(grams))
        held = np.repeat(held, held)
        grams, row, held = grams[held > 1], row[held > 1], held[held > 1]
        block = keys[row] % blocks
        order = np.argsort(block, kind="stable")
        first = np.flatnonzero(np.diff(block[order], prepend=-1))
        cells = np.diff(first, append=len(order))
        return pa.table({
            "block": block[order][first], "keys": binaries(keys[row[order]], cells),
            "grams": binaries(grams[order], cells),
            "held": binaries(held[order].astype("<u4"), cells)})
    return run


def able_rows(percent: int):
    """For a block of sets with their sizes: those that may have a partner, with
    their shared n-grams and the rare ones of which any partner must hold one."""
    def run(table: pa.Table, sizes: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({"key": pa.array([], pa.int64()), "size": pa.array([], pa.int64()),
                             "grams": pa.array([], pa.binary()), "rare": pa.array([], pa.list_(pa.int64()))})
        keys, grams, held = (joined(table[c], k) for c, k in (
            ("keys", "<i8"), ("grams", "<u8"), ("held", "<u4")))
        order = np.lexsort((grams, held, keys))
        keys, grams = keys[order], grams[order]
        start = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
        count = np.diff(start, append=len(keys))
        size = sizes["size"].take(pc.index_in(pa.array(keys[start]), value_set=sizes["key"])).to_numpy()
        # Of the rarest n-grams, so many may be missing in a partner, and no more.
        rare = size + (-percent * size) // 100 + 1 - (size - count)
        able = rare > 0
        ends = start + count
        return pa.table({
            "key": keys[start[able]], "size": size[able],
            "grams": pa.array([grams[a:b].tobytes() for a, b in zip(start[able], ends[able])],
                              pa.binary()),
            "rare": pa.array([grams[a:a + r].view(np.int64) for a, r in zip(start[able], rare[able])],
                             pa.list_(pa.int64()))})
    return run


def multiply(percent: int):
    """For a block of rows: the product with its transpose, cut at the bounds
    that the sizes set, as links from each row to the first of its component."""
    def run(table: pa.Table) -> pa.Table:
        keys, size = (table[c].to_numpy() for c in ("key", "size"))
        grams = table["grams"].to_pylist()
        m = len(keys)
        row = np.repeat(np.arange(m), [len(g) // 8 for g in grams])
        flat = np.frombuffer(b"".join(grams), "<u8")
        order = np.argsort(flat, kind="stable")
        row, flat = row[order], flat[order]
        column = np.cumsum(np.concatenate([[0], flat[1:] != flat[:-1]])[:len(flat)]).astype(np.int64)
        held = np.bincount(column) if len(column) else np.empty(0, np.int64)
        overlap = np.zeros((m, m), np.float32)
        dense = np.flatnonzero(held > 32)  # many rows: multiply; few: count pairs
        for part in np.array_split(dense, len(dense) // 1024 + 1):
            place = np.full(len(held), -1)
            place[part] = np.arange(len(part))
            at = place[column]
            block = np.zeros((m, len(part)), np.float32)
            block[row[at >= 0], at[at >= 0]] = 1
            overlap += block @ block.T
        few = held[column] <= 32 if len(column) else np.empty(0, bool)
        row, column = row[few], column[few]
        for step in range(1, 32):
            same = np.flatnonzero(column[step:] == column[:-step])
            if not len(same):
                break
            pair = row[same] * m + row[same + step]
            pairs, times = np.unique(pair, return_counts=True)
            overlap.ravel()[pairs] += times
            overlap.ravel()[pairs % m * m + pairs // m] += times
        linked = overlap >= least_overlap(size[:, None], size[None], percent)
        label = np.arange(m)
        while True:
            new = np.minimum(label, np.where(linked, label[None], m).min(1, initial=m))
            new = new[new]
            if (new == label).all():
                break
            label = new
        moved = np.flatnonzero(label != np.arange(m))
        return pa.table({"a": keys[moved], "b": keys[label[moved]]})
    return run


def linked_sets(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, the ``key`` of its set and the ``label`` of the
    sets that it is linked with, for every row of ``docs``."""
    def sets(doc_id: pa.Array, text: pa.Array) -> list:
        grams, size = shingle_sets(text, n)
        return [doc_id, size, set_keys(grams, size)]

    rows = materialise(map_columns(id_and_text(docs), sets, {
        "doc_id": "long", "n_shingles": "long", "key": "long"}, SLICE), "shingle_sets")
    blocks = 1 + (rows.agg(F.sum("n_shingles")).first()[0] or 0) // COLUMNS
    shared = (column_blocks(docs, n, blocks).groupBy("column")
              .applyInArrow(shared_grams(blocks),
                            "block long, keys binary, grams binary, held binary"))
    sizes = rows.filter("n_shingles > 0").groupBy("key").agg(F.max("n_shingles").alias("size"))
    able = materialise(shared.groupBy("block").cogroup(
        sizes.withColumn("block", F.pmod("key", F.lit(blocks))).groupBy("block")).applyInArrow(
        able_rows(percent), "key long, size long, grams binary, rare array<long>"), "able_sets")

    # Sets that share a rare n-gram, directly or through others, form a family.
    holds = able.select("key", F.explode("rare").alias("gram"))
    least = holds.groupBy("gram").agg(F.min("key").alias("b"), F.max("key").alias("_max"))
    families = components(holds.join(least.filter("b < _max"), "gram").select(
        F.col("key").alias("a"), "b").distinct())
    members = families.union(families.select("label", "label").distinct())
    count = members.groupBy("label").agg(F.count("*").alias("_members"))
    placed = (members.withColumnRenamed("node", "key").join(count, "label")
              .withColumn("parts", F.expr(f"(_members - 1) div {ROWS} + 1"))
              .withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts"))))
    units = 1 + able.count() // ROWS
    # Small families share a block of rows; a large one gets a task for each pair of its parts.
    other = F.explode(F.expr("sequence(0L, parts - 1)"))
    tasks = (placed.withColumn("other", other)
             .withColumn("family", F.when(F.col("parts") == 1, F.pmod(F.xxhash64("label"), F.lit(units)))
                         .otherwise(F.col("label")))
             .select("key", "family", "parts", F.least("part", "other").alias("i"),
                     F.greatest("part", "other").alias("j")))
    links = (tasks.join(able.drop("rare"), "key")
             .groupBy("family", F.expr("parts > 1").alias("large"), "i", "j")
             .applyInArrow(multiply(percent), "a long, b long"))
    label = components(links).withColumnRenamed("node", "key")
    return rows.join(label, "key", "left").withColumn(
        "label", F.when(F.col("n_shingles") > 0, F.coalesce("label", "key")))


def near_copies(docs: DataFrame, n: int = 4, percent: int = 85) -> DataFrame:
    """``n_shingles`` and ``component_id`` for every row of ``docs``.

    Two documents are linked when their sets of ``n``-word shingles have a
    Jaccard similarity of ``percent`` or more; ``component_id`` is the smallest
    ``doc_id`` that links lead to.  Texts without words are linked with nothing;
    rows with a null id have a component like others but never name it.
    """
    grouped = materialise(linked_sets(docs, n, percent), "linked_sets")
    # Written first, so that the join below can split a label that very many rows have.
    smallest = materialise(grouped.filter("label is not null").groupBy("label").agg(
        F.min("doc_id").alias("component_id")), "components")
    return grouped.join(smallest, "label", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each linked group, the one with the
    smallest id (a missing id comes last).

    Rows are told apart by their place, not by their id, so a text that only shares
    its id with another stays.  Texts without words are linked with nothing and stay.
    """
    tagged = materialise(docs.select(F.struct("*").alias("row"),
                                     F.monotonically_increasing_id().alias("place")), "tagged")
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "place")
    places = linked_sets(tagged.select(F.col("place").alias("doc_id"), "row.text"), n, percent)
    grouped = materialise(places.filter("label is not null").withColumnRenamed("doc_id", "place").join(
        tagged.select("place", "row.doc_id"), "place"), "linked_rows")
    kept = grouped.groupBy("label").agg(F.min(first).getField("place").alias("place"))
    extra = grouped.select("place").join(kept, "place", "left_anti")
    return tagged.join(extra, "place", "left_anti").select("row.*")
