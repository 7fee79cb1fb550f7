"""Ranked word search: the best documents for each of many queries.

The index holds one row per shard of some megabytes of text: its terms and, for
each, compressed blocks of postings with the highest word count and the shortest
document of the block.  These two bound the score that any document of a block
can get from a term.  A search leaves out most postings by such bounds:

* lists whose bounds together cannot lift a document into the best ``k`` are not
  essential; only documents of the other lists are candidates;
* a candidate is dropped as soon as the bounds of its blocks in the remaining
  lists cannot lift it there either, and only blocks with candidates are unpacked.

Each task carries its best documents from shard to shard; Spark merges the few
that every task returns.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.texts import binaries, id_and_text, map_columns
from cinerank.session import materialise

#: Bytes of text in a shard, documents in a block, and queries that travel at once.
SHARD, QUERIES = 4 << 20, 10_000
SPAN = 256
#: Stands for a missing document id, which comes last.
NO_ID = np.iinfo(np.int64).max
#: A to Z in lower case, digits and letters as they are, other ASCII as spaces.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32
              for b in range(256))
INDEX = {"n_docs": "long", "n_terms": "long", "terms": "array<string>", "held": "binary",
         "ids": "binary", "lengths": "binary", "first": "binary", "spans": "binary",
         "starts": "binary", "most": "binary", "least": "binary", "places": "binary",
         "counts": "binary", "large": "binary"}


def split_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """``(text, code)`` of every term of ``texts`` in a row, and the term of each code."""
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    _, offsets, data = texts.buffers()
    plain = pa.Array.from_buffers(pa.large_string(), len(texts), [None, offsets, pa.py_buffer(
        (data.to_pybytes() if data else b"").translate(PLAIN))], offset=texts.offset)
    pieces = pc.ascii_split_whitespace(plain)
    coded = pieces.flatten().dictionary_encode()
    code = coded.indices.to_numpy()
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(pieces).to_numpy())
    terms = coded.dictionary.to_pylist()
    if "" in terms:  # before a first or after a last space
        real = code != terms.index("")
        text, code = text[real], code[real]
    return text, code.astype(np.int64), terms


def shard(ids: pa.Array, texts: pa.Array) -> list:
    """One row of the index, in the order of ``INDEX``."""
    text, code, terms = split_terms(texts)
    lengths = np.bincount(text, minlength=len(texts))
    pair, count = np.unique(code * len(texts) + text, return_counts=True)
    term, place = pair // max(len(texts), 1), pair % max(len(texts), 1)
    span = place // SPAN
    new = np.ones(len(pair), bool)
    new[1:] = (term[1:] != term[:-1]) | (span[1:] != span[:-1])
    starts = np.flatnonzero(new)
    large = np.flatnonzero(count > 254)
    packed = {
        "held": np.bincount(term, minlength=len(terms)).astype("<u4"),
        "ids": pc.fill_null(ids, NO_ID).to_numpy(zero_copy_only=False).astype("<i8"),
        "lengths": lengths.astype("<u4"),
        "first": np.searchsorted(term[starts], np.arange(len(terms) + 1)).astype("<u4"),
        "spans": span[starts].astype("<u4"), "starts": np.append(starts, len(pair)).astype("<u4"),
        "most": (np.maximum.reduceat(count, starts) if len(starts) else starts).astype("<u4"),
        "least": (np.minimum.reduceat(lengths[place], starts) if len(starts) else starts).astype("<u4"),
        "places": (place % SPAN).astype(np.uint8), "counts": np.minimum(count, 255).astype(np.uint8),
        "large": np.stack([large, count[large]]).astype("<i8")}
    return [int((lengths > 0).sum()), int(lengths.sum()), terms,
            *(packed[name].tobytes() for name in list(INDEX)[3:])]


def build_index(docs: DataFrame) -> DataFrame:
    """The index of all rows of ``docs``: a table of shards, to be written once.

    A term is a run of ASCII letters and digits and of any characters beyond
    ASCII, with A to Z in lower case.  Null texts have none.
    """
    return map_columns(id_and_text(docs), lambda ids, texts: [[value] for value in shard(ids, texts)],
                       INDEX, SHARD)


def write_index(docs: DataFrame) -> DataFrame:
    """:func:`build_index`, written with one shard in each row group.

    Parquet buffers and reads whole row groups, and by default looks at their size
    only after 100 rows: so many shards would be held at once."""
    return materialise(build_index(docs), "word_index", **{"parquet.block.row.count.limit": "1"})


def part(count: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """What ``count`` occurrences add to a score, before the weight of the term."""
    return 1_000_000_000 * count // (1000 * count + 8 * damping)


class Shard:
    """A row of the index, ready for queries."""

    def __init__(self, row: dict, n_docs: int, n_terms: int, wanted: pa.Array):
        kinds = {"ids": "<i8", "large": "<i8", "places": np.uint8, "counts": np.uint8}
        for name in list(INDEX)[4:]:
            setattr(self, name, np.frombuffer(row[name].as_buffer(), kinds.get(name, "<u4")))
        damp = lambda length: 10 + 90 * length.astype(np.int64) * n_docs // max(n_terms, 1)
        self.damping = damp(self.lengths)
        self.bound = part(self.most.astype(np.int64), damp(self.least))
        #: The greatest bound of each term's blocks, and the lists that earlier queries unpacked.
        self.top = np.maximum.reduceat(self.bound, self.first[:-1]) if len(self.bound) else self.bound
        self.unpacked: dict[int, tuple] = {}
        self.large = dict(self.large.reshape(2, -1).T.tolist())
        found = pc.index_in(wanted, value_set=row["terms"].values)
        #: Where each wanted term stands in this shard, or -1.
        self.term = pc.fill_null(found, -1).to_numpy(zero_copy_only=False)

    def postings(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unpack ``blocks``: documents and what the term adds to each."""
        start = self.starts[blocks].astype(np.int64)
        size = self.starts[blocks + 1] - start
        at = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
        docs = np.repeat(self.spans[blocks].astype(np.int64) * SPAN, size) + self.places[at]
        count = self.counts[at].astype(np.int64)
        for i in np.flatnonzero(count == 255).tolist():
            count[i] = self.large[int(at[i])]
        return docs, part(count, self.damping[docs])

    def whole_list(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        if term not in self.unpacked:
            self.unpacked[term] = self.postings(np.arange(self.first[term], self.first[term + 1]))
        return self.unpacked[term]

    def search(self, terms: np.ndarray, weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the documents that score ``least`` or more, and
        perhaps of others that are skipped later."""
        here = self.term[terms]
        lists = sorted((int(self.top[t]) * w, w, t) for t, w in zip(here.tolist(), weights.tolist())
                       if t >= 0 and w > 0)
        below = np.cumsum([0, *(bound for bound, _, _ in lists)]).tolist()
        essential = next((i for i in range(len(lists)) if below[i + 1] >= least), len(lists))
        score = np.zeros(len(self.ids), np.int64)
        for _, weight, term in lists[essential:]:
            docs, added = self.whole_list(term)
            score[docs] += weight * added
        alive = np.flatnonzero(score)
        for i in range(essential - 1, -1, -1):
            _, weight, term = lists[i]
            blocks = np.arange(self.first[term], self.first[term + 1])
            limit = np.zeros(len(self.ids) // SPAN + 1, np.int64)
            limit[self.spans[blocks]] = weight * self.bound[blocks]
            alive = alive[score[alive] + limit[alive // SPAN] + below[i] >= least]
            if not len(alive):
                break
            if term in self.unpacked:
                docs, added = self.unpacked[term]
            else:
                asked = np.zeros(len(limit), bool)
                asked[alive // SPAN] = True
                docs, added = self.postings(blocks[asked[self.spans[blocks]]])
            score[docs] += weight * added
        return score[alive], self.ids[alive]


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > k:  # ties with the k-th stay until the ids decide
        keep = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        scores, ids = scores[keep], ids[keep]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def term_counts(index: DataFrame, wanted: pa.Array) -> np.ndarray:
    """In how many documents each of the ``wanted`` terms occurs."""
    shared = index.sparkSession.sparkContext.broadcast(wanted)

    def columns(terms: pa.Array, held: pa.Array) -> list:
        total = np.zeros(len(shared.value), np.int64)
        for names, counts in zip(terms, held):
            at = pc.index_in(shared.value, value_set=names.values)
            known = pc.is_valid(at).to_numpy(zero_copy_only=False)
            total[known] += np.frombuffer(counts.as_buffer(), "<u4")[pc.drop_null(at).to_numpy()]
        return [np.flatnonzero(total), total[total > 0]]

    rows = (map_columns(index.select("terms", "held"), columns, {"term": "long", "n": "long"})
            .groupBy("term").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(len(wanted), np.int64)
    counts[[row.term for row in rows]] = [row.n for row in rows]
    return counts


def search_block(index: DataFrame, queries: dict, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The best ``k`` documents of every task for ``queries`` (position to text)."""
    text, code, names = split_terms(pa.array(list(queries.values()), pa.string()))
    wanted = pa.array(names, pa.string())
    held = term_counts(index, wanted)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
                        for n in held.tolist()], np.int64)
    terms = [np.unique(code[text == i]) for i in range(len(queries))]
    shared = index.sparkSession.sparkContext.broadcast((list(queries), terms, weights, wanted))

    def run(batches):
        places, terms, weights, wanted = shared.value
        heaps = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(places)
        for batch in batches:
            for i in range(batch.num_rows):
                held = Shard({name: batch[name][i] for name in batch.schema.names}, n_docs, n_terms, wanted)
                for q, asked in enumerate(terms):
                    scores, ids = heaps[q]
                    if len(scores) < k:  # the rarest term alone gives a first idea of the best
                        top = asked[[np.argmax(weights[asked] * (held.term[asked] >= 0))]] if len(asked) else asked
                        first = best(*held.search(top, weights[top], 1), k)[0]
                        least = int(min(first)) if len(first) == k else 1
                    else:
                        least = int(scores[-1])
                    more, found = held.search(asked, weights[asked], least)
                    heaps[q] = best(np.append(scores, more), np.append(ids, found), k)
        for place, (scores, ids) in zip(places, heaps):
            if len(scores):
                yield pa.RecordBatch.from_pydict({
                    "query": pa.array([place] * len(scores), pa.int64()), "doc_id": ids, "score": scores})

    return index.select(*list(INDEX)[2:3], *list(INDEX)[4:]).mapInArrow(
        run, "query long, doc_id long, score long")


def search(index: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for every item (``item_id``, ``text``):
    ``item_id, rank, doc_id, score``.

    ``index`` comes from :func:`write_index`.  Rare terms weigh more, and
    repeated ones add less and less, the less the longer a document is.  Equal
    scores go by ascending ``doc_id``, a missing one last.  Items without a term
    that occurs have no rows; rows with the same ``item_id`` are one query.
    """
    total = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    asked = materialise(
        items.groupBy("item_id").agg(F.array_join(F.collect_list(F.col("text").cast("string")), " ")
                                     .alias("text"))
        .withColumn("query", F.monotonically_increasing_id()), "queries")
    blocks, found = 1 + asked.count() // QUERIES, []
    for block in range(blocks):  # what travels to the tasks is bounded, however many items there are
        rows = asked.filter(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).collect()
        found.append(materialise(search_block(index, {row.query: row.text for row in rows},
                                              total[0] or 0, total[1] or 0, k), "hits"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k).join(asked, "query")
            .select("item_id", "rank", F.nullif("doc_id", F.lit(int(NO_ID))).alias("doc_id"), "score"))
