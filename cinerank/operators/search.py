"""Full-text search over movie search documents, computed with joins and
aggregates over a postings table instead of a separate search engine.

Tokens are maximal runs of Unicode letters and digits, lower-cased; there is
no stemming and there are no stop words.  Relevance is BM25 per field with
``k1 = 1.2`` and ``b = 0.75``.  Every operator answers a whole table of
queries (or seed movies) in one plan.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.operators.lists import ROUND_DIGITS, desc_score, top_n
from cinerank.session import materialise

SEARCH_FIELDS = ["name", "descri", "genres", "actors", "directors", "tags"]
K1 = 1.2
B = 0.75
#: About how many movies, and at most how many queries, are scored in one task.
MOVIE_BLOCK, QUERY_BLOCK = 1 << 17, 1 << 17


def block_counts(queries: int, terms: int, movies: int, postings: int, n: int, cores: int) -> tuple[int, int]:
    """Into how many blocks queries and movies are cut, for about two tasks a core.

    Postings travel once for each block of queries; the ``terms`` of the queries, and
    their best ``n`` movies, once for each block of movies. Both shares are kept even,
    so that neither is copied once for every core."""
    pairs = max(1, min(2 * cores, queries // 256))
    even = math.sqrt(pairs * postings / max(1, terms + n * queries))
    movie_blocks = max(1, math.ceil(movies / MOVIE_BLOCK), min(pairs, round(even)))
    return max(1, math.ceil(queries / QUERY_BLOCK), math.ceil(pairs / movie_blocks)), movie_blocks


def text_tokens(text):
    """Maximal runs of letters and digits, each lower-cased.

    Runs are found first and lower-cased after (lower-casing can change what
    counts as a letter); they are lower-cased in one call over the runs
    joined by spaces, which keeps word boundaries, then split again."""
    runs = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0)
    joined = F.lower(F.array_join(runs, " "))
    return F.when(F.size(runs) > 0, F.split(joined, " ")).otherwise(runs)


def build_postings(docs: DataFrame, fields: list[str] = SEARCH_FIELDS,
                   key: str = "mid") -> DataFrame:
    """``field, term, mid, tf, dl``: one row per term occurring in a field of
    a document, with its count there and the field's token count."""
    # The catalogue is small but its texts are long; spread the documents over
    # all cores before tokenising.
    docs = docs.repartition(docs.sparkSession.sparkContext.defaultParallelism, key)
    stacked = docs.select(key, F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("text"))
        for f in fields])).alias("f"))
    tokenised = (stacked.select(key, F.col("f.field").alias("field"),
                                text_tokens(F.col("f.text")).alias("toks"))
                 .filter(F.size("toks") > 0)
                 .select(key, "field", F.size("toks").alias("dl"),
                         F.explode("toks").alias("term")))
    return (tokenised.groupBy("field", "term", key)
            .agg(F.count(F.lit(1)).cast("int").alias("tf"), F.max("dl").cast("int").alias("dl"))
            .select("field", "term", key, "tf", "dl"))


def field_stats(postings: DataFrame, key: str = "mid") -> DataFrame:
    """Per field: ``n_docs`` with tokens in it and their mean length ``avgdl``."""
    per_doc = postings.select("field", key, "dl").distinct()
    return per_doc.groupBy("field").agg(F.count(F.lit(1)).alias("n_docs"),
                                        F.avg("dl").alias("avgdl"))


def term_stats(postings: DataFrame) -> DataFrame:
    """Per field and term: document frequency ``df``."""
    return postings.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"))


def scored_postings(postings: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Postings with ``idf`` and the BM25 weight ``bm25`` of each row."""
    if fields:
        postings = postings.filter(F.col("field").isin(fields))
    stats = field_stats(postings)
    dfs = term_stats(postings)
    idf = F.log(1 + (F.col("n_docs") - F.col("df") + 0.5) / (F.col("df") + 0.5))
    norm = F.col("tf") + K1 * (1 - B + B * F.col("dl") / F.col("avgdl"))
    return (postings.join(dfs, ["field", "term"]).join(F.broadcast(stats), "field")
            .withColumn("idf", idf)
            .withColumn("bm25", F.col("idf") * F.col("tf") * (K1 + 1) / norm))


def _best_in_block(held: pa.Table, asked: pa.Table, n: int) -> pa.Table:
    """The best ``n`` movies of one block for each query of another: see :func:`best_matches`."""
    lists, bags = held["mids"].combine_chunks(), asked["terms"].combine_chunks()
    starts, ends = lists.offsets.to_numpy()[:-1], lists.offsets.to_numpy()[1:]
    ids, docs = np.unique(lists.values.to_numpy(), return_inverse=True)
    parts = held["parts"].combine_chunks().values.to_numpy()
    wanted = bags.values
    row = pc.fill_null(pc.index_in(wanted.field("key"), value_set=held["key"]), -1).to_numpy()
    lane, weight = wanted.field("lane").to_numpy(), wanted.field("weight").to_numpy()
    edges, need = bags.offsets.to_numpy(), asked["need"].to_numpy()
    skip = pc.fill_null(pc.index_in(asked["skip"], value_set=pa.array(ids)), -1).to_numpy()
    score, matched = np.zeros((lane.max() + 1, len(ids))), np.zeros(len(ids), np.int32)
    queries, found, scores = [], [], []
    for q in range(asked.num_rows):
        score[:], matched[:] = 0, 0
        for i in range(edges[q], edges[q + 1]):
            if row[i] >= 0:
                span = slice(starts[row[i]], ends[row[i]])
                score[lane[i]][docs[span]] += weight[i] * parts[span]
                if need[q] > 1:
                    matched[docs[span]] += 1
        r = score.max(axis=0) if len(score) > 1 else score[0]
        if skip[q] >= 0:
            r[skip[q]] = 0
        hits = np.flatnonzero((r > 0) & (matched >= need[q]) if need[q] > 1 else r)
        r = r[hits]
        if len(hits) > n:  # scores are compared after rounding, so near ones stay
            near = r >= np.partition(r, len(r) - n)[len(r) - n] - 10.0 ** (1 - ROUND_DIGITS)
            hits, r = hits[near], r[near]
        first = np.lexsort((hits, -np.round(r, ROUND_DIGITS)))[:n]
        queries.append(np.full(len(first), q))
        found.append(ids[hits[first]])
        scores.append(r[first])
    return pa.table({"q": asked["q"].take(pa.array(np.concatenate(queries))),
                     "mid": np.concatenate(found), "r": np.concatenate(scores)})


def best_matches(asked: DataFrame, weighted: DataFrame, n: int) -> DataFrame:
    """The ``n`` best movies for every query ``q``: ``q, rank, mid, r``.

    ``asked`` has a row for each term of a query: ``q, lane, field, term, weight, need,
    skip``. A movie that has at least ``need`` of them, other than ``skip``, scores the
    sum of ``weight * bm25`` in its best lane.

    Common words match a large share of all movies, so the matches are never written
    out: blocks of queries meet blocks of movies, each pair is scored in one task, and
    only the best ``n`` movies of each query leave it."""
    asked = materialise(asked.withColumn("key", F.concat_ws(":", "field", "term")), "asked")
    queries, terms = asked.agg(F.count_distinct("q"), F.count(F.lit(1))).first()
    movies, postings = weighted.agg(F.approx_count_distinct("mid"), F.count(F.lit(1))).first()
    query_blocks, movie_blocks = block_counts(
        queries, terms, movies, postings, n, asked.sparkSession.sparkContext.defaultParallelism)
    block = F.pmod(F.xxhash64("q"), F.lit(query_blocks)).alias("qb")
    keyed = weighted.select(F.concat_ws(":", "field", "term").alias("key"), "mid", "bm25",
                            F.pmod(F.xxhash64("mid"), F.lit(movie_blocks)).alias("mb"))
    held = (keyed.join(asked.select("key").distinct(), "key", "left_semi").groupBy("key", "mb")
            .agg(F.collect_list("mid").alias("mids"), F.collect_list("bm25").alias("parts"))
            .join(asked.select(block, "key").distinct(), "key"))
    bags = (asked.groupBy("q").agg(F.collect_list(F.struct("key", "lane", "weight")).alias("terms"),
                                   F.first("need").alias("need"), F.first("skip").alias("skip"))
            .select("q", block, F.explode(F.array(*[F.lit(b).cast("long") for b in range(movie_blocks)])).alias("mb"),
                    "terms", "need", "skip"))

    def score(held: pa.Table, asked: pa.Table) -> pa.Table:
        if not held.num_rows or not asked.num_rows:
            return pa.table({"q": pa.array([], pa.string()), "mid": pa.array([], pa.int64()),
                             "r": pa.array([], pa.float64())})
        return _best_in_block(held, asked, n)

    tasks = 2 * query_blocks * movie_blocks
    best = (held.repartition(tasks, "qb", "mb").groupBy("qb", "mb")
            .cogroup(bags.repartition(tasks, "qb", "mb").groupBy("qb", "mb"))
            .applyInArrow(score, "q string, mid long, r double"))
    return top_n(best, ["q"], desc_score("r"), n)


def search_movies(queries: DataFrame, postings: DataFrame, n: int = 100,
                  fields: tuple[str, ...] = ("name", "descri")) -> DataFrame:
    """Relevance-ranked matches for each distinct ``query`` text.

    A document's score in a field is the sum of BM25 over the query's tokens
    (repeats counted); ``r`` is its best field score.  Queries without tokens
    give no rows.  Returns ``query, rank, mid, r``.

    Texts that differ only in case, spacing or punctuation have the same
    tokens; each distinct bag of tokens is searched once and the result is
    shared by all its texts."""
    texts = (queries.select("query").distinct()
             .withColumn("q", F.array_join(F.array_sort(text_tokens(F.col("query"))), " "))
             .filter(F.col("q") != ""))
    lanes = F.posexplode(F.array(*map(F.lit, fields))).alias("lane", "field")
    asked = (texts.select("q").distinct().select("q", F.explode(F.split("q", " ")).alias("term"))
             .groupBy("q", "term").agg(F.count(F.lit(1)).cast("double").alias("weight"))
             .select("q", lanes, "term", "weight", F.lit(1).alias("need"),
                     F.lit(None).cast("long").alias("skip")))
    ranked = best_matches(asked, scored_postings(postings, list(fields)), n)
    return texts.join(ranked, "q").select("query", F.col("rank").cast("int"), "mid", "r")


def allowed_edits(length):
    """Typos allowed for a query of ``length`` characters: 0, 1 or 2."""
    return F.when(length <= 2, 0).when(length <= 5, 1).otherwise(2)


def _piece(length):
    """Start and length of piece ``k`` of a term cut into ``allow + 1`` even pieces."""
    start = F.floor(F.col("k") * length / (F.col("allow") + 1)).cast("int")
    return start, F.floor((F.col("k") + 1) * length / (F.col("allow") + 1)).cast("int") - start


def near_terms(words: DataFrame, terms: DataFrame) -> DataFrame:
    """``q, term, edits`` of every word ``q`` and every term within the edits that
    :func:`allowed_edits` grants the word.

    Of ``e + 1`` pieces of a term, ``e`` edits leave at least one whole, and move it
    by at most ``e`` places. Words and terms therefore meet in an equi-join on such
    pieces, and only these pairs are measured. Each side has a fixed number of pieces
    (a word up to 75), however long the texts are."""
    held = (terms.select("term").distinct()
            .select("term", F.length("term").alias("tlen"), F.explode(F.array(*map(F.lit, range(3)))).alias("allow"))
            .withColumn("k", F.explode(F.sequence(F.lit(0), F.col("allow")))))
    start, size = _piece(F.col("tlen"))
    held = held.select("term", "tlen", "allow", "k", F.substring("term", start + 1, size).alias("piece"))
    asked = (words.select("q").distinct().withColumn("qlen", F.length("q")).filter(F.col("qlen") > 0)
             .withColumn("allow", allowed_edits(F.col("qlen")))
             .withColumn("tlen", F.explode(F.sequence(F.col("qlen") - F.col("allow"),
                                                      F.col("qlen") + F.col("allow"))))
             .withColumn("k", F.explode(F.sequence(F.lit(0), F.col("allow"))))
             .withColumn("size", size)
             .withColumn("at", F.explode(F.sequence(F.greatest(F.lit(0), start - F.col("allow")),
                                                    start + F.col("allow"))))
             .filter(F.col("at") + F.col("size") <= F.col("qlen"))
             .select("q", "tlen", "allow", "k", F.substring("q", F.col("at") + 1, F.col("size")).alias("piece")))
    return (asked.join(held, ["allow", "tlen", "k", "piece"]).select("q", "term", "allow").distinct()
            .withColumn("edits", F.levenshtein("q", "term", 2))
            .filter((F.col("edits") >= 0) & (F.col("edits") <= F.col("allow")))
            .select("q", "term", "edits"))


def fuzzy_search(queries: DataFrame, postings: DataFrame, n: int = 100,
                 fields: tuple[str, ...] = ("genres",)) -> DataFrame:
    """Typo-tolerant match of each distinct one-word query against the terms of
    ``fields``.

    ``q`` is the lower-cased, untrimmed query.  A term matches within 0, 1 or
    2 edits (by the query's length); its score is
    ``1 - edits / min(len(q), len(term))`` and a movie's ``r`` is its best
    matching term.  Each distinct ``q`` is searched once.  Returns ``query,
    rank, mid, r``.

    All movies of a term score alike and ties go to the smaller ``mid``, so only
    the first ``n`` movies of a term can enter a list: a common term brings no
    more than these."""
    held = postings.filter(F.col("field").isin(*fields)).select("term", "mid").distinct()
    first = top_n(held, ["term"], [F.col("mid").asc()], n).select("term", "mid")
    texts = queries.select("query").distinct().withColumn("q", F.lower("query"))
    score = 1 - F.col("edits") / F.least(F.length("q"), F.length("term"))
    per_movie = (near_terms(texts, held).select("q", "term", score.alias("score")).join(first, "term")
                 .groupBy("q", "mid").agg(F.max("score").alias("r")))
    ranked = top_n(per_movie, ["q"], desc_score("r"), n)
    return texts.join(ranked, "q").select("query", F.col("rank").cast("int"), "mid", "r")


def spelling_suggestions(queries: DataFrame, postings: DataFrame, n: int = 3,
                         fields: tuple[str, ...] = ("name", "descri")) -> DataFrame:
    """The ``n`` nearest known terms for each word of the queries that no movie has
    in ``fields``: ``word, rank, term, edits, movies``.

    Fewer edits come first, then terms that more movies have, then the alphabet."""
    held = postings.filter(F.col("field").isin(*fields)).select("term", "mid").distinct()
    known = held.groupBy("term").agg(F.count(F.lit(1)).alias("movies"))
    words = (queries.select(F.explode(text_tokens(F.col("query"))).alias("q")).distinct()
             .join(known.select(F.col("term").alias("q")), "q", "left_anti"))
    near = near_terms(words, known).join(known, "term")
    order = [F.col("edits").asc(), F.col("movies").desc(), F.col("term").asc()]
    return top_n(near, ["q"], order, n).select(
        F.col("q").alias("word"), F.col("rank").cast("int"), "term", "edits", "movies")


def more_like_this(seeds: DataFrame, postings: DataFrame, n: int = 10, max_terms: int = 25,
                   min_tf: int = 2, min_df: int = 5, min_match: float = 0.3) -> DataFrame:
    """Movies textually like each seed movie, over all indexed fields.

    A seed keeps its ``max_terms`` best ``(field, term)`` pairs by
    ``tf * idf`` among those with ``tf >= min_tf`` and ``df >= min_df`` (ties
    by field, then term).  A hit is another movie that contains at least
    ``max(1, floor(min_match * kept))`` of them in the same field; its ``r``
    is the sum of their BM25 in the hit.  Returns ``seed, rank, mid, r``."""
    weighted = scored_postings(postings)
    seed_terms = (weighted.join(seeds.select(F.col("seed").alias("mid")).distinct(), "mid")
                  .filter((F.col("tf") >= min_tf) & (F.col("df") >= min_df))
                  .select(F.col("mid").alias("seed"), "field", "term",
                          (F.col("tf") * F.col("idf")).alias("w")))
    kept = top_n(seed_terms, ["seed"], [F.round("w", 9).desc(), F.col("field").asc(),
                                        F.col("term").asc()], max_terms, rank_col="trank")
    need = (kept.groupBy("seed").agg(F.count(F.lit(1)).alias("k"))
            .select("seed", F.greatest(F.lit(1), F.floor(F.col("k") * min_match))
                    .alias("need")))
    asked = kept.join(need, "seed").select(
        F.col("seed").cast("string").alias("q"), F.lit(0).alias("lane"), "field", "term",
        F.lit(1.0).alias("weight"), F.col("need").cast("int"), F.col("seed").alias("skip"))
    return best_matches(asked, weighted, n).select(
        F.col("q").cast("long").alias("seed"), F.col("rank").cast("int"), "mid", "r")


def refresh_postings(postings: DataFrame, touched_docs: DataFrame,
                     fields: list[str] = SEARCH_FIELDS, key: str = "mid") -> DataFrame:
    """Postings after some documents changed: the rows of untouched documents
    stay, the touched documents are re-tokenised."""
    kept = postings.join(touched_docs.select(key), key, "left_anti")
    return kept.unionByName(build_postings(touched_docs, fields, key)).select(
        "field", "term", key, "tf", "dl")
