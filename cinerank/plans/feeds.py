"""Request feeds: each service route answered for a whole table of requests.

Every function takes the stored tables and returns one row per served item of
every request of its route.  Global lists (most rated, hot, newest) are cut
once at the largest length any request asks for, then fanned out per request
by an equi-join on rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions.columns import list_length
from cinerank.operators import catalog, lists, lookups, search, stats
from cinerank.plans.catalogue import (FUZZY_GENRE_SEARCH_SQL, SEARCH_MOVIES_SQL,
                                      movie_postings)
from cinerank.plans.statistics import (AVERAGE_SCORES_SQL, GENRE_TOP_MOVIES_SQL,
                                       MONTHLY_RATING_COUNTS_SQL, TRIM_CHARS, genre_top_lists)
from cinerank.session import materialise
from cinerank.sources import read_table

DEFAULT_LIST = 10


def _requests(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return lookups.route(read_table(spark, data_dir, "api_requests"), name)


def _longest(requests: DataFrame, n_col: str = "n") -> int:
    """Largest list length wanted by any request (0 when there are none)."""
    value = requests.agg(F.max(n_col)).first()[0]
    return int(value or 0)


def resolve_usernames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every named request (except registrations) resolved to a profile."""
    requests = read_table(spark, data_dir, "api_requests").filter(
        F.col("username").isNotNull() & (F.col("route") != "register"))
    resolved = lookups.resolve_users(requests, read_table(spark, data_dir, "users"))
    return resolved.select("request_id", "username", "found", "uid", "first")


def _known(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return lookups.known_user_requests(_requests(spark, data_dir, name),
                                       read_table(spark, data_dir, "users"))


def rating_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rating request of a known user, the user's existing rating."""
    reqs = _known(spark, data_dir, "rate_movie").filter(F.col("mid").isNotNull())
    out = lookups.lookup_ratings(reqs.select("request_id", "uid", "mid"),
                                 read_table(spark, data_dir, "ratings"))
    return out.select("request_id", "uid", "mid", "found", "old_score", "old_timestamp")


def my_rated_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each 'myrate' request, the movies the user rated with their own score."""
    return lookups.user_rated_movies(_known(spark, data_dir, "myrate"),
                                     read_table(spark, data_dir, "ratings"),
                                     read_table(spark, data_dir, "movies"))


def movie_tags_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each 'tag' request, every tag row of the requested movie."""
    reqs = _requests(spark, data_dir, "tag").filter(F.col("mid").isNotNull())
    return lookups.movie_tags(reqs, read_table(spark, data_dir, "tags"))


def my_tags_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each 'mytag' request, the tag rows the user gave the movie."""
    reqs = _known(spark, data_dir, "mytag").filter(F.col("mid").isNotNull())
    return lookups.user_movie_tags(reqs, read_table(spark, data_dir, "tags"))


def my_stats_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each 'stat' request, the user's zero-filled half-star histogram."""
    reqs = _known(spark, data_dir, "stat").select("request_id", "uid")
    hist = stats.rating_histogram(read_table(spark, data_dir, "ratings"), reqs)
    return reqs.join(hist, "uid").select("request_id", F.col("bucket").cast("int"), "count")


def movie_info_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each 'info' request, the movie's record, mean rating and found flag."""
    reqs = _requests(spark, data_dir, "info").select("request_id", "mid")
    averages = stats.average_scores(read_table(spark, data_dir, "ratings"))
    return catalog.movie_info(reqs, read_table(spark, data_dir, "movies"), averages).select(
        "request_id", "mid", "found", "name", "genres", "score")


def _global_list_feed(spark: SparkSession, data_dir: str, name: str, make_list) -> DataFrame:
    """Serve the first ``n`` rows of a global list to each request of a route,
    hydrated to catalogue movies with their mean rating.

    ``make_list(per_month, n)`` ranks from the per-(month, movie) counts and
    score sums; the mean ratings are rolled up from the same aggregate, so the
    ratings are scanned once."""
    reqs = _requests(spark, data_dir, name).select(
        "request_id", list_length(F.col("num"), DEFAULT_LIST).alias("n"))
    # Bounded by months times catalogue size, and read twice: written once.
    per_month = materialise(
        stats.rating_months(read_table(spark, data_dir, "ratings"))
        .groupBy("yearmonth", "mid")
        .agg(F.count(F.lit(1)).alias("count"), F.sum("score").alias("total")), "per_month")
    averages = (per_month.groupBy("mid").agg(F.sum("total").alias("total"),
                                             F.sum("count").alias("count"))
                .select("mid", (F.col("total") / F.col("count")).alias("avg")))
    ranked = make_list(per_month, max(_longest(reqs), 1))
    served = lists.per_request(ranked, reqs)
    return lists.hydrate(served, "request_id", read_table(spark, data_dir, "movies"),
                         averages).select("request_id", "rank", "mid", "r", "score")


def hot_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each 'hot' request, the most-rated movies of the latest months."""
    def make(per_month, n):
        return stats.hot_movies(per_month.select("yearmonth", "mid", "count"), n).select(
            "rank", "mid", F.col("count").cast("double").alias("r"))
    return _global_list_feed(spark, data_dir, "hot", make)


def rate_more_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each 'rate' request, the movies with the most ratings of all time."""
    def make(per_month, n):
        counts = per_month.groupBy("mid").agg(F.sum("count").alias("count"))
        return stats.most_rated_movies(counts, n).select(
            "rank", "mid", F.col("count").cast("double").alias("r"))
    return _global_list_feed(spark, data_dir, "rate", make)


def new_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each 'new' request, the newest movies by release date with their
    mean rating (0.0 when unrated)."""
    reqs = _requests(spark, data_dir, "new").select(
        "request_id", list_length(F.col("num"), DEFAULT_LIST).alias("n"))
    averages = stats.average_scores(read_table(spark, data_dir, "ratings"))
    newest = catalog.newest_movies(read_table(spark, data_dir, "movies"), averages,
                                   max(_longest(reqs), 1), order="date")
    return lists.per_request(newest.select("rank", "mid", "score"), reqs).select(
        "request_id", "rank", "mid", "score")


def genre_list_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored top-ten list of each preferred-genre text, exact match only."""
    keys = (read_table(spark, data_dir, "users")
            .select(F.explode("pref_genres").alias("genre"))
            .filter(F.col("genre").isNotNull()).distinct())
    top = genre_top_lists(read_table(spark, data_dir, "movies"),
                          read_table(spark, data_dir, "ratings"), 10)
    return top.join(keys, "genre", "left_semi").select("genre", "rank", "mid", "avg")


# Reference SQL (DuckDB).

PROFILES_SQL = "SELECT username, min(uid) AS uid FROM users GROUP BY username"

RESOLVE_USERNAMES_SQL = """
SELECT a.request_id, a.username, p.uid IS NOT NULL AS found, p.uid, u.first
FROM api_requests a
LEFT JOIN (SELECT username, min(uid) AS uid FROM users GROUP BY username) p USING (username)
LEFT JOIN users u ON u.uid = p.uid
WHERE a.username IS NOT NULL AND a.route <> 'register'"""

KNOWN_REQUESTS_SQL = f"""
SELECT a.*, p.uid FROM api_requests a JOIN ({PROFILES_SQL}) p USING (username)"""

LATEST_PAIR_SQL = """
SELECT uid, mid, arg_max(score, (timestamp, score)) AS score, max(timestamp) AS timestamp
FROM ratings GROUP BY uid, mid"""

RATING_LOOKUP_SQL = f"""
SELECT k.request_id, k.uid, k.mid, l.uid IS NOT NULL AS found,
       l.score AS old_score, l.timestamp AS old_timestamp
FROM ({KNOWN_REQUESTS_SQL}) k LEFT JOIN ({LATEST_PAIR_SQL}) l USING (uid, mid)
WHERE k.route = 'rate_movie' AND k.mid IS NOT NULL"""

MY_RATED_FEED_SQL = f"""
SELECT k.request_id, l.mid, l.score, l.timestamp
FROM ({KNOWN_REQUESTS_SQL}) k JOIN ({LATEST_PAIR_SQL}) l USING (uid)
WHERE k.route = 'myrate' AND l.mid IN (SELECT mid FROM movies)"""

MOVIE_TAGS_FEED_SQL = """
SELECT a.request_id, t.uid, t.mid, t.tag, t.timestamp
FROM api_requests a JOIN tags t USING (mid) WHERE a.route = 'tag'"""

MY_TAGS_FEED_SQL = f"""
SELECT k.request_id, t.uid, t.mid, t.tag, t.timestamp
FROM ({KNOWN_REQUESTS_SQL}) k JOIN tags t USING (uid, mid) WHERE k.route = 'mytag'"""

MY_STATS_FEED_SQL = f"""
WITH k AS (SELECT request_id, uid FROM ({KNOWN_REQUESTS_SQL}) WHERE route = 'stat'),
g AS (SELECT request_id, uid, unnest(range(0, 11)) AS bucket FROM k),
c AS (SELECT uid, CAST(floor(score * 2 + 0.5) AS INTEGER) AS bucket, count(*) AS n
      FROM ratings GROUP BY ALL)
SELECT g.request_id, CAST(g.bucket AS INTEGER) AS bucket, coalesce(c.n, 0) AS count
FROM g LEFT JOIN c USING (uid, bucket)"""

MOVIE_INFO_FEED_SQL = f"""
SELECT a.request_id, a.mid, m.mid IS NOT NULL AS found,
       trim(m.name, {TRIM_CHARS}) AS name, trim(m.genres, {TRIM_CHARS}) AS genres,
       CASE WHEN m.mid IS NOT NULL THEN coalesce(av.avg, 0.0) END AS score
FROM api_requests a LEFT JOIN movies m USING (mid) LEFT JOIN ({AVERAGE_SCORES_SQL}) av USING (mid)
WHERE a.route = 'info'"""


def _hydrated_sql(list_sql: str, route: str, default: int = 10) -> str:
    """SQL that serves the first n rows of a global list to each request of
    ``route`` and hydrates them (catalogue movies only, best rank per movie)."""
    return f"""
WITH l AS ({list_sql}),
req AS (SELECT request_id, coalesce(num, {default}) AS n FROM api_requests WHERE route = '{route}'),
served AS (SELECT req.request_id, l.rank, l.mid, l.r FROM req JOIN l ON l.rank <= req.n),
best AS (SELECT request_id, mid, min((rank, r)) AS b FROM served GROUP BY request_id, mid)
SELECT b.request_id, CAST(b.b[1] AS INTEGER) AS rank, b.mid, CAST(b.b[2] AS DOUBLE) AS r,
       coalesce(av.avg, 0.0) AS score
FROM best b JOIN movies m USING (mid) LEFT JOIN ({AVERAGE_SCORES_SQL}) av USING (mid)"""


HOT_LIST_SQL = f"""
SELECT row_number() OVER (ORDER BY yearmonth DESC, count DESC, mid) AS rank, mid,
       CAST(count AS DOUBLE) AS r FROM ({MONTHLY_RATING_COUNTS_SQL})"""

RATE_MORE_LIST_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, mid) AS rank, mid,
       CAST(count(*) AS DOUBLE) AS r FROM ratings GROUP BY mid"""

HOT_FEED_SQL = _hydrated_sql(HOT_LIST_SQL, "hot")
RATE_MORE_FEED_SQL = _hydrated_sql(RATE_MORE_LIST_SQL, "rate")

NEW_FEED_SQL = f"""
WITH d AS (
  SELECT mid, CASE WHEN regexp_full_match(t, '(January|February|March|April|May|June|July|August|September|October|November|December) [1-9][0-9]?, [0-9]{{4}}')
                   THEN try_strptime(t, '%B %-d, %Y') END AS released
  FROM (SELECT mid, trim(issue, {TRIM_CHARS}) AS t FROM movies)),
l AS (SELECT row_number() OVER (ORDER BY released DESC NULLS LAST, mid) AS rank, mid FROM d),
req AS (SELECT request_id, coalesce(num, 10) AS n FROM api_requests WHERE route = 'new')
SELECT req.request_id, CAST(l.rank AS INTEGER) AS rank, l.mid, coalesce(av.avg, 0.0) AS score
FROM req JOIN l ON l.rank <= req.n LEFT JOIN ({AVERAGE_SCORES_SQL}) av USING (mid)"""

GENRE_LIST_LOOKUP_SQL = f"""
SELECT * FROM ({GENRE_TOP_MOVIES_SQL})
WHERE genre IN (SELECT DISTINCT unnest(pref_genres) FROM users)"""


SEARCH_LIST = 100


def _query_feed(spark: SparkSession, data_dir: str, route: str, rank_queries) -> DataFrame:
    """Serve ranked per-query-text lists to each request of ``route`` with its
    own ``n``, hydrated with mean ratings.  Each distinct text is ranked once,
    cut at the longest list any request wants."""
    reqs = (_requests(spark, data_dir, route).filter(F.col("query").isNotNull())
            .select("request_id", "query", list_length(F.col("num"), SEARCH_LIST).alias("n")))
    longest = max(_longest(reqs), 1)
    ranked = rank_queries(reqs, movie_postings(spark, data_dir), longest)
    served = (reqs.join(ranked, "query").filter(F.col("rank") <= F.col("n"))
              .select("request_id", "rank", "mid", "r"))
    ratings = read_table(spark, data_dir, "ratings")
    return lists.hydrate(served, "request_id", read_table(spark, data_dir, "movies"),
                         stats.average_scores(ratings)).select(
        "request_id", "rank", "mid", "r", "score")


def search_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each 'search' request, the best name/description matches with
    their mean rating."""
    return _query_feed(spark, data_dir, "search", search.search_movies)


def genre_search_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each 'genres' request, the movies whose genre terms match the typed
    word within a few typos, with their mean rating."""
    return _query_feed(spark, data_dir, "genres", search.fuzzy_search)


def _query_feed_sql(list_sql: str, route: str) -> str:
    return f"""
WITH l AS ({list_sql}),
req AS (SELECT request_id, query, coalesce(num, 100) AS n FROM api_requests
        WHERE route = '{route}' AND query IS NOT NULL)
SELECT req.request_id, l.rank, l.mid, l.r, coalesce(av.avg, 0.0) AS score
FROM req JOIN l ON l.query = req.query AND l.rank <= req.n
LEFT JOIN ({AVERAGE_SCORES_SQL}) av USING (mid)"""

SEARCH_FEED_SQL = _query_feed_sql(SEARCH_MOVIES_SQL, "search")
GENRE_SEARCH_FEED_SQL = _query_feed_sql(FUZZY_GENRE_SEARCH_SQL, "genres")
