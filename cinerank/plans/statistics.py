"""Popularity statistics and the statistics job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import catalog, lists, stats
from cinerank.session import new_run_dir
from cinerank.sources import read_table, write_table


def rating_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rating tagged with its UTC calendar month ``yyyyMM``."""
    return stats.rating_months(read_table(spark, data_dir, "ratings"))


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time number of ratings per movie."""
    return stats.rating_counts(read_table(spark, data_dir, "ratings"))


def monthly_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of ratings per movie per calendar month."""
    return stats.monthly_rating_counts(read_table(spark, data_dir, "ratings"))


def average_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain mean rating of each movie."""
    return stats.average_scores(read_table(spark, data_dir, "ratings"))


def tags_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trimmed tags of each movie, sorted and joined by '|'."""
    return stats.tags_per_movie(read_table(spark, data_dir, "tags"))


def distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with at least one rating."""
    return stats.distinct_raters(read_table(spark, data_dir, "ratings"))


def most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global top ten movies by all-time number of ratings."""
    return stats.most_rated_movies(rating_counts(spark, data_dir), 10)


def hot_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten monthly count rows, latest month first."""
    return stats.hot_movies(monthly_rating_counts(spark, data_dir), 10)


def genre_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies assigned to the fixed genre list by case-insensitive substring."""
    return catalog.genre_membership(read_table(spark, data_dir, "movies"))


def newest_movies_text_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten movies whose trimmed release text sorts highest as plain text."""
    averages = stats.average_scores(read_table(spark, data_dir, "ratings"))
    return catalog.newest_movies(read_table(spark, data_dir, "movies"), averages, 10,
                                 order="text")


def genre_top_lists(movies: DataFrame, ratings: DataFrame, n: int = 10) -> DataFrame:
    """Best ``n`` movies per genre by mean rating, long form."""
    return catalog.genre_top_movies(movies, stats.average_scores(ratings), n)


def run_statistics(movies: DataFrame, ratings: DataFrame, out_dir: str, n: int = 10) -> dict:
    """Compute and write the stored statistics.

    Writes ``rating_counts``, ``monthly_rating_counts``, ``average_scores`` and
    ``genre_top_movies`` (nested, one list per genre) under ``out_dir`` and
    returns their paths.  The ratings are scanned once: a monthly aggregate
    keeps each (month, movie)'s count and score sum, and the per-movie counts
    and means are rolled up from it.
    """
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in
             ["monthly", "rating_counts", "monthly_rating_counts", "average_scores",
              "genre_top_movies"]}
    monthly = (stats.rating_months(ratings).groupBy("yearmonth", "mid")
               .agg(F.count(F.lit(1)).alias("count"), F.sum("score").alias("total")))
    write_table(monthly, paths["monthly"], cluster_by=["yearmonth", "mid"])
    spark = ratings.sparkSession
    stored = spark.read.parquet(paths["monthly"])
    write_table(stored.select("yearmonth", "mid", "count"), paths["monthly_rating_counts"],
                cluster_by=["yearmonth", "mid"])
    per_movie = (stored.groupBy("mid").agg(F.sum("count").alias("count"),
                                           F.sum("total").alias("total"))
                 .select("mid", "count", (F.col("total") / F.col("count")).alias("avg")))
    write_table(per_movie.select("mid", "count"), paths["rating_counts"], cluster_by=["mid"])
    write_table(per_movie.select("mid", "avg"), paths["average_scores"], cluster_by=["mid"])
    top = catalog.genre_top_movies(movies, spark.read.parquet(paths["average_scores"]), n)
    write_table(lists.nest_recs(top, "genre", rid="mid", r="avg"), paths["genre_top_movies"])
    return paths


def statistics_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Statistics job: write the popularity tables and the genre top-10 lists,
    and return the stored genre lists in long form ``genre, rank, mid, avg``."""
    out_dir = out_dir or new_run_dir(spark, "statistics")
    paths = run_statistics(read_table(spark, data_dir, "movies"),
                           read_table(spark, data_dir, "ratings"), out_dir)
    nested = spark.read.parquet(paths["genre_top_movies"])
    return lists.explode_recs(nested, "genre").select(
        "genre", "rank", "mid", F.col("r").alias("avg"))


# Reference SQL (DuckDB) for the statistics queries, over tables registered
# under their own names.
MONTH_OF_RATING = ("CAST(strftime(DATE '1970-01-01' + CAST(floor((CASE WHEN timestamp >= "
                   "100000000000 THEN timestamp // 1000 ELSE timestamp END) / 86400) AS INTEGER), "
                   "'%Y%m') AS INTEGER)")

RATING_MONTHS_SQL = f"SELECT uid, mid, score, {MONTH_OF_RATING} AS yearmonth FROM ratings"

RATING_COUNTS_SQL = "SELECT mid, count(*) AS count FROM ratings GROUP BY mid"

MONTHLY_RATING_COUNTS_SQL = (f"SELECT {MONTH_OF_RATING} AS yearmonth, mid, count(*) AS count "
                             "FROM ratings GROUP BY ALL")

AVERAGE_SCORES_SQL = "SELECT mid, avg(score) AS avg FROM ratings GROUP BY mid"

# Code points 0..32 as a DuckDB string expression, for trimming.
TRIM_CHARS = "||".join(f"chr({i})" for i in range(33))

TAGS_PER_MOVIE_SQL = f"""
SELECT mid, array_to_string(list_sort(list(DISTINCT trim(tag, {TRIM_CHARS}))), '|') AS tags
FROM tags GROUP BY mid"""

DISTINCT_RATERS_SQL = "SELECT DISTINCT uid FROM ratings"

MOST_RATED_MOVIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, mid) AS INTEGER) AS rank, mid, count
FROM (SELECT mid, count(*) AS count FROM ratings GROUP BY mid)
ORDER BY count DESC, mid LIMIT 10"""

HOT_MOVIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY yearmonth DESC, count DESC, mid) AS INTEGER) AS rank,
       yearmonth, mid, count
FROM ({MONTHLY_RATING_COUNTS_SQL})
ORDER BY yearmonth DESC, count DESC, mid LIMIT 10"""

GENRE_NAMES_SQL = ("SELECT unnest(['Action', 'Adventure', 'Animation', 'Comedy', 'Crime', "
                   "'Documentary', 'Drama', 'Family', 'Fantasy', 'Foreign', 'History', "
                   "'Horror', 'Music', 'Mystery', 'Romance', 'Science', 'Tv', 'Thriller', "
                   "'War', 'Western']) AS genre")

GENRE_MEMBERSHIP_SQL = f"""
SELECT g.genre, m.mid FROM movies m JOIN ({GENRE_NAMES_SQL}) g
  ON m.genres IS NOT NULL AND contains(lower(m.genres), lower(g.genre))"""

GENRE_TOP_MOVIES_SQL = f"""
SELECT genre, CAST(rank AS INTEGER) AS rank, mid, avg FROM (
  SELECT gm.genre, gm.mid, a.avg,
         row_number() OVER (PARTITION BY gm.genre ORDER BY round(a.avg, 9) DESC, gm.mid) AS rank
  FROM ({GENRE_MEMBERSHIP_SQL}) gm JOIN ({AVERAGE_SCORES_SQL}) a USING (mid))
WHERE rank <= 10"""

NEWEST_MOVIES_TEXT_ORDER_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY t DESC NULLS LAST, mid) AS INTEGER) AS rank,
       mid, t AS issue, coalesce(a.avg, 0.0) AS score
FROM (SELECT mid, trim(issue, {TRIM_CHARS}) AS t FROM movies) m
LEFT JOIN ({AVERAGE_SCORES_SQL}) a USING (mid)
ORDER BY t DESC NULLS LAST, mid LIMIT 10"""


def genre_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best-rated movies of each genre, long form, computed without writing."""
    return genre_top_lists(read_table(spark, data_dir, "movies"),
                           read_table(spark, data_dir, "ratings"), 10)


def user_rating_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled half-star histogram (buckets 0..10) of every user with
    ratings: ``uid, bucket, count``."""
    ratings = read_table(spark, data_dir, "ratings")
    return stats.rating_histogram(ratings, stats.distinct_raters(ratings)).select(
        "uid", F.col("bucket").cast("int"), "count")


USER_RATING_HISTOGRAMS_SQL = """
WITH g AS (SELECT uid, unnest(range(0, 11)) AS bucket FROM (SELECT DISTINCT uid FROM ratings)),
c AS (SELECT uid, CAST(floor(score * 2 + 0.5) AS INTEGER) AS bucket, count(*) AS n
      FROM ratings GROUP BY ALL)
SELECT g.uid, CAST(g.bucket AS INTEGER) AS bucket, coalesce(c.n, 0) AS count
FROM g LEFT JOIN c USING (uid, bucket)"""
