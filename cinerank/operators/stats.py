"""Popularity statistics over the ratings history and the tags.

All aggregates here are decomposable, so Spark computes them partially on the
map side: a movie holding a third of all ratings is pre-counted in every task
and only one partial row per task reaches the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.columns import epoch_seconds, trim_ascii, year_month
from cinerank.operators.lists import global_top

HISTOGRAM_BUCKETS = 11  # half stars 0.0 .. 5.0 map to buckets 0 .. 10


def rating_months(ratings: DataFrame) -> DataFrame:
    """Each rating with the UTC calendar month ``yyyyMM`` of its time
    (millisecond timestamps are read as such)."""
    return ratings.select("uid", "mid", "score",
                          year_month(epoch_seconds(F.col("timestamp"))).alias("yearmonth"))


def rating_counts(ratings: DataFrame) -> DataFrame:
    """All-time number of rating rows per movie."""
    return ratings.groupBy("mid").agg(F.count(F.lit(1)).alias("count"))


def monthly_rating_counts(ratings: DataFrame) -> DataFrame:
    """Number of rating rows per movie per calendar month."""
    return (rating_months(ratings).groupBy("yearmonth", "mid")
            .agg(F.count(F.lit(1)).alias("count")))


def average_scores(ratings: DataFrame) -> DataFrame:
    """Plain mean score per movie: every row counts, no minimum, no smoothing."""
    return ratings.groupBy("mid").agg(F.avg("score").alias("avg"))


def tags_per_movie(tags: DataFrame) -> DataFrame:
    """Distinct trimmed tags of each movie, sorted by code point, joined by '|'.

    ``collect_set`` de-duplicates map-side, so a heavily tagged movie sends
    only its distinct tags per task."""
    return (tags.select("mid", trim_ascii(F.col("tag")).alias("tag"))
            .groupBy("mid").agg(F.array_join(F.sort_array(F.collect_set("tag")), "|")
                                .alias("tags")))


def distinct_raters(ratings: DataFrame) -> DataFrame:
    """Users with at least one rating."""
    return ratings.select("uid").distinct()


def most_rated_movies(counts: DataFrame, n: int = 10) -> DataFrame:
    """Global top ``n`` movies by all-time rating count, ties by smaller id."""
    return global_top(counts, [F.col("count").desc(), F.col("mid").asc()], n).select(
        F.col("rank").cast("int"), "mid", "count")


def hot_movies(monthly: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` monthly count rows, latest month first, then by count.

    The list runs on into earlier months, so a movie can appear twice."""
    order = [F.col("yearmonth").desc(), F.col("count").desc(), F.col("mid").asc()]
    return global_top(monthly, order, n).select(
        F.col("rank").cast("int"), "yearmonth", "mid", "count")


def rating_histogram(ratings: DataFrame, uids: DataFrame) -> DataFrame:
    """Zero-filled half-star histogram of each requested user's ratings.

    ``bucket = floor(score * 2 + 0.5)``; buckets outside 0..10 are not counted.
    Counting runs on the ratings of the requested users only and is then
    left-joined onto the eleven buckets of every requested user."""
    wanted = uids.select("uid").distinct()
    counted = (ratings.join(wanted, "uid", "left_semi")
               .select("uid", F.floor(F.col("score") * 2 + 0.5).cast("int").alias("bucket"))
               .filter(F.col("bucket").between(0, HISTOGRAM_BUCKETS - 1))
               .groupBy("uid", "bucket").agg(F.count(F.lit(1)).alias("count")))
    grid = wanted.select("uid", F.explode(
        F.sequence(F.lit(0), F.lit(HISTOGRAM_BUCKETS - 1))).alias("bucket"))
    return (grid.join(counted, ["uid", "bucket"], "left")
            .select("uid", "bucket", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))
