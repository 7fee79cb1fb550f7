"""Catalogue operators: cleaning, genre membership, genre rankings, release
order and record lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.columns import trim_ascii
from cinerank.operators.lists import desc_score, global_top, top_n
from cinerank.schemas import MOVIE_TEXT_FIELDS

# The fixed genre list that the statistics job ranks movies in.
GENRES = ["Action", "Adventure", "Animation", "Comedy", "Crime", "Documentary", "Drama",
          "Family", "Fantasy", "Foreign", "History", "Horror", "Music", "Mystery",
          "Romance", "Science", "Tv", "Thriller", "War", "Western"]

# English month names, the only ones a release date may use.
MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August",
          "September", "October", "November", "December"]

RELEASE_DATE_PATTERN = "MMMM d, yyyy"


def clean_movies(movies: DataFrame) -> DataFrame:
    """Trim code points 0..32 from both ends of the nine text fields."""
    return movies.select("mid", *[trim_ascii(F.col(c)).alias(c) for c in MOVIE_TEXT_FIELDS])


def clean_tags(tags: DataFrame) -> DataFrame:
    """Trim each tag; every row is kept, blank tags become empty strings."""
    return tags.select("uid", "mid", trim_ascii(F.col("tag")).alias("tag"), "timestamp")


def rating_problem(score, timestamp):
    """Reason a rating row is invalid, or null when it is valid: the score must
    be a half star 0.5..5.0 and the time 0 < t < 10^11 epoch seconds."""
    half = score * 2
    good_score = (score >= 0.5) & (score <= 5.0) & (half == F.floor(half))
    good_time = (timestamp > 0) & (timestamp < F.lit(100_000_000_000))
    return (F.when(score.isNull() | ~good_score, F.lit("score"))
            .when(timestamp.isNull() | ~good_time, F.lit("timestamp")))


def clean_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ratings into valid rows and a quarantine with a ``reason``."""
    marked = ratings.withColumn("reason", rating_problem(F.col("score"), F.col("timestamp")))
    valid = marked.filter(F.col("reason").isNull()).drop("reason")
    quarantine = marked.filter(F.col("reason").isNotNull())
    return valid, quarantine


def genre_membership(movies: DataFrame, genres: list[str] = GENRES) -> DataFrame:
    """``(genre, mid)`` for every genre whose name occurs, ignoring case, in
    the movie's genres text (so Music matches Musical).

    The genre list is a literal array exploded on each movie and filtered:
    no join, no shuffle, one pipelined stage."""
    names = F.array(*[F.lit(g) for g in genres])
    return (movies.filter(F.col("genres").isNotNull() & (F.col("genres") != ""))
            .select("mid", F.lower("genres").alias("g"), F.explode(names).alias("genre"))
            .filter(F.col("g").contains(F.lower(F.col("genre"))))
            .select("genre", "mid"))


def genre_top_movies(movies: DataFrame, averages: DataFrame, n: int = 10,
                     genres: list[str] = GENRES) -> DataFrame:
    """The ``n`` best-rated member movies of each genre: ``genre, rank, mid, avg``.

    Unrated movies drop out; a genre without rated members has no rows."""
    members = movies_with_average(genre_membership(movies, genres), averages)
    return top_n(members, ["genre"], desc_score("avg"), n).select(
        "genre", F.col("rank").cast("int"), "mid", "avg")


def release_date(issue):
    """Release date of an ``issue`` text such as 'March 4, 1997', else null."""
    text = trim_ascii(issue)
    shape = "^(" + "|".join(MONTHS) + ") [1-9][0-9]?, [0-9]{4}$"
    return F.when(text.rlike(shape),
                  F.to_date(F.try_to_timestamp(text, F.lit(RELEASE_DATE_PATTERN))))


def newest_movies(movies: DataFrame, averages: DataFrame, n: int = 10,
                  order: str = "date") -> DataFrame:
    """The ``n`` newest movies with their mean rating (0.0 if unrated).

    ``order='date'`` parses the release date, undated movies last.
    ``order='text'`` sorts the trimmed release text as plain text, the
    legacy order in which 'September 1, 1990' precedes 'August 26, 1997'."""
    if order == "date":
        key = release_date(F.col("issue"))
    elif order == "text":
        key = trim_ascii(F.col("issue"))
    else:
        raise ValueError(f"unknown order {order!r}")
    ranked = global_top(movies.select("mid", "issue", key.alias("_key")),
                        [F.col("_key").desc_nulls_last(), F.col("mid").asc()], n)
    return (ranked.join(averages, "mid", "left")
            .select(F.col("rank").cast("int"), "mid", trim_ascii(F.col("issue")).alias("issue"),
                    F.coalesce("avg", F.lit(0.0)).alias("score")))


def movie_info(keys: DataFrame, movies: DataFrame, averages: DataFrame) -> DataFrame:
    """Record, mean rating and a ``found`` flag for each requested ``mid``.

    Every key row is kept, also when ``mid`` is null or unknown."""
    catalogue = movies.select("mid", trim_ascii(F.col("name")).alias("name"),
                              trim_ascii(F.col("genres")).alias("genres"),
                              F.lit(True).alias("_found"))
    joined = keys.join(catalogue, "mid", "left").join(averages, "mid", "left")
    found = F.coalesce(F.col("_found"), F.lit(False))
    return joined.select(*[c for c in keys.columns], found.alias("found"), "name", "genres",
                         F.when(found, F.coalesce("avg", F.lit(0.0))).alias("score"))


def movies_with_average(movies: DataFrame, averages: DataFrame) -> DataFrame:
    """Catalogue rows with their mean rating; unrated movies drop out (an
    inner join on the one key ``mid``)."""
    return movies.join(averages, "mid")
