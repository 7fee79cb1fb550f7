"""Key lookups answered for whole tables of requests at once: user names to
profiles, users to their rated movies, pairs to stored ratings, movies and
pairs to tag rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def route(requests: DataFrame, name: str) -> DataFrame:
    """The service requests of one route."""
    return requests.filter(F.col("route") == F.lit(name))


def profiles_by_name(users: DataFrame) -> DataFrame:
    """One profile per exact user name: the smallest uid holding it."""
    return (users.groupBy("username")
            .agg(F.min(F.struct("uid", "first")).alias("p"))
            .select("username", F.col("p.uid").alias("uid"), F.col("p.first").alias("first")))


def resolve_users(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Every request with ``found``, ``uid`` and ``first`` of its user name.

    Names match exactly: case, spaces and Unicode forms matter."""
    found = profiles_by_name(users).withColumn("found", F.lit(True))
    return (requests.join(found, "username", "left")
            .withColumn("found", F.coalesce("found", F.lit(False))))


def known_user_requests(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Requests whose user name belongs to a profile, with that user's ``uid``."""
    return requests.join(profiles_by_name(users).select("username", "uid"), "username")


def latest_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """For each ``(uid, mid)``: the score and time of the row with the largest
    ``(timestamp, score)``, and the pair's first timestamp."""
    return (ratings.groupBy("uid", "mid")
            .agg(F.max(F.struct("timestamp", "score")).alias("last"),
                 F.min("timestamp").alias("first_ts"))
            .select("uid", "mid", F.col("last.score").alias("score"),
                    F.col("last.timestamp").alias("timestamp"), "first_ts"))


def user_rated_movies(requests: DataFrame, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """For each request ``(request_id, uid)``: every catalogue movie the user
    rated, with the user's own latest score and its time."""
    wanted = requests.select("uid").distinct()
    pairs = latest_rating_per_pair(ratings.join(wanted, "uid", "left_semi")
                                   .join(movies.select("mid"), "mid", "left_semi"))
    return requests.select("request_id", "uid").join(pairs, "uid").select(
        "request_id", "mid", "score", "timestamp")


def lookup_ratings(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """For each ``(uid, mid)`` row: ``found`` and the latest stored rating."""
    wanted = pairs.select("uid", "mid").distinct()
    stored = latest_rating_per_pair(ratings.join(wanted, ["uid", "mid"], "left_semi"))
    return (pairs.join(stored, ["uid", "mid"], "left")
            .select(*pairs.columns, F.col("score").isNotNull().alias("found"),
                    F.col("score").alias("old_score"), F.col("timestamp").alias("old_timestamp")))


def movie_tags(keys: DataFrame, tags: DataFrame) -> DataFrame:
    """All tag rows of each requested movie, repeats kept."""
    return keys.select("request_id", "mid").join(tags, "mid").select(
        "request_id", "uid", "mid", "tag", "timestamp")


def user_movie_tags(pairs: DataFrame, tags: DataFrame) -> DataFrame:
    """All tag rows each requested ``(uid, mid)`` pair gave, repeats kept."""
    return pairs.select("request_id", "uid", "mid").join(tags, ["uid", "mid"]).select(
        "request_id", "uid", "mid", "tag", "timestamp")


def resolve_users_by_id(keys: DataFrame, users: DataFrame) -> DataFrame:
    """Every key row ``uid`` with the profile's ``username`` and ``first`` and
    a ``found`` flag."""
    profiles = users.select("uid", "username", "first", F.lit(True).alias("found"))
    return (keys.join(profiles, "uid", "left")
            .withColumn("found", F.coalesce("found", F.lit(False))))


def exclude_rated(candidates: DataFrame, rated: DataFrame) -> DataFrame:
    """Candidate ``(uid, mid)`` rows the user has never rated."""
    return candidates.join(rated.select("uid", "mid"), ["uid", "mid"], "left_anti")


def pair_similarity(pairs: DataFrame, sims: DataFrame) -> DataFrame:
    """Similarity of each ``(mid, rid)`` pair looked up in that direction,
    0.0 when there is no edge."""
    return (pairs.join(sims.select("mid", "rid", "r"), ["mid", "rid"], "left")
            .withColumn("r", F.coalesce("r", F.lit(0.0))))
