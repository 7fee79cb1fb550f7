"""Collaborative-filtering jobs and queries: factorisation, recommendation
lists, similarity edges, model tuning and the personal 'wish' feed.

Queries that score with given factor tables take them as arguments; the ALS
jobs train their own.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions.columns import list_length
from cinerank.operators import (blend, collaborative, events, lists, lookups, maintenance, realtime,
                                stats)
from cinerank.plans.statistics import genre_top_lists
from cinerank.session import materialise, new_run_dir
from cinerank.sources import read_table, write_table

ALS_RANK = 50
ALS_ITERATIONS = 5
ALS_REG = 0.01
ALS_SEED = 42
LIST_LENGTH = 10
SIMILARITY_CUT = 0.6
HOLDOUT_FROM = 1735689600  # 2025-01-01 00:00 UTC, epoch seconds
MILLIS_FROM = 100_000_000_000


# ---- scoring with given factors -------------------------------------------

def rated_catalogue_pairs(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Distinct ``(uid, mid)`` pairs of ratings whose movie is in the catalogue."""
    return ratings.select("uid", "mid").distinct().join(movies.select("mid"), "mid", "left_semi")


def predict_rated(spark: SparkSession, data_dir: str, user_factors: DataFrame,
                  item_factors: DataFrame) -> DataFrame:
    """Predicted score of every rated catalogue pair: ``uid, mid, prediction``."""
    pairs = rated_catalogue_pairs(read_table(spark, data_dir, "ratings"),
                                  read_table(spark, data_dir, "movies"))
    return collaborative.predict_ratings(pairs, user_factors, item_factors)


def rmse_of(spark: SparkSession, data_dir: str, user_factors: DataFrame,
            item_factors: DataFrame) -> DataFrame:
    """Error of the factors' predictions against every rating row: ``n, rmse``."""
    predicted = predict_rated(spark, data_dir, user_factors, item_factors)
    return collaborative.rmse(read_table(spark, data_dir, "ratings"), predicted)


def recommend(spark: SparkSession, data_dir: str, user_factors: DataFrame,
              item_factors: DataFrame, exclude_rated: bool = False,
              n: int = LIST_LENGTH) -> DataFrame:
    """Top ``n`` catalogue movies with positive prediction for every rater:
    ``uid, rank, mid, r``.  With ``exclude_rated`` the user's rated movies are
    removed before the cut."""
    ratings = read_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies")
    items = item_factors.join(movies.select(F.col("mid").alias("id")), "id", "left_semi")
    users = user_factors.join(ratings.select(F.col("uid").alias("id")), "id", "left_semi")
    return collaborative.user_recs(users, items, n,
                                   exclude=ratings if exclude_rated else None)


def users_without_lists(spark: SparkSession, data_dir: str, recs: DataFrame) -> DataFrame:
    """Cold-start fallback for the users that have no recommendation rows:
    ``uid, rank, mid, avg`` from their picked preferred genre's top list."""
    users = read_table(spark, data_dir, "users").join(recs.select("uid"), "uid", "left_anti")
    top = genre_top_lists(read_table(spark, data_dir, "movies"),
                          read_table(spark, data_dir, "ratings"), LIST_LENGTH)
    return blend.cold_start_fallback(users, top, seed=0)


# ---- trained factors --------------------------------------------------------

def training_triples(ratings: DataFrame) -> DataFrame:
    """Model input: every rating row as ``uid, mid, score``."""
    return ratings.select("uid", "mid", "score")


def fit_all(spark: SparkSession, data_dir: str):
    """Train the production model on every rating row."""
    return collaborative.train_als(training_triples(read_table(spark, data_dir, "ratings")),
                                   ALS_RANK, ALS_ITERATIONS, ALS_REG, ALS_SEED)


def train_als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and movie factors learned from all ratings: ``side, id, features``."""
    return collaborative.model_factors(fit_all(spark, data_dir))


def run_offline(spark: SparkSession, movies: DataFrame, ratings: DataFrame,
                out_dir: str) -> dict:
    """Train on all ratings; write factors, nested top-10 lists per rater and
    similarity edges of catalogue movies.  Returns the written paths."""
    paths = {name: f"{out_dir}/{name}" for name in
             ["factors", "user_recs", "movie_sims"]}
    model = collaborative.train_als(training_triples(ratings), ALS_RANK, ALS_ITERATIONS,
                                    ALS_REG, ALS_SEED)
    write_table(collaborative.model_factors(model), paths["factors"], cluster_by=["side", "id"])
    factors = spark.read.parquet(paths["factors"])
    items = (factors.filter(F.col("side") == "item").select("id", "features")
             .join(movies.select(F.col("mid").alias("id")), "id", "left_semi"))
    users = factors.filter(F.col("side") == "user").select("id", "features")
    recs = collaborative.user_recs(users, items, LIST_LENGTH)
    write_table(lists.nest_recs(recs, "uid"), paths["user_recs"], cluster_by=["uid"])
    # Clustering samples its input first, so the block product is written once before.
    edges = materialise(collaborative.item_similarity(items, SIMILARITY_CUT), "edges")
    write_table(edges, paths["movie_sims"], cluster_by=["mid", "rid"])
    return paths


def offline_recs_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Offline job: write factors, ten recommendations per rater and movie
    similarity edges; return the stored lists in long form."""
    out_dir = out_dir or new_run_dir(spark, "offline_recs")
    paths = run_offline(spark, read_table(spark, data_dir, "movies"),
                        read_table(spark, data_dir, "ratings"), out_dir)
    return lists.explode_recs(spark.read.parquet(paths["user_recs"]), "uid").select(
        "uid", "rank", "mid", "r")


def item_similarity_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similarity edges (cosine above 0.6, both directions) of catalogue
    movies from factors trained on all ratings."""
    model = fit_all(spark, data_dir)
    movies = read_table(spark, data_dir, "movies")
    items = (model.itemFactors.select(F.col("id").cast("bigint").alias("id"), "features")
             .join(movies.select(F.col("mid").alias("id")), "id", "left_semi"))
    return collaborative.item_similarity(items, SIMILARITY_CUT)


def fold_in_job(spark: SparkSession, data_dir: str, item_factors: DataFrame, stored: DataFrame,
                out_dir: str | None = None) -> DataFrame:
    """Fresh lists for the users with new rating events, from the stored movie
    vectors ``item_factors`` (``id, features``) and without training: ``uid, rank,
    mid, r``.

    Writes the new ``user_vectors`` and, as ``user_recs``, the ``stored`` lists
    (``uid, recs``) with those of these users replaced."""
    out_dir = out_dir or new_run_dir(spark, "fold_in")
    accepted, _ = events.parse_rating_events(read_table(spark, data_dir, "rating_log"))
    accepted = materialise(accepted, "events")
    users = accepted.select("uid").distinct()
    current = maintenance.upsert_ratings(
        read_table(spark, data_dir, "ratings").join(users, "uid", "left_semi"), accepted)
    write_table(collaborative.fold_in(current, item_factors), f"{out_dir}/user_vectors")
    vectors = spark.read.parquet(f"{out_dir}/user_vectors")
    recs = materialise(collaborative.user_recs(vectors, item_factors, LIST_LENGTH), "lists")
    write_table(realtime.replace_lists(stored, lists.nest_recs(recs, "uid")), f"{out_dir}/user_recs",
                cluster_by=["uid"])
    return recs


def als_tuning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the tuning grid (rank 30..70 by reg 1, 0.1, 0.001) and report each
    fit's training error and the winner: ``rank, reg, rmse, is_best``."""
    ratings = training_triples(read_table(spark, data_dir, "ratings")).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        results = collaborative.tune_als(ratings, max_iter=ALS_ITERATIONS, seed=ALS_SEED)
    finally:
        ratings.unpersist()
    best = min(results, key=lambda t: (t[2], t[0], t[1]))
    rows = [(rank, reg, err, (rank, reg) == best[:2]) for rank, reg, err in results]
    return spark.createDataFrame(rows, "rank INT, reg DOUBLE, rmse DOUBLE, is_best BOOLEAN")


def als_halving_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose rank and regularisation by successive halving, measured on the ratings
    from 2025 on after training on the earlier ones: ``rank, reg, iterations, rmse,
    is_best``, one row per fit."""
    ratings = read_table(spark, data_dir, "ratings").filter(F.col("timestamp") < MILLIS_FROM)
    train = training_triples(ratings.filter(F.col("timestamp") < HOLDOUT_FROM)).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        fits = collaborative.halve_als(
            train, training_triples(ratings.filter(F.col("timestamp") >= HOLDOUT_FROM)), seed=ALS_SEED)
    finally:
        train.unpersist()
    most = max(fit[2] for fit in fits)
    best = next(fit for fit in fits if fit[2] == most)
    return spark.createDataFrame([(*fit, fit == best) for fit in fits],
                                 "rank INT, reg DOUBLE, iterations INT, rmse DOUBLE, is_best BOOLEAN")


def als_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ratings before 2025 and measure the error on the newer ones
    whose user and movie were both seen in training: ``n, rmse``."""
    ratings = read_table(spark, data_dir, "ratings").filter(F.col("timestamp") < MILLIS_FROM)
    train = training_triples(ratings.filter(F.col("timestamp") < HOLDOUT_FROM))
    test = ratings.filter(F.col("timestamp") >= HOLDOUT_FROM).select("uid", "mid", "score")
    model = collaborative.train_als(train, ALS_RANK, ALS_ITERATIONS, ALS_REG, ALS_SEED)
    scored = model.transform(test)
    return scored.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(F.pow(
        F.col("score") - F.col("prediction").cast("double"), 2))).alias("rmse"))


# ---- personal feeds -----------------------------------------------------------

def personal_feed(requests: DataFrame, listed: DataFrame, users: DataFrame,
                  genre_top: DataFrame, movies: DataFrame, averages: DataFrame,
                  source: str) -> DataFrame:
    """Finish a personal feed for requests ``request_id, uid, n``.

    ``listed`` holds each request's ranked rows ``request_id, rank, mid, r``.
    Requests without rows fall back to the first ``n`` of their picked
    preferred genre's top list.  Rows are hydrated to catalogue movies with
    their mean rating; ``source`` names where each row came from."""
    from_list = listed.withColumn("source", F.lit(source))
    missing = requests.join(listed.select("request_id").distinct(), "request_id", "left_anti")
    fallback = (missing.join(blend.preferred_genre(users, 0), "uid")
                .join(genre_top, "genre")
                .filter(F.col("rank") <= F.col("n"))
                .select("request_id", "rank", "mid", F.col("avg").alias("r"),
                        F.lit("fallback").alias("source")))
    return lists.hydrate(from_list.unionByName(fallback), "request_id", movies, averages,
                         carry=["source"]).select(
        "request_id", "rank", "mid", "r", "score", "source")


def feed_requests(spark: SparkSession, data_dir: str, route: str) -> DataFrame:
    """Requests of a personal-feed route from known users: ``request_id, uid, n``."""
    reqs = lookups.known_user_requests(
        lookups.route(read_table(spark, data_dir, "api_requests"), route),
        read_table(spark, data_dir, "users"))
    return reqs.select("request_id", "uid", list_length(F.col("num"), LIST_LENGTH).alias("n"))


def wish_feed(spark: SparkSession, data_dir: str, stored: DataFrame | None = None) -> DataFrame:
    """Personal 'wish' feed from stored collaborative-filtering lists, with the
    preferred-genre fallback, hydrated to movies.

    ``stored`` holds the lists that :func:`offline_recs_job` returned (``uid,
    rank, mid, r``); without it that job runs first."""
    ratings = read_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies")
    reqs = feed_requests(spark, data_dir, "wish")
    if stored is None:
        stored = offline_recs_job(spark, data_dir)
    listed = (reqs.join(stored, "uid").filter(F.col("rank") <= F.col("n"))
              .select("request_id", "rank", "mid", "r"))
    top = genre_top_lists(movies, ratings, LIST_LENGTH)
    return personal_feed(reqs, listed, read_table(spark, data_dir, "users"), top, movies,
                         stats.average_scores(ratings), "als")
