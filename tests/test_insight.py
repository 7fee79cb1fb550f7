import pytest
from pyspark.sql import functions as F

from cinerank.operators import  conversion, store


def test_ratings_are_credited_across_days(spark):
    # Made-up requests: a feed, a rating days later, another feed at the same time as a rating.
    feeds = spark.createDataFrame([(1, 7, "wish", 0), (5, 7, "guess", 400_000)],
                                  "request_id long, uid long, route string, s long")
    ratings = spark.createDataFrame([(2, 7, 300_000, 4.0), (4, 7, 400_000, 2.0), (6, 7, 400_000, 5.0),
                                     (3, 8, 10, 5.0)], "request_id long, uid long, s long, score double")
    at = F.timestamp_seconds("s")
    got = conversion.credit_ratings(feeds.withColumn("ts", at), ratings.withColumn("ts", at)).collect()
    assert sorted((r.request_id, r.ratings, r.likes) for r in got) == [(1, 2, 1), (5, 1, 1)]


def test_compacting_in_steps_equals_compacting_once(spark, tiny):
    writes = store.finished_writes(spark.read.parquet(tiny + "/store_writes.parquet"),
                                   spark.read.parquet(tiny + "/store_batches.parquet"))
    middle = writes.agg(F.percentile_approx("batch", 0.5)).first()[0]
    early = store.compact_writes(writes.filter(F.col("batch") <= middle))
    steps = store.compact_writes(writes.filter(F.col("batch") > middle), early)
    once = {tuple(r) for r in map(str, store.compact_writes(writes).collect())}
    assert {tuple(r) for r in map(str, steps.collect())} == once
