"""Crediting ratings to the personal feeds that came before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LIKE_ABOVE = 3.0
DAY = 86_400_000_000  # microseconds


def credit_ratings(feeds: DataFrame, ratings: DataFrame) -> DataFrame:
    """What followed each feed request.

    ``feeds`` is ``request_id, uid, route, ts`` and ``ratings`` is
    ``request_id, uid, ts, score``.  Each rating counts for the latest feed of
    its user before it, in order of ``(ts, request_id)``; ratings without one
    count for none.  Returns every feed with ``ratings``, ``likes`` and the
    time of the ``first_rating``.

    The latest feed is looked up within a user's day first and carried over
    from earlier days by one row per user and day, so a user with very many
    requests is spread over many tasks."""
    place = F.struct("ts", "request_id")
    asked = feeds.select("uid", "ts", "request_id", place.alias("feed"),
                         F.lit(None).cast("double").alias("score"))
    given = ratings.select("uid", "ts", "request_id",
                           F.when(F.lit(False), place).alias("feed"), "score")
    rows = asked.unionByName(given).withColumn("day", F.expr(f"unix_micros(ts) div {DAY}"))
    so_far = (Window.partitionBy("uid", "day").orderBy("ts", "request_id")
              .rowsBetween(Window.unboundedPreceding, 0))
    days_before = (Window.partitionBy("uid").orderBy("day")
                   .rowsBetween(Window.unboundedPreceding, -1))
    earlier = (rows.groupBy("uid", "day").agg(F.max("feed").alias("last"))
               .select("uid", "day", F.last("last", ignorenulls=True).over(days_before)
                       .alias("earlier")))
    credited = (rows.withColumn("today", F.last("feed", ignorenulls=True).over(so_far))
                .filter(F.col("score").isNotNull()).join(earlier, ["uid", "day"])
                .select(F.coalesce("today", "earlier")["request_id"].alias("request_id"),
                        "ts", "score"))
    counts = credited.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.count_if(F.col("score") > LIKE_ABOVE).alias("likes"),
        F.min("ts").alias("first_rating"))
    return feeds.join(counts, "request_id", "left").select(
        "request_id", "uid", "route", F.coalesce("ratings", F.lit(0)).alias("ratings"),
        F.coalesce("likes", F.lit(0)).alias("likes"), "first_rating")
