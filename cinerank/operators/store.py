"""Folding what a real-time job wrote, batch by batch, into one row per user."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def finished_writes(writes: DataFrame, batches: DataFrame) -> DataFrame:
    """The writes of batches that have a committed time."""
    done = batches.filter(F.col("committed").isNotNull())
    return writes.join(done.select("batch"), "batch", "left_semi")


def compact_writes(writes: DataFrame, snapshot: DataFrame | None = None) -> DataFrame:
    """``uid, batch, recs, rated`` of every user with a write.

    ``recs`` is the user's last list, an empty one included; ``rated`` has the
    last change of every movie, in order of ``mid``.  Writes are ordered by
    ``(batch, write_id)``.  A ``snapshot`` of earlier batches comes before all
    ``writes``, so compacting in steps gives the same rows as compacting once."""
    columns = ["uid", "batch", "write_id", "recs", "rated"]
    rows = writes.select(*columns)
    if snapshot is not None:  # a null write_id sorts before every other
        rows = rows.unionByName(snapshot.withColumn("write_id", F.lit(None).cast("long"))
                                .select(*columns))
    order = F.struct("batch", "write_id")
    lists = rows.groupBy("uid").agg(F.max("batch").alias("batch"),
                                    F.max_by("recs", order).alias("recs"))
    changes = rows.select("uid", order.alias("at"), F.explode("rated").alias("item"))
    rated = (changes.groupBy("uid", F.col("item.mid").alias("mid"))
             .agg(F.max_by("item", "at").alias("item"))
             .groupBy("uid").agg(F.sort_array(F.collect_list("item")).alias("rated")))
    nothing = F.array().cast(writes.schema["rated"].dataType)
    return lists.join(rated, "uid", "left").select(
        "uid", "batch", "recs", F.coalesce("rated", nothing).alias("rated"))


def list_hits(writes: DataFrame) -> DataFrame:
    """For every rating that a batch stored, its place in the user's list before:
    ``uid, batch, mid, score, list_batch, position``.

    The list before is the last one of the user's latest earlier batch, however
    old; ``position`` is null where it does not hold the movie.  A write that was
    tried again adds nothing."""
    lists = writes.groupBy("uid", "batch").agg(F.max_by("recs", "write_id").alias("recs"))
    earlier = F.lag(F.struct("batch", "recs")).over(Window.partitionBy("uid").orderBy("batch"))
    rated = (writes.select("uid", "batch", "write_id", F.inline("rated"))
             .groupBy("uid", "batch", "mid").agg(F.max_by("score", "write_id").alias("score")))
    position = F.array_position(F.col("before.recs.rid"), F.col("mid"))
    return rated.join(lists.select("uid", "batch", earlier.alias("before")), ["uid", "batch"]).select(
        "uid", "batch", "mid", "score", F.col("before.batch").alias("list_batch"),
        F.nullif(position, F.lit(0)).cast("int").alias("position"))
