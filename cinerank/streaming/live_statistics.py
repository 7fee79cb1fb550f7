"""Popularity statistics that stay current while ratings stream in.

The state holds each user's current ratings.  An event that changes one gives the
old and the new score and month, so a micro-batch adds and subtracts just that and
no statistic is ever counted anew.  No event is too late: it is placed by its own
time, and may move a rating to an earlier month.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from cinerank.functions.columns import epoch_seconds, year_month
from cinerank.operators import events
from cinerank.operators.lookups import latest_rating_per_pair
from cinerank.streaming import jobs

#: A user's current ratings.  ``first`` is the time that counts; ``last_time`` and
#: ``last_seq`` are those of the last event, null if only the stored table has the rating.
CURRENT = ("mids array<long>, scores array<double>, first array<long>, stored array<boolean>, "
           "last_time array<long>, last_seq array<long>")
CHANGES = "uid long, mid long, old_score double, old_time long, score double, time long"
COUNTS = T.StructType([T.StructField("yearmonth", T.IntegerType()), T.StructField("mid", T.LongType()),
                       T.StructField("count", T.LongType()), T.StructField("total", T.DoubleType())])


class CurrentRatings(StatefulProcessor):
    """Emits one row for each rating that a micro-batch adds or changes."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.current = handle.getValueState("current", CURRENT)

    def handleInitialState(self, key, initialState: Row, timerValues) -> None:
        n = len(initialState["mids"])
        self.current.update((list(initialState["mids"]), list(initialState["scores"]),
                             list(initialState["first"]), [True] * n, [None] * n, [None] * n))

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        held = {row[0]: row[1:] for row in zip(*(self.current.get() or ()))}
        before = {}
        for row in rows:
            mid, score, at = row["mid"], row["score"], row["timestamp"]
            old = held.get(mid)
            before.setdefault(mid, old)
            if old is None:
                held[mid] = (score, at, False, at, row["seq"])
                continue
            last_score, first, stored, last_time, last_seq = old
            if last_time is None or (at, row["seq"], score) > (last_time, last_seq, last_score):
                last_score, last_time, last_seq = score, at, row["seq"]
            held[mid] = (last_score, first if stored else min(first, at), stored, last_time, last_seq)
        self.current.update(tuple(map(list, zip(*((mid, *rest) for mid, rest in held.items())))))
        for mid, old in before.items():
            new = held[mid]
            if old is None or old[:2] != new[:2]:
                yield Row(uid=key[0], mid=mid, old_score=old and old[0], old_time=old and old[1],
                          score=new[0], time=new[1])

    def close(self) -> None:
        pass


def _month(time: Column) -> Column:
    return year_month(epoch_seconds(time)).alias("yearmonth")


def _counted(rows: DataFrame) -> DataFrame:
    """``yearmonth, mid, count, total`` from rows with ``n`` and ``score``."""
    return rows.groupBy("yearmonth", "mid").agg(F.sum("n").alias("count"), F.sum("score").alias("total"))


def _write_changes(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    one = lambda n, time, score: F.struct(F.lit(n).alias("n"), F.col(time).alias("time"),
                                          (F.lit(n) * F.col(score)).alias("score"))
    rows = batch.select("mid", F.inline(F.array(one(-1, "old_time", "old_score"), one(1, "time", "score"))))
    _counted(rows.filter("time is not null").select(_month(F.col("time")), "mid", "n", "score")).write.mode(
        "overwrite").parquet(f"{out_dir}/changes/{jobs.BATCH_COL}={batch_id}")


def start_live_statistics(lines: DataFrame, ratings: DataFrame, out_dir: str, checkpoint: str,
                          available_now: bool = False, interval: str = "2 seconds") -> StreamingQuery:
    """Keep counts and score totals per month and movie current from log ``lines``.

    ``ratings`` is counted and taken into the state when the stream first starts.
    Every micro-batch writes its changes to a folder of its own, which a repeated
    one replaces; :func:`monthly_statistics` adds them up."""
    jobs.use_rocksdb(lines.sparkSession)
    pairs = latest_rating_per_pair(ratings)
    base = f"{out_dir}/base"
    if not jobs.path_exists(lines.sparkSession, f"{base}/_SUCCESS"):
        _counted(pairs.select(_month(F.col("first_ts")), "mid", F.lit(1).alias("n"), "score")).write.mode(
            "overwrite").parquet(base)
    pair = F.struct("mid", "score", "first_ts")
    known = pairs.groupBy("uid").agg(F.collect_list(pair).alias("p")).select(
        "uid", F.col("p.mid").alias("mids"), F.col("p.score").alias("scores"), F.col("p.first_ts").alias("first"))
    accepted, _ = events.parse_rating_events(lines)
    changes = accepted.groupBy("uid").transformWithState(
        CurrentRatings(), CHANGES, "Update", "None", initialState=known.groupBy("uid"))
    writer = changes.writeStream.option("checkpointLocation", checkpoint).outputMode("update")
    trigger = {"availableNow": True} if available_now else {"processingTime": interval}
    return writer.trigger(**trigger).foreachBatch(
        lambda batch, batch_id: _write_changes(batch, batch_id, out_dir)).start()


def monthly_statistics(spark: SparkSession, out_dir: str) -> DataFrame:
    """``yearmonth, mid, count, total`` as of the last finished micro-batch."""
    changes = jobs.read_batches(spark, f"{out_dir}/changes", COUNTS).drop(jobs.BATCH_COL)
    rows = spark.read.schema(COUNTS).parquet(f"{out_dir}/base").unionByName(changes)
    return rows.groupBy("yearmonth", "mid").agg(
        F.sum("count").alias("count"), F.sum("total").alias("total")).filter("count > 0")
