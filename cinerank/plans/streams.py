"""Streaming jobs run over a folder of stored tables.

Each function reads ``rating_log.parquet`` in ``data_dir`` as a stream, runs
its streaming job until everything available has been processed, and returns
the job's result table.  Checkpoints go to the session's shared checkpoint
folder; outputs to a fresh run folder unless ``out_dir`` is given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators.catalog import genre_top_movies
from cinerank.plans.statistics import MONTH_OF_RATING
from cinerank.plans.upkeep import UPSERT_RATINGS_SQL
from cinerank.session import new_checkpoint_dir, new_run_dir
from cinerank.sources import read_table
from cinerank.streaming import jobs, live_statistics

FORWARDED = "seq BIGINT, key STRING, value STRING"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored log as a stream.  A file stream takes a folder or a pattern;
    this pattern names the table alone, be it one file or a folder of files.
    A pattern may match nothing, so a missing table is looked for first."""
    read_table(spark, data_dir, "rating_log")
    return jobs.log_stream(spark, f"{data_dir.rstrip('/')}/rating_log.parque[t]")


def _finish(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def log_filter_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forward the marked text of every rating-log line: ``seq, key, value``."""
    out_dir = out_dir or new_run_dir(spark, "log_filter")
    _finish(jobs.start_log_filter(_lines(spark, data_dir), f"{out_dir}/forwarded",
                                  new_checkpoint_dir(spark, "log_filter"), available_now=True))
    return spark.read.schema(FORWARDED).parquet(f"{out_dir}/forwarded")


def parse_rating_events(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Accepted rating events of the streamed log; malformed events are
    written to a quarantine table."""
    out_dir = out_dir or new_run_dir(spark, "rating_events")
    _finish(jobs.start_event_parser(_lines(spark, data_dir), out_dir,
                                    new_checkpoint_dir(spark, "rating_events"),
                                    available_now=True))
    return jobs.read_batches(spark, f"{out_dir}/events", jobs.EVENT_SCHEMA).drop(jobs.BATCH_COL)


def ratings_upsert_stream(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """The ratings table kept current from the streamed log: each arriving
    event overwrites the stored score, the first timestamp stays."""
    out_dir = out_dir or new_run_dir(spark, "ratings_upsert")
    _finish(jobs.start_ratings_upsert(_lines(spark, data_dir), out_dir,
                                      new_checkpoint_dir(spark, "ratings_upsert"),
                                      available_now=True))
    deltas = jobs.read_batches(spark, f"{out_dir}/deltas", jobs.DELTA_SCHEMA)
    return jobs.current_ratings(read_table(spark, data_dir, "ratings"), deltas)


def recent_ratings_stream(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Each user's twenty latest rating events, kept as streaming state:
    ``uid, recent``."""
    out_dir = out_dir or new_run_dir(spark, "recent_history")
    _finish(jobs.start_recent_history(_lines(spark, data_dir), out_dir,
                                      new_checkpoint_dir(spark, "recent_history"),
                                      available_now=True))
    return jobs.latest_per_key(jobs.read_batches(spark, f"{out_dir}/recent", jobs.RECENT_SCHEMA),
                               "uid")


def streaming_recs_job(spark: SparkSession, data_dir: str, sims: DataFrame,
                       out_dir: str | None = None) -> DataFrame:
    """Real-time job over the streamed log with similarity edges ``sims``;
    returns the stored lists in long form ``uid, rank, mid, r``."""
    out_dir = out_dir or new_run_dir(spark, "stream_recs")
    _finish(jobs.start_stream_recs(_lines(spark, data_dir), read_table(spark, data_dir, "ratings"),
                                   sims, out_dir, new_checkpoint_dir(spark, "stream_recs"),
                                   available_now=True))
    return jobs.stored_lists(spark, out_dir)


def queue_events_job(records: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Rating events of a stream of queue records: ``partition, offset, arrived,
    uid, mid, score, timestamp``.  Malformed events are written to a quarantine
    table with their place and payload."""
    spark = records.sparkSession
    out_dir = out_dir or new_run_dir(spark, "queue_events")
    _finish(jobs.start_queue_events(records, out_dir, new_checkpoint_dir(spark, "queue_events"),
                                    available_now=True))
    return jobs.read_batches(spark, f"{out_dir}/events", jobs.QUEUE_EVENT_SCHEMA).drop(jobs.BATCH_COL)


def live_statistics_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Popularity statistics of the current ratings, kept up by the streamed log:
    ``yearmonth, mid, count, avg``.

    A changed score replaces the old one.  Also writes ``movies`` (all-time count
    and mean of each movie) and ``genre_top`` (the ten best-rated movies of each
    genre) under a new folder of ``out_dir``.  Run again with the same ``out_dir`` and
    ``checkpoint``, the job goes on where it stopped."""
    out_dir = out_dir or new_run_dir(spark, "live_statistics")
    _finish(live_statistics.start_live_statistics(
        _lines(spark, data_dir), read_table(spark, data_dir, "ratings"), out_dir,
        checkpoint or new_checkpoint_dir(spark, "live_statistics"), available_now=True))
    reports = f"{out_dir}/reports/{uuid.uuid4().hex}"
    live_statistics.monthly_statistics(spark, out_dir).write.parquet(f"{reports}/months")
    months = spark.read.parquet(f"{reports}/months")
    (months.groupBy("mid").agg(F.sum("count").alias("count"), (F.sum("total") / F.sum("count")).alias("avg"))
     .write.parquet(f"{reports}/movies"))
    genre_top_movies(read_table(spark, data_dir, "movies"), spark.read.parquet(f"{reports}/movies").select(
        "mid", "avg")).write.parquet(f"{reports}/genre_top")
    return months.select("yearmonth", "mid", "count", (F.col("total") / F.col("count")).alias("avg"))


LIVE_STATISTICS_SQL = f"""
SELECT {MONTH_OF_RATING} AS yearmonth, mid, count(*) AS count, avg(score) AS avg
FROM ({UPSERT_RATINGS_SQL}) GROUP BY ALL"""
