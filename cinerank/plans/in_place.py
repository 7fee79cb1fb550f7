"""Upkeep of stored tables by small batches: each job rewrites only the parts of
a keyed table that its batch touches (see :mod:`cinerank.sources.keyed`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators import events, maintenance, search
from cinerank.plans.upkeep import UPSERT_RATINGS_SQL
from cinerank.session import materialise, new_run_dir
from cinerank.sources import (change_keyed_table, create_keyed_table, read_keyed_table, read_table)

RATING_KEY = ["uid", "mid"]


def upsert_keyed_ratings(spark: SparkSession, table: str, new: DataFrame,
                         path: str | None = None) -> list[int]:
    """Merge rating events (``uid, mid, score, timestamp, seq``) into the keyed
    ratings table; return the parts that were rewritten."""
    new = materialise(new, "events")
    return change_keyed_table(spark, table, new, lambda held: maintenance.upsert_ratings(held, new),
                              path or new_run_dir(spark, "ratings_change"))


def tag_keyed_documents(spark: SparkSession, documents: str, postings: str, new: DataFrame,
                        path: str | None = None) -> list[int]:
    """Append tags (``uid, mid, tag, ts, request_id``) to the search documents that
    they name and index these anew. Both tables are keyed by ``mid``. Tags of movies
    without a document are left out. Returns the parts of the documents that were
    rewritten."""
    path = path or new_run_dir(spark, "tags_change")
    new = materialise(new, "tags")

    def retag(held: DataFrame) -> DataFrame:
        touched = maintenance.append_search_tags(held, new).withColumnRenamed("tags", "_tags")
        changed = held.join(touched, "mid").drop("tags").withColumnRenamed("_tags", "tags")
        return held.join(touched, "mid", "left_anti").unionByName(changed)

    parts = change_keyed_table(spark, documents, new, retag, f"{path}/documents")
    touched = read_keyed_table(spark, documents).join(new.select("mid"), "mid", "left_semi")
    change_keyed_table(spark, postings, new, lambda held: search.refresh_postings(held, touched),
                       f"{path}/postings")
    return parts


def keyed_upsert_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the ratings as a keyed table, merge the events of the log into it in
    place and return its rows."""
    out_dir = out_dir or new_run_dir(spark, "keyed_ratings")
    table = out_dir.rstrip("/").rsplit("/", 1)[-1].replace("-", "_")
    create_keyed_table(read_table(spark, data_dir, "ratings"), table, RATING_KEY, f"{out_dir}/ratings")
    accepted, _ = events.parse_rating_events(read_table(spark, data_dir, "rating_log"))
    upsert_keyed_ratings(spark, table, accepted, f"{out_dir}/change")
    return read_keyed_table(spark, table)


# Reference SQL (DuckDB): a pair is merged whether or not its part is rewritten alone.
KEYED_UPSERT_SQL = UPSERT_RATINGS_SQL
