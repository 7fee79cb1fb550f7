"""Jobs over the stored lists of the offline and the real-time job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import blend, lists, store
from cinerank.plans.statistics import GENRE_TOP_MOVIES_SQL, genre_top_lists
from cinerank.session import new_run_dir
from cinerank.sources import read_table

LIST_LENGTH = 10


def compact_stream_store(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Compact the finished batches of the real-time job into a snapshot with
    one row per user: ``uid, batch, recs, rated``.  Writes of unfinished batches
    are neither used nor touched."""
    path = f"{out_dir or new_run_dir(spark, 'stream_store')}/snapshot"
    writes = store.finished_writes(read_table(spark, data_dir, "store_writes"),
                                   read_table(spark, data_dir, "store_batches"))
    store.compact_writes(writes).write.parquet(path)
    return spark.read.parquet(path)


def stored_feeds_job(spark: SparkSession, data_dir: str, offline: DataFrame,
                     out_dir: str | None = None) -> DataFrame:
    """Build every user's next feed from stored lists: ``uid, rank, mid, r, source``.

    ``offline`` (``uid, mid, r``) is stored as a table first, and the real-time
    lists come from the compacted store.  A movie in both lists adds up its
    weighted scores.  Users left without a catalogue movie get the top list of
    a preferred genre.  The finished feeds are written with each user's rows
    together."""
    out_dir = out_dir or new_run_dir(spark, "stored_feeds")
    offline.select("uid", "mid", "r").write.parquet(f"{out_dir}/offline_lists")
    offline = spark.read.parquet(f"{out_dir}/offline_lists")
    realtime = lists.explode_recs(compact_stream_store(spark, data_dir, out_dir), "uid")
    users, movies = (read_table(spark, data_dir, name) for name in ("users", "movies"))

    known = [(rows.join(movies.select("mid"), "mid", "left_semi")
              .join(users.select("uid"), "uid", "left_semi"), weight)
             for rows, weight in ((offline, blend.WEIGHTS["similar"]),
                                  (realtime, blend.WEIGHTS["realtime"]))]
    merged = blend.merge_lists(known, LIST_LENGTH).withColumn("source", F.lit("stored"))
    top = genre_top_lists(movies, read_table(spark, data_dir, "ratings"), LIST_LENGTH)
    without = users.join(merged.select("uid"), "uid", "left_anti")
    fallback = blend.cold_start_fallback(without, top, seed=0).select(
        "uid", F.col("rank").cast("int"), "mid", F.col("avg").alias("r"),
        F.lit("fallback").alias("source"))
    (merged.unionByName(fallback).repartition("uid").sortWithinPartitions("uid", "rank")
     .write.parquet(f"{out_dir}/feeds"))
    return spark.read.parquet(f"{out_dir}/feeds")


def realtime_hits_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What users rated next, against the real-time list they had: ``uid, batch,
    mid, score, list_batch, position``.  Also writes ``by_position``: how many
    ratings each place got, and how many of them above 3."""
    out_dir = out_dir or new_run_dir(spark, "realtime_hits")
    writes = store.finished_writes(read_table(spark, data_dir, "store_writes"),
                                   read_table(spark, data_dir, "store_batches"))
    store.list_hits(writes).write.parquet(f"{out_dir}/hits")
    hits = spark.read.parquet(f"{out_dir}/hits")
    (hits.groupBy("position").agg(F.count("*").alias("ratings"), F.count_if(F.col("score") > 3).alias("liked"))
     .write.parquet(f"{out_dir}/by_position"))
    return hits


REALTIME_HITS_SQL = """
WITH w AS (SELECT * FROM store_writes
           WHERE batch IN (SELECT batch FROM store_batches WHERE committed IS NOT NULL)),
l AS (SELECT uid, batch, arg_max(recs, write_id) AS recs FROM w GROUP BY uid, batch),
p AS (SELECT uid, batch, lag(batch) OVER u AS list_batch, lag(recs) OVER u AS recs
      FROM l WINDOW u AS (PARTITION BY uid ORDER BY batch)),
i AS (SELECT uid, batch, write_id, unnest(rated) AS item FROM w),
r AS (SELECT uid, batch, item.mid AS mid, arg_max(item.score, write_id) AS score
      FROM i GROUP BY uid, batch, item.mid)
SELECT r.uid, r.batch, r.mid, r.score, p.list_batch,
       CAST(nullif(list_position([e.rid FOR e IN p.recs], r.mid), 0) AS INTEGER) AS position
FROM r JOIN p USING (uid, batch)"""

COMPACT_STREAM_STORE_SQL = """
WITH w AS (SELECT * FROM store_writes
           WHERE batch IN (SELECT batch FROM store_batches WHERE committed IS NOT NULL)),
i AS (SELECT uid, batch, write_id, unnest(rated) AS item FROM w),
m AS (SELECT uid, item.mid AS mid, arg_max(item, (batch, write_id)) AS item
      FROM i GROUP BY uid, item.mid),
r AS (SELECT uid, list(item ORDER BY mid) AS rated FROM m GROUP BY uid),
l AS (SELECT uid, max(batch) AS batch, arg_max(recs, (batch, write_id)) AS recs FROM w GROUP BY uid)
SELECT l.uid, l.batch, l.recs, coalesce(r.rated, []) AS rated FROM l LEFT JOIN r USING (uid)"""


def stored_feeds_sql(offline_sql: str) -> str:
    """Reference SQL of the stored feeds, given SQL for the offline lists."""
    return f"""
WITH o AS (SELECT uid, mid, max(r) AS r FROM ({offline_sql}) GROUP BY uid, mid),
e AS (SELECT uid, unnest(recs) AS e FROM ({COMPACT_STREAM_STORE_SQL})),
t AS (SELECT uid, e.rid AS mid, max(e.r) AS r FROM e GROUP BY uid, e.rid),
w AS (SELECT uid, mid, 0.3 * coalesce(o.r, 0) + 0.4 * coalesce(t.r, 0) AS r
      FROM o FULL JOIN t USING (uid, mid)),
s AS (SELECT uid, row_number() OVER (PARTITION BY uid ORDER BY round(r, 9) DESC, mid) AS rank,
             mid, r
      FROM w WHERE uid IN (SELECT uid FROM users) AND mid IN (SELECT mid FROM movies)),
u AS (SELECT uid, pref_genres, len(coalesce(pref_genres, [])) AS k FROM users
      WHERE uid NOT IN (SELECT uid FROM s)),
p AS (SELECT uid, split_part(pref_genres[((uid % k) + k) % k + 1], ' ', 1) AS genre
      FROM u WHERE k > 0)
SELECT uid, CAST(rank AS INTEGER) AS rank, mid, r, 'stored' AS source FROM s WHERE rank <= 10
UNION ALL
SELECT p.uid, CAST(g.rank AS INTEGER), g.mid, g.avg, 'fallback'
FROM p JOIN ({GENRE_TOP_MOVIES_SQL}) g USING (genre)"""
