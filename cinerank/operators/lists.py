"""Ranked lists: top-n per key, nesting, export and hydration.

Lists are kept in *long form*, one row per ``(key, rank, id, r)``.  Nested
arrays are only an import and export shape.

Top-n per key uses ``row_number() <= n`` with a literal ``n``.  Spark plans
that as a partial ``WindowGroupLimit`` before the shuffle, so every map task
sends at most ``n`` rows per key: a hot key (one movie with a third of all
ratings) costs no more shuffle than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.columns import fixed6_text

ROUND_DIGITS = 9


def desc_score(score: str | Column, tie: str = "mid") -> list[Column]:
    """Order by score rounded to nine places, highest first, then smaller id.

    Rounding makes ties independent of floating-point summation order."""
    s = F.col(score) if isinstance(score, str) else score
    return [F.round(s, ROUND_DIGITS).desc(), F.col(tie).asc()]


def top_n(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each key group in ``order``, numbered 1..n."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def global_top(df: DataFrame, order: Sequence[Column], n: int,
               rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of the whole table, numbered 1..n.

    ``orderBy().limit()`` becomes a map-side top-n (``TakeOrderedAndProject``);
    numbering then runs over at most ``n`` rows."""
    limited = df.orderBy(*order).limit(n)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def nest_recs(long: DataFrame, key: str, rid: str = "mid", r: str = "r",
              rank: str = "rank") -> DataFrame:
    """Pack long-form lists into ``key, recs ARRAY<STRUCT<rid, r>>`` in rank
    order.  Keys without rows get no row.  Cut lists to length before nesting:
    one collected list lives in one task's memory."""
    packed = long.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(F.col(rank).alias("rank"),
                                             F.col(rid).alias("rid"),
                                             F.col(r).alias("r")))).alias("items"))
    return packed.select(key, F.transform("items", lambda x: F.struct(
        x["rid"].alias("rid"), x["r"].alias("r"))).alias("recs"))


def explode_recs(nested: DataFrame, key: str, rid: str = "mid") -> DataFrame:
    """Unnest stored lists back into long form ``key, rank, rid, r``.  A null
    or empty list gives no rows."""
    return nested.select(key, F.posexplode("recs").alias("pos", "item")).select(
        key, (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("item.rid").alias(rid), F.col("item.r").alias("r"))


def export_recs_text(long: DataFrame, key: str, rid: str = "mid", r: str = "r",
                     rank: str = "rank") -> DataFrame:
    """Export long-form lists in the text form ``rid:r|rid:r`` (six decimals)."""
    items = long.select(key, F.struct(F.col(rank).alias("rank"), F.concat(
        F.col(rid).cast("string"), F.lit(":"), fixed6_text(F.col(r))).alias("text")).alias("item"))
    packed = items.groupBy(key).agg(F.sort_array(F.collect_list("item")).alias("items"))
    return packed.select(key, F.array_join(F.transform("items", lambda x: x["text"]),
                                           "|").alias("recs"))


def hydrate(lists: DataFrame, key: str, movies: DataFrame, averages: DataFrame,
            mid: str = "mid", carry: Sequence[str] = ()) -> DataFrame:
    """Turn listed ids into catalogue rows with their average rating.

    Ids missing from the catalogue drop; an id listed twice for the same key
    keeps its best rank (and that rank's ``r``); ranks keep their list values,
    so gaps may appear.  ``score`` is the movie's mean rating, 0.0 if unrated.
    ``carry`` columns travel with the best rank.
    """
    best = lists.groupBy(key, mid).agg(F.min(F.struct("rank", "r", *carry)).alias("b"))
    known = best.join(movies.select(F.col("mid").alias(mid)), mid, "left_semi")
    return (known.join(averages.select(F.col("mid").alias(mid), "avg"), mid, "left")
            .select(key, F.col("b.rank").alias("rank"), mid, F.col("b.r").alias("r"),
                    F.coalesce(F.col("avg"), F.lit(0.0)).alias("score"),
                    *[F.col(f"b.{c}").alias(c) for c in carry]))


def per_request(global_list: DataFrame, requests: DataFrame, n_col: str = "n") -> DataFrame:
    """Give each request the first ``n`` rows of a global ranked list.

    Each request is expanded to its wanted ranks, capped at the list's
    length, and equi-joined on rank: the expanded rows are exactly the rows
    served, whatever length a request asks for."""
    size = global_list.count()
    upto = F.least(F.col(n_col), F.lit(size))
    ranks = F.when(upto >= 1, F.sequence(F.lit(1), upto)).otherwise(F.array().cast("array<int>"))
    wanted = requests.select("request_id", F.explode(ranks).alias("rank"))
    return wanted.join(global_list, "rank")


def top_lists(keys: DataFrame, stored: DataFrame, key: str, n: int,
              rid: str = "mid") -> DataFrame:
    """The best ``n`` rows of each requested key's stored list (long form
    ``key, rank, rid, r``): a user's offline or real-time list, or a genre's
    top list, matched on the key exactly.  Keys without a list give no rows."""
    wanted = stored.join(keys.select(key).distinct(), key, "left_semi")
    return top_n(wanted.drop("rank"), [key], desc_score("r", rid), n).select(
        key, F.col("rank").cast("int"), rid, "r")
