"""Table maintenance: each operator takes a table and a batch of changes and
returns the new table, so it also runs inside ``foreachBatch``.

Changes are reduced to one row per key before they meet the table, so the
joins here are on unique keys and a hot movie or heavy account cannot skew
them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.columns import epoch_seconds, java_string_hash, request_millis, trim_ascii

INTEGER_TEXT = r"^-?[0-9]+$"
DECIMAL_TEXT = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def upsert_ratings(ratings: DataFrame, events: DataFrame,
                   order: Sequence[str] = ("timestamp", "seq", "mid", "score")) -> DataFrame:
    """Merge rating events into the ratings table, one row per ``(uid, mid)``.

    A pair with events takes the score of its last event in ``order``;
    otherwise the score of its stored row with the largest
    ``(timestamp, score)``.  The timestamp is the pair's first stored
    timestamp, or that of its first event when it had none."""
    key = F.struct(*[F.col(c) for c in order], F.col("score").alias("_s"),
                   F.col("timestamp").alias("_t"))
    ev = (events.groupBy("uid", "mid")
          .agg(F.max(key).alias("last"), F.min(key).alias("first"))
          .select("uid", "mid", F.col("last._s").alias("ev_score"),
                  F.col("first._t").alias("ev_ts")))
    base = (ratings.groupBy("uid", "mid")
            .agg(F.max(F.struct("timestamp", "score")).alias("last"),
                 F.min("timestamp").alias("base_ts"))
            .select("uid", "mid", F.col("last.score").alias("base_score"), "base_ts"))
    return (base.join(ev, ["uid", "mid"], "full")
            .select("uid", "mid", F.coalesce("ev_score", "base_score").alias("score"),
                    F.coalesce("base_ts", "ev_ts").alias("timestamp")))


def rating_history(versions: DataFrame) -> DataFrame:
    """Every version of each rating with its period of validity: ``uid, mid,
    score, valid_from, valid_to``, the last one open.

    ``versions`` are rating rows in any order, repeats included; times in
    milliseconds are read as such.  Of several scores at one time the largest
    counts, and a score equal to the one before is no new version."""
    pair = Window.partitionBy("uid", "mid").orderBy("valid_from")
    return (versions.groupBy("uid", "mid", epoch_seconds(F.col("timestamp")).alias("valid_from"))
            .agg(F.max("score").alias("score"))
            .withColumn("_before", F.lag("score").over(pair))
            .filter(~F.col("score").eqNullSafe(F.col("_before")))
            .select("uid", "mid", "score", "valid_from", F.lead("valid_from").over(pair).alias("valid_to")))


def ratings_as_of(history: DataFrame, time: int) -> DataFrame:
    """The rating of each pair that held at ``time`` (epoch seconds)."""
    holds = (F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time))
    return history.filter(holds).select("uid", "mid", "score", F.col("valid_from").alias("timestamp"))


def append_tags(tags: DataFrame, new: DataFrame) -> DataFrame:
    """Append tag rows without de-duplication."""
    return tags.unionByName(new.select("uid", "mid", "tag", "timestamp"))


def append_search_tags(documents: DataFrame, new: DataFrame,
                       order: Sequence[str] = ("ts", "request_id")) -> DataFrame:
    """New tag text of each document touched by ``new`` tag rows.

    The stored ``tags`` text (nothing if null) is followed by every new tag of
    the movie, untrimmed and with repeats, in ``order``, joined by '|'.  Only
    touched catalogue movies get a row: ``mid, tags``."""
    added = (new.groupBy("mid")
             .agg(F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in order],
                                                       F.col("tag").alias("_tag"))))
                  .alias("items"))
             .select("mid", F.transform("items", lambda x: x["_tag"]).alias("added")))
    touched = documents.select("mid", "tags").join(added, "mid")
    return touched.select("mid", F.array_join(F.concat(
        F.when(F.col("tags").isNull(), F.array().cast("array<string>"))
         .otherwise(F.array("tags")), F.col("added")), "|").alias("tags"))


def register_users(users: DataFrame, signups: DataFrame) -> DataFrame:
    """Decide each sign-up ``request_id, username, ts``: ``uid`` from the name's
    hash, ``accepted`` and a ``reason`` ('taken', 'duplicate', 'collision').

    A name is taken when a profile holds it exactly; a duplicate when an
    earlier sign-up asked for it; a collision when its uid belongs to a
    profile or to an earlier accepted sign-up.  Earliest-per-key is an
    aggregate, not a window, so a name asked for by a third of all sign-ups
    is reduced map-side."""
    order = F.struct("ts", "request_id")
    req = signups.select("request_id", "username", "ts",
                         java_string_hash(F.col("username")).alias("uid"))
    taken = users.select("username").distinct().withColumn("_taken", F.lit(True))
    firsts = (req.groupBy("username").agg(F.min(order).alias("_first")))
    marked = (req.join(taken, "username", "left").join(firsts, "username", "left")
              .withColumn("_dup", order != F.col("_first")))
    held = users.select("uid").distinct().withColumn("_held", F.lit(True))
    candidates = marked.filter(F.col("_taken").isNull() & ~F.col("_dup"))
    first_per_uid = (candidates.join(held, "uid", "left_anti")
                     .groupBy("uid").agg(F.min(order).alias("_winner")))
    decided = (marked.join(held, "uid", "left").join(first_per_uid, "uid", "left")
               .withColumn("reason", F.when(F.col("_taken"), F.lit("taken"))
                           .when(F.col("_dup"), F.lit("duplicate"))
                           .when(F.col("_held") | (F.col("_winner").isNull())
                                 | (order != F.col("_winner")), F.lit("collision"))))
    return decided.select("request_id", "username", F.col("uid").cast("bigint"),
                          F.col("reason").isNull().alias("accepted"), "reason", "ts")


def new_profiles(decisions: DataFrame) -> DataFrame:
    """Profiles of accepted sign-ups: new users, no preferences, sign-up time
    in epoch milliseconds."""
    return decisions.filter("accepted").select(
        "uid", "username", F.lit(True).alias("first"),
        request_millis(F.col("ts")).alias("timestamp"),
        F.array().cast("array<string>").alias("pref_genres"))


def update_preferences(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Append entered genres to each user's list and mark the user not new.

    ``changes`` holds ``uid, genres, ts, request_id``; each genres text is
    split at commas, pieces stay untrimmed and in order, empty pieces drop.
    Users without changes keep their row unchanged."""
    pieces = changes.select("uid", F.struct("ts", "request_id", F.filter(
        F.split(F.col("genres"), ",", -1), lambda p: p != "").alias("pieces")).alias("c"))
    added = (pieces.groupBy("uid").agg(F.sort_array(F.collect_list("c")).alias("cs"))
             .select("uid", F.flatten(F.transform("cs", lambda c: c["pieces"])).alias("added")))
    joined = users.join(added, "uid", "left")
    changed = F.col("added").isNotNull()
    return joined.select(
        "uid", "username",
        F.when(changed, F.lit(False)).otherwise(F.col("first")).alias("first"),
        "timestamp",
        F.when(changed, F.concat(F.coalesce("pref_genres", F.array().cast("array<string>")),
                                 F.col("added"))).otherwise(F.col("pref_genres"))
        .alias("pref_genres"))


def delete_by_key(table: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``table`` whose key is not in ``keys``; nothing cascades."""
    return table.join(keys.select(*on).distinct(), list(on), "left_anti")


def import_recent_history(dump: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows ``uid, pos, mid, score`` of dumped recent-rating lists, and a
    quarantine ``uid, pos, entry`` of malformed entries.

    Each entry ``mid:score`` is split at ':'; it is valid with exactly two
    pieces whose trimmed forms are an integer and a decimal number.  ``pos``
    is the 1-based position in the list (newest first) and keeps its gaps."""
    items = dump.select("uid", F.posexplode("entries").alias("p", "entry")).select(
        "uid", (F.col("p") + 1).cast("int").alias("pos"), "entry",
        F.split(F.col("entry"), ":", -1).alias("_parts"))
    left = trim_ascii(F.get(F.col("_parts"), 0))
    right = trim_ascii(F.get(F.col("_parts"), 1))
    typed = items.select(
        "uid", "pos", "entry",
        F.when((F.size("_parts") == 2) & left.rlike(INTEGER_TEXT), left.try_cast("bigint"))
        .alias("mid"),
        F.when((F.size("_parts") == 2) & right.rlike(DECIMAL_TEXT), right.try_cast("double"))
        .alias("score"))
    ok = F.col("mid").isNotNull() & F.col("score").isNotNull()
    return (typed.filter(ok).select("uid", "pos", "mid", "score"),
            typed.filter(~ok).select("uid", "pos", "entry"))
