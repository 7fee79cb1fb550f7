"""Jobs that apply batches of service requests or log events to the stored
tables.  Each job reads the current tables, writes the new ones to a separate
location (a job never overwrites the table it reads) and returns its main
result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions.columns import request_seconds
from cinerank.operators import events, lookups, maintenance, search
from cinerank.plans.catalogue import TRIM_CHARS, search_documents
from cinerank.plans.feeds import KNOWN_REQUESTS_SQL
from cinerank.session import new_run_dir
from cinerank.sources import read_table, write_table


def _known(spark: SparkSession, data_dir: str, route: str) -> DataFrame:
    return lookups.known_user_requests(
        lookups.route(read_table(spark, data_dir, "api_requests"), route),
        read_table(spark, data_dir, "users"))


def accepted_tag_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """'newtag' requests of known users with a movie and a tag, as tag rows
    (time in whole epoch seconds) plus their request order."""
    reqs = _known(spark, data_dir, "newtag").filter(
        F.col("mid").isNotNull() & F.col("tag").isNotNull())
    return reqs.select("uid", "mid", "tag", request_seconds(F.col("ts")).alias("timestamp"),
                       "ts", "request_id")


def append_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tags table with accepted tag requests appended, repeats kept."""
    return maintenance.append_tags(read_table(spark, data_dir, "tags"),
                                   accepted_tag_requests(spark, data_dir))


def tag_requests_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     postings_path: str | None = None) -> DataFrame:
    """Apply tag requests: append them to the tags table, rewrite the tag text
    of each touched search document and refresh the index; return the new
    ``mid, tags`` of the touched documents.

    ``postings_path`` points at the stored postings of the current documents;
    without it they are built from the tables.  Only the touched documents
    are re-tokenised; term statistics are recomputed from the new postings."""
    out_dir = out_dir or new_run_dir(spark, "tag_requests")
    new = accepted_tag_requests(spark, data_dir)
    tags = read_table(spark, data_dir, "tags")
    write_table(maintenance.append_tags(tags, new), f"{out_dir}/tags", cluster_by=["mid", "uid"])
    docs = search_documents(read_table(spark, data_dir, "movies"), tags)
    touched = maintenance.append_search_tags(docs, new)
    write_table(touched, f"{out_dir}/touched_tags", cluster_by=["mid"])
    touched = spark.read.parquet(f"{out_dir}/touched_tags")
    changed = docs.drop("tags").join(touched, "mid")
    updated = docs.join(touched.select("mid"), "mid", "left_anti").unionByName(changed)
    write_table(updated, f"{out_dir}/documents", cluster_by=["mid"])
    postings = (spark.read.parquet(postings_path) if postings_path
                else search.build_postings(docs))
    write_table(search.refresh_postings(postings, spark.read.parquet(f"{out_dir}/documents")
                                        .join(touched.select("mid"), "mid", "left_semi")),
                f"{out_dir}/postings", cluster_by=["field", "term", "mid"])
    fresh = spark.read.parquet(f"{out_dir}/postings")
    write_table(search.field_stats(fresh), f"{out_dir}/field_stats")
    write_table(search.term_stats(fresh), f"{out_dir}/term_stats", cluster_by=["field", "term"])
    return touched


def delete_by_key(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drop the ratings of accounts that no longer exist; write and return the
    reduced ratings table."""
    out_dir = out_dir or new_run_dir(spark, "delete_ratings")
    ratings = read_table(spark, data_dir, "ratings")
    gone = ratings.select("uid").distinct().join(
        read_table(spark, data_dir, "users").select("uid"), "uid", "left_anti")
    write_table(maintenance.delete_by_key(ratings, gone, ["uid"]), f"{out_dir}/ratings",
                cluster_by=["mid", "uid"])
    return spark.read.parquet(f"{out_dir}/ratings")


def register_users_job(spark: SparkSession, data_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Bulk registration: decide every sign-up, append the accepted profiles to
    the users table and return the decisions."""
    out_dir = out_dir or new_run_dir(spark, "register_users")
    users = read_table(spark, data_dir, "users")
    signups = lookups.route(read_table(spark, data_dir, "api_requests"), "register").filter(
        F.col("username").isNotNull())
    decisions = maintenance.register_users(users, signups)
    write_table(decisions, f"{out_dir}/decisions", cluster_by=["request_id"])
    decided = spark.read.parquet(f"{out_dir}/decisions")
    write_table(users.unionByName(maintenance.new_profiles(decided)), f"{out_dir}/users",
                cluster_by=["uid"])
    return decided.select("request_id", "username", "uid", "accepted", "reason")


def update_preferences_job(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Append requested preferred genres to known users; write and return the
    users table."""
    out_dir = out_dir or new_run_dir(spark, "update_preferences")
    changes = _known(spark, data_dir, "pref").filter(F.col("genres").isNotNull())
    updated = maintenance.update_preferences(read_table(spark, data_dir, "users"), changes)
    write_table(updated, f"{out_dir}/users", cluster_by=["uid"])
    return spark.read.parquet(f"{out_dir}/users")


def rate_requests_job(spark: SparkSession, data_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """Apply rating requests of known users: upsert the ratings table (latest
    request wins, first timestamp stays), emit one log line per accepted
    request, and return the new ratings table."""
    out_dir = out_dir or new_run_dir(spark, "rate_requests")
    reqs = (_known(spark, data_dir, "rate_movie")
            .filter(F.col("mid").isNotNull() & F.col("score").isNotNull())
            .select("uid", "mid", "score", request_seconds(F.col("ts")).alias("timestamp"),
                    "ts", "request_id"))
    write_table(events.rating_log_lines(reqs), f"{out_dir}/rating_log_out")
    merged = maintenance.upsert_ratings(read_table(spark, data_dir, "ratings"), reqs,
                                        order=("ts", "request_id"))
    write_table(merged, f"{out_dir}/ratings", cluster_by=["mid", "uid"])
    return spark.read.parquet(f"{out_dir}/ratings")


def upsert_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge all rating events of the log into the ratings table (last event
    by time wins, first timestamp stays); write and return the new table."""
    out_dir = out_dir or new_run_dir(spark, "upsert_ratings")
    accepted, _ = events.parse_rating_events(read_table(spark, data_dir, "rating_log"))
    merged = maintenance.upsert_ratings(read_table(spark, data_dir, "ratings"), accepted)
    write_table(merged, f"{out_dir}/ratings", cluster_by=["mid", "uid"])
    return spark.read.parquet(f"{out_dir}/ratings")


def import_recent_history(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Typed rows of the dumped recent-rating lists; malformed entries are
    written to a quarantine table."""
    out_dir = out_dir or new_run_dir(spark, "import_recent")
    rows, bad = maintenance.import_recent_history(read_table(spark, data_dir, "recent_dump"))
    write_table(rows, f"{out_dir}/recent", cluster_by=["uid", "pos"])
    write_table(bad, f"{out_dir}/recent_quarantine")
    return spark.read.parquet(f"{out_dir}/recent")


def emit_rating_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings table as marker-prefixed log lines, for replay and backfill."""
    return events.rating_log_lines(read_table(spark, data_dir, "ratings"))


def parse_rating_events_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rating events of the whole log, read as a table."""
    return events.parse_rating_events(read_table(spark, data_dir, "rating_log"))[0]


# Reference SQL (DuckDB).
REQUEST_SECONDS = "CAST(floor(epoch_us(ts) / 1000000) AS BIGINT)"

ACCEPTED_TAGS_SQL = f"""
SELECT uid, mid, tag, {REQUEST_SECONDS} AS timestamp, ts, request_id
FROM ({KNOWN_REQUESTS_SQL}) WHERE route = 'newtag' AND mid IS NOT NULL AND tag IS NOT NULL"""

APPEND_TAGS_SQL = f"""
SELECT uid, mid, tag, timestamp FROM tags
UNION ALL SELECT uid, mid, tag, timestamp FROM ({ACCEPTED_TAGS_SQL})"""

TAG_REQUESTS_JOB_SQL = f"""
WITH base AS (SELECT mid, array_to_string(list_sort(list(DISTINCT trim(tag, {TRIM_CHARS}))), '|')
                     AS tags FROM tags GROUP BY mid),
added AS (SELECT mid, string_agg(tag, '|' ORDER BY ts, request_id) AS added
          FROM ({ACCEPTED_TAGS_SQL}) GROUP BY mid)
SELECT m.mid, CASE WHEN b.tags IS NULL THEN a.added ELSE b.tags || '|' || a.added END AS tags
FROM movies m JOIN added a USING (mid) LEFT JOIN base b USING (mid)"""

DELETE_BY_KEY_SQL = "SELECT * FROM ratings WHERE uid IN (SELECT uid FROM users)"

UPDATE_PREFERENCES_JOB_SQL = f"""
WITH ch AS (SELECT uid, ts, request_id,
                   list_filter(string_split(genres, ','), lambda p: p <> '') AS pieces
            FROM ({KNOWN_REQUESTS_SQL}) WHERE route = 'pref' AND genres IS NOT NULL),
agg AS (SELECT uid, flatten(list(pieces ORDER BY ts, request_id)) AS added
        FROM ch GROUP BY uid)
SELECT u.uid, u.username, CASE WHEN a.uid IS NULL THEN u.first ELSE false END AS first,
       u.timestamp,
       CASE WHEN a.uid IS NULL THEN u.pref_genres
            ELSE list_concat(coalesce(u.pref_genres, []), a.added) END AS pref_genres
FROM users u LEFT JOIN agg a USING (uid)"""

RATE_REQUESTS_JOB_SQL = f"""
WITH req AS (SELECT uid, mid, score, {REQUEST_SECONDS} AS t, ts, request_id
             FROM ({KNOWN_REQUESTS_SQL})
             WHERE route = 'rate_movie' AND mid IS NOT NULL AND score IS NOT NULL),
ev AS (SELECT uid, mid, arg_max(score, (ts, request_id)) AS s, min(t) AS t
       FROM req GROUP BY uid, mid),
base AS (SELECT uid, mid, arg_max(score, (timestamp, score)) AS s, min(timestamp) AS t
         FROM ratings GROUP BY uid, mid)
SELECT uid, mid, coalesce(ev.s, base.s) AS score, coalesce(base.t, ev.t) AS timestamp
FROM base FULL OUTER JOIN ev USING (uid, mid)"""


LOG_FILTER_SQL = """
SELECT seq, 'log' AS key, split_part(value, 'abc:', 2) AS value
FROM rating_log WHERE contains(value, 'abc:')"""

LOG_EVENT_FIELDS_SQL = f"""
SELECT seq, payload, string_split(payload, '|') AS f
FROM (SELECT seq, value AS payload FROM ({LOG_FILTER_SQL}))"""

LOG_EVENTS_SQL = f"""
SELECT seq, TRY_CAST(f[1] AS BIGINT) AS uid, TRY_CAST(f[2] AS BIGINT) AS mid,
       TRY_CAST(f[3] AS DOUBLE) AS score, TRY_CAST(f[4] AS BIGINT) AS timestamp
FROM ({LOG_EVENT_FIELDS_SQL})
WHERE len(f) = 4 AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[2], '-?[0-9]+')
  AND regexp_full_match(f[3], '-?([0-9]+[.]?[0-9]*|[.][0-9]+)')
  AND regexp_full_match(f[4], '-?[0-9]+')
  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
  AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL"""

UPSERT_RATINGS_SQL = f"""
WITH ev AS (SELECT uid, mid, arg_max(score, (timestamp, seq, mid, score)) AS s,
                   arg_min(timestamp, (timestamp, seq, mid, score)) AS t
            FROM ({LOG_EVENTS_SQL}) GROUP BY uid, mid),
base AS (SELECT uid, mid, arg_max(score, (timestamp, score)) AS s, min(timestamp) AS t
         FROM ratings GROUP BY uid, mid)
SELECT uid, mid, coalesce(ev.s, base.s) AS score, coalesce(base.t, ev.t) AS timestamp
FROM base FULL OUTER JOIN ev USING (uid, mid)"""

RATINGS_UPSERT_STREAM_SQL = f"""
WITH ev AS (SELECT uid, mid, arg_max(score, seq) AS s, arg_min(timestamp, seq) AS t
            FROM ({LOG_EVENTS_SQL}) GROUP BY uid, mid),
base AS (SELECT uid, mid, arg_max(score, (timestamp, score)) AS s, min(timestamp) AS t
         FROM ratings GROUP BY uid, mid)
SELECT uid, mid, coalesce(ev.s, base.s) AS score, coalesce(base.t, ev.t) AS timestamp
FROM base FULL OUTER JOIN ev USING (uid, mid)"""

IMPORT_RECENT_HISTORY_SQL = f"""
WITH e AS (SELECT uid, unnest(generate_series(1, len(entries))) AS pos, entries FROM recent_dump),
p AS (SELECT uid, CAST(pos AS INTEGER) AS pos, string_split(entries[pos], ':') AS parts FROM e),
t AS (SELECT uid, pos, len(parts) AS n, trim(parts[1], {TRIM_CHARS}) AS a,
             trim(parts[2], {TRIM_CHARS}) AS b FROM p)
SELECT uid, pos, CAST(a AS BIGINT) AS mid, CAST(b AS DOUBLE) AS score FROM t
WHERE n = 2 AND regexp_full_match(a, '-?[0-9]+')
  AND regexp_full_match(b, '-?([0-9]+[.]?[0-9]*|[.][0-9]+)')"""


def log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marked log lines whose rating event is malformed: ``seq, payload``."""
    return events.parse_rating_events(read_table(spark, data_dir, "rating_log"))[1]


def recent_history_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed entries of the dumped recent-rating lists: ``uid, pos, entry``."""
    return maintenance.import_recent_history(read_table(spark, data_dir, "recent_dump"))[1]


LOG_QUARANTINE_SQL = f"""
SELECT seq, payload FROM ({LOG_EVENT_FIELDS_SQL})
WHERE seq NOT IN (SELECT seq FROM ({LOG_EVENTS_SQL}))"""

RECENT_HISTORY_QUARANTINE_SQL = f"""
SELECT uid, CAST(pos AS INTEGER) AS pos, entries[pos] AS entry
FROM (SELECT uid, unnest(generate_series(1, len(entries))) AS pos, entries FROM recent_dump)
WHERE (uid, pos) NOT IN (SELECT (uid, pos) FROM ({IMPORT_RECENT_HISTORY_SQL}))"""

# The user-name hash in DuckDB: UTF-16 code units (surrogate pairs above
# U+FFFF), folded as h = 31 * h + unit modulo 2^32, read as signed 32 bits.
NAME_HASH_SQL = """
CASE WHEN username = '' THEN 0 ELSE list_reduce(list_prepend(CAST(0 AS BIGINT), flatten(
  list_transform(string_split(username, ''), lambda ch:
    CASE WHEN unicode(ch) > 65535
         THEN [CAST(55296 + (unicode(ch) - 65536) // 1024 AS BIGINT),
               CAST(56320 + (unicode(ch) - 65536) % 1024 AS BIGINT)]
         ELSE [CAST(unicode(ch) AS BIGINT)] END))),
  lambda h, c: (h * 31 + c) % 4294967296) END"""

REGISTER_USERS_JOB_SQL = f"""
WITH r AS (SELECT request_id, username, ts, {NAME_HASH_SQL} AS h
           FROM api_requests WHERE route = 'register' AND username IS NOT NULL),
s AS (SELECT request_id, username, ts,
             CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END AS uid,
             username IN (SELECT username FROM users) AS taken,
             row_number() OVER (PARTITION BY username ORDER BY ts, request_id) > 1 AS dup
      FROM r),
c AS (SELECT s.*, uid IN (SELECT uid FROM users) AS held FROM s),
w AS (SELECT uid, min((ts, request_id)) AS win FROM c
      WHERE NOT taken AND NOT dup AND NOT held GROUP BY uid),
d AS (SELECT c.request_id, c.username, c.uid,
             CASE WHEN taken THEN 'taken' WHEN dup THEN 'duplicate'
                  WHEN held OR (c.ts, c.request_id) <> w.win THEN 'collision' END AS reason
      FROM c LEFT JOIN w USING (uid))
SELECT request_id, username, CAST(uid AS BIGINT) AS uid, reason IS NULL AS accepted, reason FROM d"""


def ratings_history_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return every version of each rating, from the ratings table and
    the log, with its period of validity.  ``maintenance.ratings_as_of`` reads the
    table as of any moment."""
    out_dir = out_dir or new_run_dir(spark, "ratings_history")
    accepted, _ = events.parse_rating_events(read_table(spark, data_dir, "rating_log"))
    columns = ["uid", "mid", "score", "timestamp"]
    versions = read_table(spark, data_dir, "ratings").select(columns).unionByName(accepted.select(columns))
    write_table(maintenance.rating_history(versions), f"{out_dir}/ratings_history",
                cluster_by=["mid", "uid", "valid_from"])
    return spark.read.parquet(f"{out_dir}/ratings_history")


RATINGS_HISTORY_SQL = f"""
WITH v AS (SELECT uid, mid, score, timestamp FROM ratings
           UNION ALL SELECT uid, mid, score, timestamp FROM ({LOG_EVENTS_SQL})),
t AS (SELECT uid, mid, max(score) AS score,
             CASE WHEN timestamp >= 100000000000 THEN timestamp // 1000 ELSE timestamp END AS valid_from
      FROM v GROUP BY uid, mid, valid_from),
c AS (SELECT *, lag(score) OVER (PARTITION BY uid, mid ORDER BY valid_from) AS before FROM t)
SELECT uid, mid, score, valid_from,
       lead(valid_from) OVER (PARTITION BY uid, mid ORDER BY valid_from) AS valid_to
FROM c WHERE before IS DISTINCT FROM score"""
