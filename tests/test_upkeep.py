import pytest
from pyspark.sql import functions as F

from cinerank.operators import events, maintenance
from cinerank.plans import upkeep as up
from tests.oracle import assert_matches_sql

CASES = [
    (up.append_tags, up.APPEND_TAGS_SQL),
    (up.tag_requests_job, up.TAG_REQUESTS_JOB_SQL),
    (up.delete_by_key, up.DELETE_BY_KEY_SQL),
    (up.update_preferences_job, up.UPDATE_PREFERENCES_JOB_SQL),
    (up.rate_requests_job, up.RATE_REQUESTS_JOB_SQL),
    (up.upsert_ratings, up.UPSERT_RATINGS_SQL),
    (up.import_recent_history, up.IMPORT_RECENT_HISTORY_SQL),
    (up.parse_rating_events_batch, up.LOG_EVENTS_SQL),
    (up.register_users_job, up.REGISTER_USERS_JOB_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_upkeep_match_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_register_users_worked_example(spark):
    from cinerank.functions.columns import java_string_hash
    df = spark.createDataFrame([("alice",), ("Aa",), ("BB",), ("polygenelubricants",),
                                ("\U0001F600",)], "n string")
    got = [r[0] for r in df.select(java_string_hash(F.col("n"))).collect()]
    assert got == [92903040, 2112, 2112, -2147483648, 1772899]


def test_register_users_reasons(spark):
    import datetime as dt
    t0 = dt.datetime(2026, 1, 1)
    users = spark.createDataFrame([(1, "bob", False, 0, None)],
                                  "uid bigint, username string, first boolean, "
                                  "timestamp bigint, pref_genres array<string>")
    # 'Aa' and 'BB' share a hash; 'bob' is taken; the second 'Aa' repeats a name.
    signups = spark.createDataFrame([
        (1, "Aa", t0), (2, "BB", t0 + dt.timedelta(seconds=1)), (3, "bob", t0),
        (4, "Aa", t0 + dt.timedelta(seconds=2)), (5, "", t0)],
        "request_id bigint, username string, ts timestamp")
    out = {r.request_id: (r.accepted, r.reason) for r in
           maintenance.register_users(users, signups).collect()}
    assert out == {1: (True, None), 2: (False, "collision"), 3: (False, "taken"),
                   4: (False, "duplicate"), 5: (True, None)}


def test_emitted_log_lines_parse_back(spark, sf001):
    ratings = spark.read.parquet(sf001 + "/ratings.parquet")
    lines = up.emit_rating_log(spark, sf001)
    assert lines.count() == ratings.count()
    fed = lines.withColumn("seq", F.monotonically_increasing_id())
    accepted, bad = events.parse_rating_events(fed)
    assert bad.count() == 0
    back = accepted.select("uid", "mid", "score", "timestamp")
    assert back.exceptAll(ratings).count() == 0 and ratings.exceptAll(back).count() == 0


def test_emit_formats_numbers(spark):
    df = spark.createDataFrame([(7, 1, 4.0, 1262304000), (7, 2, -1.0, 1262304000123),
                                (8, 3, 3.7, 5)], "uid bigint, mid bigint, score double, "
                                                 "timestamp bigint")
    got = [r.value for r in events.rating_log_lines(df).collect()]
    assert got == ["abc:7|1|4.0|1262304000", "abc:7|2|-1.0|1262304000123", "abc:8|3|3.7|5"]


def test_log_parsing_odd_payloads(spark):
    # Made-up log lines covering each malformed shape.
    lines = spark.createDataFrame([
        (1, "x abc:1|2|3.0|4"), (2, "noise"), (3, "abc:"), (4, "abc:1|2|3.0"),
        (5, "abc:1|2|3.0|4|5"), (6, "abc:null|2|3.0|4"), (7, "abc:1|2|3.0x|4"),
        (8, "abc:1|2|3.0|4 abc:2"), (9, "abc:-1|2|.5|4"), (10, "abc:99999999999999999999|2|3|4")],
        "seq bigint, value string")
    accepted, bad = events.parse_rating_events(lines)
    assert sorted(r.seq for r in accepted.collect()) == [1, 9]
    assert sorted(r.seq for r in bad.collect()) == [3, 4, 5, 6, 7, 8, 10]
    assert [r.value for r in events.filter_rating_log(lines).filter("seq = 1").collect()] == [
        "1|2|3.0|4"]


@pytest.mark.parametrize("query,sql", [
    (up.log_quarantine, up.LOG_QUARANTINE_SQL),
    (up.recent_history_quarantine, up.RECENT_HISTORY_QUARANTINE_SQL)],
    ids=["log_quarantine", "recent_history_quarantine"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quarantines_match_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_tag_requests_refresh_index(spark, sf001, scratch):
    from cinerank.operators import search
    from cinerank.plans.catalogue import search_documents
    out = scratch + "/tagjob"
    up.tag_requests_job(spark, sf001, out_dir=out)
    docs = spark.read.parquet(out + "/documents")
    rebuilt = search.build_postings(docs)
    stored = spark.read.parquet(out + "/postings")
    assert stored.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(stored).count() == 0
    base = search_documents(spark.read.parquet(sf001 + "/movies.parquet"),
                            spark.read.parquet(sf001 + "/tags.parquet"))
    assert docs.count() == base.count()
