import pytest

from cinerank.plans import statistics as st
from tests.oracle import assert_matches_sql

CASES = [
    (st.rating_months, st.RATING_MONTHS_SQL),
    (st.rating_counts, st.RATING_COUNTS_SQL),
    (st.monthly_rating_counts, st.MONTHLY_RATING_COUNTS_SQL),
    (st.average_scores, st.AVERAGE_SCORES_SQL),
    (st.tags_per_movie, st.TAGS_PER_MOVIE_SQL),
    (st.distinct_raters, st.DISTINCT_RATERS_SQL),
    (st.most_rated_movies, st.MOST_RATED_MOVIES_SQL),
    (st.hot_movies, st.HOT_MOVIES_SQL),
    (st.genre_membership, st.GENRE_MEMBERSHIP_SQL),
    (st.newest_movies_text_order, st.NEWEST_MOVIES_TEXT_ORDER_SQL),
    (st.genre_top_movies, st.GENRE_TOP_MOVIES_SQL),
    (st.user_rating_histograms, st.USER_RATING_HISTOGRAMS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_statistics_match_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_statistics_job_writes_and_ranks(spark, request, which, scratch):
    data_dir = request.getfixturevalue(which)
    out = st.statistics_job(spark, data_dir, out_dir=scratch + "/stats")
    assert_matches_sql(out, st.GENRE_TOP_MOVIES_SQL, data_dir)
    for name in ["rating_counts", "monthly_rating_counts", "average_scores"]:
        assert spark.read.parquet(f"{scratch}/stats/{name}").count() > 0
    counts = spark.read.parquet(f"{scratch}/stats/rating_counts")
    assert_matches_sql(counts, st.RATING_COUNTS_SQL, data_dir)


def test_year_month_boundaries(spark):
    from pyspark.sql import functions as F
    from cinerank.functions.columns import epoch_seconds, year_month
    df = spark.createDataFrame([(1262303999,), (1262304000,), (1262304000000,)], "t bigint")
    got = [r[0] for r in df.select(year_month(epoch_seconds(F.col("t")))).collect()]
    assert got == [200912, 201001, 201001]


def test_results_do_not_depend_on_session_time_zone(spark, odd):
    from cinerank.plans import feeds
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert_matches_sql(st.rating_months(spark, odd), st.RATING_MONTHS_SQL, odd)
        assert_matches_sql(feeds.new_feed(spark, odd), feeds.NEW_FEED_SQL, odd)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
