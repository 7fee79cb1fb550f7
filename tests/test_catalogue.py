import pytest

from cinerank.plans import catalogue as cat
from tests.oracle import assert_matches_sql

CASES = [
    (cat.clean_movies, cat.CLEAN_MOVIES_SQL),
    (cat.clean_tags, cat.CLEAN_TAGS_SQL),
    (cat.search_index, cat.SEARCH_INDEX_SQL),
    (cat.search_movies, cat.SEARCH_MOVIES_SQL),
    (cat.fuzzy_genre_search, cat.FUZZY_GENRE_SEARCH_SQL),
    (cat.spelling_suggestions, cat.SPELLING_SUGGESTIONS_SQL),
    (cat.more_like_this, cat.MORE_LIKE_THIS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_catalogue_match_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_load_job_and_clean_ratings(spark, request, which, scratch):
    data_dir = request.getfixturevalue(which)
    docs = cat.load_job(spark, data_dir, out_dir=scratch + "/load")
    assert_matches_sql(docs, cat.LOAD_JOB_SQL, data_dir)
    for name in ["postings", "field_stats", "term_stats", "ratings", "tags", "movies"]:
        assert spark.read.parquet(f"{scratch}/load/{name}").count() > 0
    valid = cat.clean_ratings(spark, data_dir, out_dir=scratch + "/clean")
    assert_matches_sql(valid, cat.CLEAN_RATINGS_SQL, data_dir)
    total = spark.read.parquet(data_dir + "/ratings.parquet").count()
    quarantined = spark.read.parquet(scratch + "/clean/ratings_quarantine")
    assert valid.count() + quarantined.count() == total
    assert set(r[0] for r in quarantined.select("reason").distinct().collect()) <= {
        "score", "timestamp"}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rating_quarantine_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(cat.rating_quarantine(spark, data_dir), cat.RATING_QUARANTINE_SQL,
                       data_dir)
