import pytest

from cinerank.plans import feeds as fd
from tests.oracle import assert_matches_sql

CASES = [
    (fd.resolve_usernames, fd.RESOLVE_USERNAMES_SQL),
    (fd.rating_lookup, fd.RATING_LOOKUP_SQL),
    (fd.my_rated_feed, fd.MY_RATED_FEED_SQL),
    (fd.movie_tags_feed, fd.MOVIE_TAGS_FEED_SQL),
    (fd.my_tags_feed, fd.MY_TAGS_FEED_SQL),
    (fd.my_stats_feed, fd.MY_STATS_FEED_SQL),
    (fd.movie_info_feed, fd.MOVIE_INFO_FEED_SQL),
    (fd.hot_feed, fd.HOT_FEED_SQL),
    (fd.rate_more_feed, fd.RATE_MORE_FEED_SQL),
    (fd.new_feed, fd.NEW_FEED_SQL),
    (fd.genre_list_lookup, fd.GENRE_LIST_LOOKUP_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_feeds_match_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("query,sql", [(fd.search_feed, fd.SEARCH_FEED_SQL),
                                       (fd.genre_search_feed, fd.GENRE_SEARCH_FEED_SQL)],
                         ids=["search_feed", "genre_search_feed"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_search_feeds_match_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
