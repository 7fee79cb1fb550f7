from cinerank.operators import lists, lookups, stats


def test_top_lists_and_pair_similarity(spark):
    stored = spark.createDataFrame([(1, 1, 10, 0.9), (1, 2, 11, 0.8), (1, 3, 12, 0.8),
                                    (2, 1, 13, 0.5)], "uid bigint, rank int, mid bigint, r double")
    keys = spark.createDataFrame([(1,), (3,)], "uid bigint")
    got = [(r.uid, r.rank, r.mid) for r in lists.top_lists(keys, stored, "uid", 2).collect()]
    assert sorted(got) == [(1, 1, 10), (1, 2, 11)]
    sims = spark.createDataFrame([(1, 2, 0.7)], "mid bigint, rid bigint, r double")
    pairs = spark.createDataFrame([(1, 2), (2, 1)], "mid bigint, rid bigint")
    assert sorted((r.mid, r.rid, r.r) for r in lookups.pair_similarity(pairs, sims).collect()) == [
        (1, 2, 0.7), (2, 1, 0.0)]


def test_histogram_worked_example(spark):
    ratings = spark.createDataFrame([(7, 1, 0.5), (7, 2, 2.5), (7, 3, 2.5), (7, 4, 5.0),
                                     (7, 5, 5.5)], "uid bigint, mid bigint, score double")
    uids = spark.createDataFrame([(7,), (8,)], "uid bigint")
    got = {(r.uid, r.bucket): r["count"] for r in stats.rating_histogram(ratings, uids).collect()}
    assert len(got) == 22
    assert got[(7, 1)] == 1 and got[(7, 5)] == 2 and got[(7, 10)] == 1
    assert sum(got.values()) == 4 and got[(8, 0)] == 0


def test_export_and_nest_keep_rank_order(spark):
    long = spark.createDataFrame([(7, 2, 3, 2.9), (7, 1, 2, 4.1), (8, 1, 5, -0.0000004)],
                                 "uid bigint, rank int, mid bigint, r double")
    text = {r.uid: r.recs for r in lists.export_recs_text(long, "uid").collect()}
    assert text[7] == "2:4.100000|3:2.900000"
    nested = {r.uid: [(e.rid, e.r) for e in r.recs] for r in lists.nest_recs(long, "uid").collect()}
    assert nested[7] == [(2, 4.1), (3, 2.9)]


def test_hydrate_keeps_best_rank_and_drops_unknown(spark):
    listed = spark.createDataFrame([(1, 1, 10, 5.0), (1, 2, 10, 4.0), (1, 3, 99, 3.0),
                                    (1, 4, 11, 2.0)], "request_id bigint, rank int, mid bigint, r double")
    movies = spark.createDataFrame([(10,), (11,)], "mid bigint")
    averages = spark.createDataFrame([(10, 3.5)], "mid bigint, avg double")
    got = sorted(tuple(r) for r in lists.hydrate(listed, "request_id", movies, averages).collect())
    assert got == [(1, 1, 10, 5.0, 3.5), (1, 4, 11, 2.0, 0.0)]


def test_trim_and_tags_odd_text(spark):
    # Made-up tags: tabs, blanks, case variants and an emoji.
    tags = spark.createDataFrame([(1, 5, "\tb ", 0), (1, 5, "a", 0), (1, 5, "b", 0),
                                  (1, 5, "   ", 0), (1, 5, "B", 0), (1, 5, "\U0001F600", 0)],
                                 "uid bigint, mid bigint, tag string, timestamp bigint")
    got = stats.tags_per_movie(tags).first().tags
    assert got == "|B|a|b|\U0001F600"


def test_per_request_caps_fan_out(spark):
    ranked = spark.createDataFrame([(1, 10, 3.0), (2, 11, 2.0)], "rank int, mid bigint, r double")
    # Made-up requests: one asks for far more rows than exist, one for none.
    reqs = spark.createDataFrame([(1, 2147483647), (2, 1), (3, 0), (4, -5)],
                                 "request_id bigint, n int")
    got = sorted((r.request_id, r.rank) for r in lists.per_request(ranked, reqs).collect())
    assert got == [(1, 1), (1, 2), (2, 1)]


def test_resolve_by_id_and_movies_with_average(spark):
    from cinerank.operators import catalog
    # Made-up profiles and keys, one unknown.
    users = spark.createDataFrame([(1, "ann", True, 0, None), (2, "bo", False, 0, ["Drama"])],
                                  "uid bigint, username string, first boolean, timestamp bigint, "
                                  "pref_genres array<string>")
    keys = spark.createDataFrame([(2,), (9,)], "uid bigint")
    got = {r.uid: (r.found, r.username) for r in lookups.resolve_users_by_id(keys, users).collect()}
    assert got == {2: (True, "bo"), 9: (False, None)}
    movies = spark.createDataFrame([(10, "a"), (11, "b")], "mid bigint, name string")
    averages = spark.createDataFrame([(10, 4.5), (12, 1.0)], "mid bigint, avg double")
    rows = [(r.mid, r.avg) for r in catalog.movies_with_average(movies, averages).collect()]
    assert rows == [(10, 4.5)]
