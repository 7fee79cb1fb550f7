import random

import pytest

from cinerank.operators import search


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_terms_match_brute_force(spark):
    rng = random.Random(1)
    made_up = lambda low: {"".join(rng.choices("abé", k=rng.randint(low, 9))) for _ in range(250)}
    words, terms = made_up(0) | {"x" * 5000 + "ab"}, made_up(1) | {"x" * 5000 + "b", "日本"}
    got = {(r.q, r.term, r.edits) for r in search.near_terms(
        spark.createDataFrame([(w,) for w in words] + [(None,), ("ab",)], "q string"),
        spark.createDataFrame([(t,) for t in terms], "term string")).collect()}
    expect = set()
    for w in words:
        allow = 0 if len(w) <= 2 else 1 if len(w) <= 5 else 2
        expect |= {(w, t, d) for t in terms if abs(len(w) - len(t)) <= allow and len(w) < 100
                   for d in [_distance(w, t)] if d <= allow}
    assert got == expect | {("x" * 5000 + "ab", "x" * 5000 + "b", 1)}


@pytest.mark.parametrize("n", [1, 3])
def test_common_terms_keep_the_lists_whole(spark, n):
    movies = {1: "dramas", 2: "drama crime", 3: "drama", 4: "drama dramas", 5: "crimes", 6: None}
    docs = spark.createDataFrame(list(movies.items()), "mid long, name string")
    postings = search.build_postings(docs, ["name"])
    queries = spark.createDataFrame([("Dramas",), ("crime",), ("zzz",), ("",)], "query string")
    got = [(r.query, r.rank, r.mid) for r in search.fuzzy_search(queries, postings, n, ("name",))
           .orderBy("query", "rank").collect()]
    expect = [("Dramas", 1, 1), ("Dramas", 2, 4), ("Dramas", 3, 2), ("crime", 1, 2), ("crime", 2, 5)]
    assert got == [row for row in expect if row[1] <= n]
