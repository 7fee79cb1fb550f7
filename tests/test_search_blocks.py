"""Searches score blocks of queries against blocks of movies; lists stay the same
however many blocks there are, and match scoring every pair."""

from collections import defaultdict

import pytest

from cinerank.operators import search


@pytest.fixture(params=[(7, 3), (1 << 17, 1 << 15)], ids=["many blocks", "one block"])
def postings(spark, request, monkeypatch):
    monkeypatch.setattr(search, "MOVIE_BLOCK", request.param[0])
    monkeypatch.setattr(search, "QUERY_BLOCK", request.param[1])
    rows = [(m, "the film " + "sea " * (m % 3) + f"w{m % 5}", "the the night night " + f"w{m % 4} " * (m % 6))
            for m in range(40)]
    return search.build_postings(spark.createDataFrame(rows, "mid long, name string, descri string"),
                                 ["name", "descri"])


def _first(scores, n):
    return [m for m, r in sorted(scores.items(), key=lambda x: (-round(x[1], 9), x[0]))[:n]]


def _lists(rows, key):
    lists = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[key], row["rank"])):
        lists[row[key]].append(row["mid"])
    return dict(lists)


def test_search_matches_scoring_every_pair(spark, postings):
    texts = ["the", "The film sea", "w1 night", "w3 w3 the", "nowhere", "", "sea"]
    got = search.search_movies(spark.createDataFrame([(t,) for t in texts], "query string"), postings, 4)
    weighted = search.scored_postings(postings).collect()
    expect = {}
    for text in texts:
        fields = defaultdict(float)
        for p in weighted:
            fields[p.field, p.mid] += p.bm25 * text.lower().split().count(p.term)
        best = {m: max(fields["name", m], fields["descri", m]) for m in range(40)}
        expect[text] = _first({m: r for m, r in best.items() if r > 0}, 4)
    assert _lists(got.collect(), "query") == {t: mids for t, mids in expect.items() if mids}


def test_movies_like_a_seed_match_scoring_every_pair(spark, postings):
    seeds = [5, 8, 11, 99]
    got = search.more_like_this(spark.createDataFrame([(s,) for s in seeds], "seed long"), postings, 4)
    weighted = search.scored_postings(postings).collect()
    expect = {}
    for seed in seeds:
        kept = {(p.field, p.term) for p in weighted if p.mid == seed and p.tf >= 2 and p.df >= 5}
        scores, matched = defaultdict(float), defaultdict(int)
        for p in weighted:
            if (p.field, p.term) in kept and p.mid != seed:
                scores[p.mid] += p.bm25
                matched[p.mid] += 1
        need = max(1, int(len(kept) * 0.3))
        expect[seed] = _first({m: r for m, r in scores.items() if matched[m] >= need}, 4)
    assert _lists(got.collect(), "seed") == {s: mids for s, mids in expect.items() if mids}


@pytest.mark.parametrize("times", [1, 6])
def test_postings_are_not_copied_for_every_core(times):
    queries, terms, movies, postings = (times * x for x in (80_000, 1_500_000, 400_000, 50_000_000))
    query_blocks, movie_blocks = search.block_counts(queries, terms, movies, postings, 10, 12)
    assert query_blocks * movie_blocks >= 24
    assert query_blocks * postings + movie_blocks * (terms + 10 * queries) < 6 * postings
