"""Benchmark passages, ranked search and conversation repair against plain
versions of the same.  All texts are made up for the tests."""

import collections
import heapq
import math
import re
import urllib.parse

import numpy as np
import pyarrow.parquet as pq
import pytest

from cinerank.llm import contamination, conversations, lexical_search
from cinerank.session import materialise

WORDS = "the quick brown fox jumps over lazy dogs while seven old wizards mix jade potions É é".split()


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(WORDS[i] for i in rng.integers(0, len(WORDS), n))


def words(text) -> list:
    plain = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", plain)


ITEMS = [(1, prose(1, 30)), (10, prose(2, 10)), (2, "Quick, BROWN"), (3, "É!"), (4, None), (5, " ... "),
         (6, prose(1, 30)), (7, prose(3, 14)), (None, prose(4, 12)), (1, prose(5, 11)), (8, "unheard of")]
TEXTS = [None, "", "?!", prose(1, 30), "x " + prose(1, 30).upper().replace(" ", "-") + " y", prose(2, 9),
         prose(2, 10) * 2, "a quick\x00brown fox é", "É", prose(4, 12), prose(3, 14)[5:], *[prose(100 + i, 60 * i)
                                                                                     for i in range(12)],
         prose(7, 3000) + " " + prose(3, 14), prose(1, 30), prose(1, 30)]


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(3, TEXTS[3], "x"), (None, "quick brown", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, words string").repartition(3)


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(*item, "y") for item in ITEMS], "item_id long, text string, id string")


@pytest.mark.parametrize("block", [100_000, 7])
def test_benchmark_passages_match_a_scan_of_all_windows(corpus, items, monkeypatch, block):
    monkeypatch.setattr(contamination, "BLOCK", block)
    windows = collections.defaultdict(set)
    for item, text in ITEMS:
        held = words(text)
        for i in range(max(1, len(held) - 9) if held else 0):
            windows[tuple(held[i:i + 10])].add(item)
    expected = collections.Counter()
    for row in corpus.collect():
        held, hit, named = words(row.text), set(), set()
        for size in {len(window) for window in windows}:
            for i in range(len(held) - size + 1):
                if found := windows.get(tuple(held[i:i + size])):
                    hit |= set(range(i, i + size))
                    named |= {str(item) for item in found if item is not None}
        expected[row.doc_id, len(held), len(hit), tuple(sorted(named))] += 1
    got = contamination.contamination(corpus, items).collect()
    assert collections.Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got) == expected
    assert sum(r.n_hit > 0 for r in got) > 8


def test_no_items_or_no_documents(corpus, items):
    assert {r.n_hit for r in contamination.contamination(corpus, items.limit(0)).collect()} == {0}
    assert contamination.contamination(corpus.limit(0), items).count() == 0
    nothing = materialise(lexical_search.build_index(corpus.limit(0)))
    assert lexical_search.search(nothing, items).count() == 0
    index = materialise(lexical_search.build_index(corpus))
    assert lexical_search.search(index, items.limit(0)).count() == 0


@pytest.mark.parametrize("shard, span, queries", [(8 << 20, 256, 10_000), (2000, 2, 4)])
def test_ranked_search_matches_scoring_every_document(corpus, items, monkeypatch, shard, span, queries):
    for name, value in (("SHARD", shard), ("SPAN", span), ("QUERIES", queries)):
        monkeypatch.setattr(lexical_search, name, value)
    held = [(row.doc_id, collections.Counter(words(row.text))) for row in corpus.collect()]
    n_docs, n_terms = sum(map(bool, (c for _, c in held))), sum(c.total() for _, c in held)
    asked = collections.defaultdict(set)
    for item, text in ITEMS:
        asked[item] |= set(words(text))
    expected = set()
    for item, terms in asked.items():
        scores = collections.Counter()
        for at, (doc, counts) in enumerate(held):
            damping = 10 + 90 * counts.total() * n_docs // n_terms
            for term in terms & counts.keys():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in c for _, c in held) + 1)))
                scores[at] += weight * (10**9 * counts[term] // (1000 * counts[term] + 8 * damping))
        ranked = sorted((-score, math.inf if held[at][0] is None else held[at][0])
                        for at, score in scores.items() if score)[:5]
        expected |= {(item, rank, None if doc == math.inf else doc, -score)
                     for rank, (score, doc) in enumerate(ranked, 1)}
    got = lexical_search.search(materialise(lexical_search.build_index(corpus)), items, 5).collect()
    assert {tuple(row) for row in got} == expected and len(got) == len(expected)


def test_index_is_read_shard_by_shard(corpus, monkeypatch):
    monkeypatch.setattr(lexical_search, "SHARD", 2000)
    files = [pq.ParquetFile(urllib.parse.urlparse(file).path).metadata
             for file in lexical_search.write_index(corpus.coalesce(1)).inputFiles()]
    assert sum(file.num_rows for file in files) > 1
    assert {file.row_group(i).num_rows for file in files for i in range(file.num_row_groups)} == {1}


def cheapest(turns: list) -> tuple:
    """Cost, edits and turns of the best repair, by trying paths in order."""
    follows, full, seen = {"": "su", "s": "u", "u": "a", "a": "u"}, {"u": "user", "a": "assistant"}, []
    for role, text in turns:
        must_go = not text.strip(" \t\n\v\f\r") or (role, text) in [turn[:2] for turn in seen]
        seen.append((role, text, must_go, 3 * (not must_go and text.rstrip()[-1] not in ".!?")))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, i, state, made = heapq.heappop(heap)
        if i == len(seen) and state in ("", "a"):
            return cost, edits, list(made)
        if (i, state) in done:
            continue
        done.add((i, state))
        new = [role for role in follows[state] if role in full]
        ways = [(3, "I", i, r, (full[r], "")) for r in new]
        if i < len(seen):
            role, text, must_go, more = seen[i]
            ways.append((4, "D", i + 1, state, None))
            if not must_go:
                ways += [(3 + more, "R", i + 1, r, (full[r], text)) for r in new]
                if role[:1] and role[0] in follows[state]:
                    ways.append((more, "K", i + 1, role[0], (role, text)))
        for more, edit, at, role, turn in ways:
            heapq.heappush(heap, (cost + more, edits + edit, at, role, made + ((turn,) if turn else ())))


@pytest.mark.parametrize("fragment", [4096, 3])
def test_repairs_are_the_cheapest_ones(spark, monkeypatch, fragment):
    monkeypatch.setattr(conversations, "FRAGMENT", fragment)
    rng, talks = np.random.default_rng(6), {}
    for conv in range(60):
        talks[conv] = [(["user", "assistant", "system", "tool"][rng.choice(4, p=[.45, .35, .1, .1])],
                        ["Yes.", " ", f"Turn {i}.", f"turn {i}", f"Turn {i}!\n"][rng.integers(5)])
                       for i in range(conv % 20 + 1)]
    rows = [(conv or None, turn, role, text, "x") for conv, talk in talks.items()
            for turn, (role, text) in enumerate(talk)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, at string")
    repaired, report = conversations.repair(frame.repartition(4))
    made = collections.defaultdict(list)
    for row in repaired.orderBy("at", "nth").collect():
        made[row.conv_id or 0].append((row.role, row.text))
    got = {row.conv_id or 0: (row.cost, row.audit, made[row.conv_id or 0]) for row in report.collect()}
    assert got == {conv: cheapest(talk) for conv, talk in talks.items()}


def test_report_counts_faults_and_odd_rows(spark):
    rows = [(1, None, "user", "Hi."), (1, 1, None, "Oh."), (1, 1, "user", "Hi."), (1, 5, "assistant", None),
            (1, 7, "assistant", "so"), (2, None, "user", None)]
    _, report = conversations.repair(spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"))
    first, second = report.orderBy("conv_id").collect()
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal) == (4, 1, 1, 1, 3)
    assert (second.gaps, second.blank, second.cost, second.audit) == (0, 1, 4, "D")
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert [part.count() for part in conversations.repair(empty)] == [0, 0]
