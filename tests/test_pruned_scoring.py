import numpy as np
import pytest

from cinerank.operators import collaborative


def test_long_vectors_first_gives_the_full_result_with_fewer_products():
    rng = np.random.default_rng(5)
    items = rng.normal(size=(2000, 8)) * rng.lognormal(sigma=1.0, size=(2000, 1))
    items[1200:1210] = items[100]  # equal scores
    users = rng.normal(size=(50, 8))
    users[3] = 0
    rated = rng.random((50, 2000)) < 0.1
    rows, cols, scores, products = collaborative.best_items(
        users, items, *np.nonzero(rated), n=10, min_score=0.0, digits=9, chunk=64)
    full = np.where(rated, -np.inf, np.round(users @ items.T, 9))
    for u in range(50):
        wanted = np.sort(full[u][full[u] > 0])[::-1][:10]
        expect = set(np.nonzero(full[u] >= wanted[-1])[0]) if len(wanted) else set()
        assert set(cols[rows == u]) == expect
    assert np.allclose(scores, (users @ items.T)[rows, cols])
    assert products < 0.5 * users.shape[0] * items.shape[0]


@pytest.mark.parametrize("items,wanted", [(([], []), 0), (([[1.0, 0.0]], [[1.0, 0.0]]), 1)])
def test_fewer_items_than_asked_for(items, wanted):
    users = np.array([[2.0, 1.0]])
    none = np.zeros(0, np.int64)
    rows, *_ = collaborative.best_items(users, np.array(items[0]).reshape(-1, 2), none, none, 10, 0.0, 9, 4)
    assert len(rows) == wanted


def test_buckets_find_nearly_all_edges_with_fewer_comparisons(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(3000, 6))
    vectors[:900] = vectors[0]  # a third of all items share one direction
    vectors[2999] = 0
    items = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                                  "id bigint, features array<double>")
    exact = collaborative.item_similarity(items, 0.8).toPandas()
    found = collaborative.item_similarity_approx(items, 0.8, block=200).toPandas()
    keys = set(zip(found["mid"], found["rid"]))
    assert len(keys) == len(found)
    assert keys == {(b, a) for a, b in keys}
    true = dict(zip(zip(exact["mid"], exact["rid"]), exact["r"]))
    assert keys <= set(true)
    assert all(abs(true[k] - r) < 1e-9 for k, r in zip(zip(found["mid"], found["rid"]), found["r"]))
    # Without the group of equal items, whose pairs are always found.
    others = {k for k in true if max(k) >= 900}
    assert len(keys & others) >= 0.9 * len(others)
    planes, tables = collaborative.sign_plan(10_000_000, 2048, 0.8, 0.95)
    assert tables / 2 ** planes < 0.1


def test_few_items_are_compared_exactly(spark):
    items = spark.createDataFrame([(1, [1.0, 0.0]), (2, [4.0, 3.0]), (3, [3.0, 4.0]), (4, [0.0, 0.0])],
                                  "id bigint, features array<double>")
    got = {(r.mid, r.rid): round(r.r, 9) for r in collaborative.item_similarity_approx(items).collect()}
    assert got == {(1, 2): 0.8, (2, 1): 0.8, (2, 3): 0.96, (3, 2): 0.96}
    assert collaborative.item_similarity_approx(items.limit(0)).count() == 0


def test_halving_finds_the_winner_of_the_full_grid(spark):
    rng = np.random.default_rng(3)
    # Made-up scores of rank 2 with noise: strong regularisation fits them badly.
    scores = 3 + rng.normal(size=(60, 2)) @ rng.normal(size=(2, 40)) + 0.1 * rng.normal(size=(60, 40))
    rows = [(u, m, float(scores[u, m]), bool((u * 7 + m) % 5)) for u in range(60) for m in range(40)]
    ratings = spark.createDataFrame(rows, "uid int, mid int, score double, known boolean").cache()
    train, later = ratings.filter("known"), ratings.filter("not known")
    grid = {"ranks": (1, 3), "regs": (1.0, 0.1, 0.01), "blocks": 2}
    fits = collaborative.halve_als(train, later, max_iter=9, **grid)
    full = collaborative.tune_als(train, max_iter=9, validation=later, **grid)
    most = max(fit[2] for fit in fits)
    assert most == 9 and next(f for f in fits if f[2] == most)[:2] == min(full, key=lambda t: t[2])[:2]
    assert sum(fit[2] for fit in fits) < 9 * len(full)
