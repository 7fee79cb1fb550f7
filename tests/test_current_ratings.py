"""Jobs that follow the rating log: live statistics, rating history, list hits
and vectors of users with new ratings."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank.operators import collaborative, maintenance, store
from cinerank.plans import stored, streams, upkeep
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("job, sql", [
    (stored.realtime_hits_job, stored.REALTIME_HITS_SQL),
    (upkeep.ratings_history_job, upkeep.RATINGS_HISTORY_SQL),
    (streams.live_statistics_job, streams.LIVE_STATISTICS_SQL)], ids=["hits", "history", "statistics"])
def test_jobs_match_sql(spark, sf001, job, sql):
    assert assert_matches_sql(job(spark, sf001), sql, sf001) > 0


def test_statistics_go_on_after_a_stop(spark, tiny, scratch):
    """Late events, changed scores and a restart between files change nothing."""
    log = spark.read.parquet(f"{tiny}/rating_log.parquet").repartition(3, F.col("seq") % 7)
    for name in ("ratings", "movies"):
        spark.read.parquet(f"{tiny}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    folder = f"{scratch}/rating_log.parquet"
    log.filter("seq % 2 = 1").write.parquet(folder)
    place = {"out_dir": f"{scratch}/out", "checkpoint": f"{scratch}/state"}
    first = streams.live_statistics_job(spark, scratch, **place).count()
    log.filter("seq % 2 = 0").write.mode("append").parquet(folder)
    got = streams.live_statistics_job(spark, scratch, **place)
    assert first and assert_matches_sql(got, streams.LIVE_STATISTICS_SQL, tiny) > 0
    report = os.path.dirname(os.path.dirname(got.inputFiles()[0].removeprefix("file://")))
    movies = spark.read.parquet(f"{report}/movies")
    assert movies.agg(F.sum("count")).first()[0] == got.agg(F.sum("count")).first()[0]
    assert spark.read.parquet(f"{report}/genre_top").count() > 0


def test_history_holds_one_version_at_any_time(spark):
    rows = [(1, 2, 4.0, 10), (1, 2, 4.0, 20), (1, 2, 2.0, 30), (1, 2, 1.0, 30), (1, 2, 5.0, 100_000_000_999),
            (3, 2, 1.0, 15), (3, 2, 1.0, 15)]
    history = maintenance.rating_history(spark.createDataFrame(rows, "uid long, mid long, score double, timestamp long"))
    assert sorted(map(tuple, history.filter("uid = 1").collect()), key=lambda row: row[3]) == [
        (1, 2, 4.0, 10, 30), (1, 2, 2.0, 30, 100_000_000), (1, 2, 5.0, 100_000_000, None)]
    at = lambda time: {(r.uid, r.score) for r in maintenance.ratings_as_of(history, time).collect()}
    assert (at(9), at(15), at(30)) == (set(), {(1, 4.0), (3, 1.0)}, {(1, 2.0), (3, 1.0)})


def test_hits_look_at_the_list_before(spark):
    rec, rated = (lambda *ids: [(i, 0.5) for i in ids]), (lambda mid: [(mid, 4.0, 0)])
    writes = spark.createDataFrame(
        [(1, 3, 7, rec(7, 9), rated(1)), (2, 5, 7, [], rated(9)), (3, 5, 7, [], rated(9)), (4, 6, 7, rec(9), rated(9))],
        "write_id long, batch long, uid long, recs array<struct<rid: long, r: double>>, "
        "rated array<struct<mid: long, score: double, timestamp: long>>")
    got = {(r.batch, r.mid, r.list_batch, r.position) for r in store.list_hits(writes).collect()}
    assert got == {(3, 1, None, None), (5, 9, 3, 2), (6, 9, 5, None)}


def test_folded_in_vectors_solve_the_least_squares_problem(spark):
    rng = np.random.default_rng(2)
    vectors = {m: rng.normal(size=3) for m in range(20)}
    ratings = [(u, int(m), float(rng.integers(1, 6))) for u in range(8) for m in rng.choice(25, u + 1, replace=False)]
    items = spark.createDataFrame([(m, v.tolist()) for m, v in vectors.items()], "id long, features array<double>")
    frame = spark.createDataFrame(ratings, "uid long, mid long, score double")
    got = {row.id: row.features for row in collaborative.fold_in(frame, items, 0.1).collect()}
    for user in range(8):
        rows = [(vectors[m], s) for u, m, s in ratings if u == user and m in vectors]
        assert (user in got) == bool(rows)
        if rows:  # the gradient of the penalised error vanishes
            x, s = np.array([v for v, _ in rows]), np.array([s for _, s in rows])
            assert np.allclose(x.T @ (x @ got[user] - s) + 0.1 * len(s) * np.array(got[user]), 0)
    assert collaborative.fold_in(frame.limit(0), items).count() == 0
