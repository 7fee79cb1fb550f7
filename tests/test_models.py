import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank.operators import collaborative
from cinerank.plans import models


def test_item_similarity_worked_example(spark):
    items = spark.createDataFrame([(1, [1.0, 0.0]), (2, [4.0, 3.0]), (3, [3.0, 4.0]),
                                   (4, [0.0, 0.0])], "id bigint, features array<double>")
    got = {(r.mid, r.rid): round(r.r, 9)
           for r in collaborative.item_similarity(items, 0.6, block=2).collect()}
    assert got == {(1, 2): 0.8, (2, 1): 0.8, (2, 3): 0.96, (3, 2): 0.96}


@pytest.mark.parametrize("block", [3, 1000])
def test_block_products_match_brute_force(spark, block):
    rng = np.random.default_rng(7)
    items = [(i, rng.normal(size=4).tolist()) for i in range(1, 30)]
    users = [(u, rng.normal(size=4).tolist()) for u in range(100, 120)]
    rated = [(u, i) for u in range(100, 120) for i in range(1, 30) if (u * i) % 5 == 0]
    idf = spark.createDataFrame(items, "id bigint, features array<double>")
    udf_ = spark.createDataFrame(users, "id bigint, features array<double>")
    rdf = spark.createDataFrame(rated, "uid bigint, mid bigint")
    sims = {(r.mid, r.rid) for r in collaborative.item_similarity(idf, 0.3, block=block)
            .collect()}
    expect = set()
    for a, va in items:
        for b, vb in items:
            c = np.dot(va, vb) / (np.linalg.norm(va) * np.linalg.norm(vb))
            if a != b and round(c, 9) > 0.3:
                expect.add((a, b))
    assert sims == expect
    recs = collaborative.user_recs(udf_, idf, 5, exclude=rdf, user_block=block,
                                   item_block=block, chunk=max(1, block // 2)).collect()
    got = {}
    for r in recs:
        got.setdefault(r.uid, []).append((r.rank, r.mid))
    seen = set(rated)
    for u, vu in users:
        scored = [(round(float(np.dot(vu, vi)), 9), i) for i, vi in items
                  if (u, i) not in seen and np.dot(vu, vi) > 0]
        scored.sort(key=lambda t: (-t[0], t[1]))
        assert [m for _, m in sorted(got.get(u, []))] == [i for _, i in scored[:5]]


def test_train_als_factors_invariants(spark, tiny):
    factors = models.train_als_factors(spark, tiny).cache()
    ratings = spark.read.parquet(tiny + "/ratings.parquet")
    for side, col in (("user", "uid"), ("item", "mid")):
        ids = factors.filter(F.col("side") == side)
        assert ids.count() == ids.select("id").distinct().count()
        assert ids.count() == ratings.select(col).distinct().count()
    assert factors.filter(F.size("features") != 50).count() == 0
    u = factors.filter("side = 'user'").select(F.col("id").alias("uid"), F.col("features").alias("uf"))
    i = factors.filter("side = 'item'").select(F.col("id").alias("mid"), F.col("features").alias("vf"))
    err = (ratings.join(u, "uid").join(i, "mid")
           .select((F.col("score") - collaborative.dot(F.col("uf"), F.col("vf"))).alias("e"))
           .agg(F.sqrt(F.avg(F.col("e") * F.col("e")))).first()[0])
    sd = ratings.agg(F.stddev_pop("score")).first()[0]
    assert math.isfinite(err) and err < sd
    again = models.train_als_factors(spark, tiny)
    assert again.exceptAll(factors).count() == 0


def test_training_takes_ids_beyond_32_bits(spark):
    rows = [(u, m, (u * m % 10 + 1) / 2) for u in range(30) for m in range(20) if (u + m) % 3]
    small = spark.createDataFrame(rows, "uid long, mid long, score double").cache()
    far = {"uid": 5_000_000_000, "mid": -7_000_000_000}
    large = small.select(*[(F.col(c) + by).alias(c) for c, by in far.items()], "score").cache()

    def factors(model, uid, mid):
        return {(r.side, r.id - (uid if r.side == "user" else mid)): r.features
                for r in collaborative.model_factors(model).collect()}

    models_ = [collaborative.train_als(r, rank=3, blocks=2) for r in (small, large)]
    want, got = factors(models_[0], 0, 0), factors(models_[1], **far)
    assert got.keys() == want.keys() and len(want) == 50
    for key, features in want.items():
        assert got[key] == pytest.approx(features, abs=1e-4)
    errors = [collaborative.tune_als(r, ranks=[3], regs=[0.1], blocks=2, validation=v)[0][2]
              for r, v in ((small, small), (large, large.unionByName(small)))]
    assert errors[0] == pytest.approx(errors[1], abs=1e-4)
    assert [m.transform(large).count() for m in models_] == [0, len(rows)]


def test_offline_recs_job_invariants(spark, tiny, scratch):
    out = scratch + "/offline"
    recs = models.offline_recs_job(spark, tiny, out_dir=out).cache()
    ratings = spark.read.parquet(tiny + "/ratings.parquet")
    movies = spark.read.parquet(tiny + "/movies.parquet")
    assert recs.count() > 0
    assert recs.filter(F.col("r") <= 0).count() == 0
    assert recs.join(movies, "mid", "left_anti").count() == 0
    assert recs.join(ratings.select("uid").distinct(), "uid", "left_anti").count() == 0
    per_user = recs.groupBy("uid").agg(F.count("*").alias("n"), F.max("rank").alias("m"))
    assert per_user.filter((F.col("n") > 10) | (F.col("n") != F.col("m"))).count() == 0
    factors = spark.read.parquet(out + "/factors")
    u = factors.filter("side = 'user'").select(F.col("id").alias("uid"), F.col("features").alias("uf"))
    i = factors.filter("side = 'item'").select(F.col("id").alias("mid"), F.col("features").alias("vf"))
    diff = recs.join(u, "uid").join(i, "mid").select(
        F.abs(F.col("r") - collaborative.dot(F.col("uf"), F.col("vf"))).alias("d"))
    assert diff.agg(F.max("d")).first()[0] < 1e-6
    sims = spark.read.parquet(out + "/movie_sims")
    assert sims.filter((F.col("r") <= 0.6) | (F.col("mid") == F.col("rid"))).count() == 0
    mirrored = sims.select(F.col("rid").alias("mid"), F.col("mid").alias("rid"), "r")
    assert sims.exceptAll(mirrored).count() == 0


def test_als_tuning_job_invariants(spark, tiny):
    grid = models.als_tuning_job(spark, tiny).collect()
    assert len(grid) == 15 and sum(r.is_best for r in grid) == 1
    by = {(r.rank, r.reg): r.rmse for r in grid}
    assert all(math.isfinite(v) and v > 0 for v in by.values())
    for rank in (30, 40, 50, 60, 70):
        assert by[(rank, 0.001)] < by[(rank, 1.0)]
    best = min(grid, key=lambda r: (r.rmse, r.rank, r.reg))
    assert best.is_best


def test_als_holdout_rmse(spark, tiny):
    row = models.als_holdout_rmse(spark, tiny).first()
    ratings = spark.read.parquet(tiny + "/ratings.parquet")
    train = ratings.filter("timestamp < 1735689600")
    test = ratings.filter("timestamp >= 1735689600 AND timestamp < 100000000000")
    n = (test.join(train.select("uid").distinct(), "uid", "left_semi")
         .join(train.select("mid").distinct(), "mid", "left_semi").count())
    assert row.n == n
    assert math.isfinite(row.rmse) and row.rmse > 0


def test_wish_feed_invariants(spark, tiny):
    feed = models.wish_feed(spark, tiny).cache()
    reqs = models.feed_requests(spark, tiny, "wish")
    assert feed.join(reqs, "request_id").filter(F.col("rank") > F.col("n")).count() == 0
    als = feed.filter(F.col("source") == "als")
    assert als.filter(F.col("r") <= 0).count() == 0
    assert feed.groupBy("request_id", "mid").count().filter("count > 1").count() == 0
    assert set(r.source for r in feed.select("source").distinct().collect()) <= {"als", "fallback"}


def test_similarity_in_blocks_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    # Made-up vectors in two tight groups pointing in opposite directions.
    base = rng.normal(size=6)
    rows = []
    for i in range(160):
        sign = 1.0 if i % 2 else -1.0
        rows.append((i, (sign * base + 0.4 * rng.normal(size=6)).tolist()))
    items = spark.createDataFrame(rows, "id bigint, features array<double>")
    got = {(r.mid, r.rid): r.r for r in
           collaborative.item_similarity(items, 0.6, block=20).collect()}
    expect = {}
    for a, va in rows:
        for b, vb in rows:
            c = np.dot(va, vb) / (np.linalg.norm(va) * np.linalg.norm(vb))
            if a != b and c > 0.6:
                expect[(a, b)] = c
    assert set(got) == set(expect)
    assert all(abs(got[k] - expect[k]) < 1e-9 for k in got)
