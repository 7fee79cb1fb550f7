"""Collaborative filtering: matrix factorisation, predictions, error, and
exhaustive scoring of users against the catalogue and of movie pairs.

Factor tables have the shape ``id BIGINT, features ARRAY<FLOAT|DOUBLE>``.

Exhaustive scoring (every user against every movie, every movie against every
movie) is done as a blocked matrix product: rows are hashed into blocks of a
bounded size, the block pairs are formed by an equi-join on generated block
keys, and each pair of blocks is multiplied in NumPy inside one task
(``applyInPandas``).  Each task holds two blocks, never a whole table, and
thresholds or cuts its output before anything is shuffled again.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.operators.lists import desc_score, top_n
from cinerank.session import checkpoint_root, materialise

DEFAULT_BLOCK = 2048
ALS_BLOCKS = 10
#: Spark's ALS takes ids from -INT - 1 to INT.
INT = 2**31 - 1


def dot(a, b):
    """Dot product of two equal-length numeric array columns."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0), lambda acc, v: acc + v)


def id_numbers(ratings: DataFrame, columns: list[str]) -> dict[str, DataFrame]:
    """For each of the two id ``columns`` that holds ids beyond 32 bits, a table
    ``id, number`` with all its ids, numbered from 0 in their order."""
    ends = ratings.agg(*[end(c) for c in columns for end in (F.min, F.max)]).first()
    numbers = {}
    for column, low, high in zip(columns, ends[::2], ends[1::2]):
        if low is None or -INT - 1 <= low and high <= INT:
            continue
        ids = materialise(ratings.select(F.col(column).alias("id")).dropna().distinct().sort("id")
                          .withColumn("at", F.monotonically_increasing_id()), "ids")
        # The lower 33 bits of ``at`` count the rows of a partition, the others count partitions.
        placed = ids.select("id", F.shiftright("at", 33).alias("part"), F.expr("at % (1L << 33)").alias("row"))
        earlier = (placed.groupBy("part").count()
                   .select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before")))
        numbers[column] = placed.join(F.broadcast(earlier), "part").select(
            "id", (F.col("before") + F.col("row")).cast("int").alias("number"))
    return numbers


def with_numbers(rows: DataFrame, numbers: dict[str, DataFrame], how: str = "inner") -> DataFrame:
    """``rows`` with the ids of the columns in ``numbers`` replaced by their numbers."""
    for column, table in numbers.items():
        rows = (rows.join(table.withColumnRenamed("id", column), column, how)
                .drop(column).withColumnRenamed("number", column))
    return rows


class RatingModel:
    """A trained :class:`ALSModel` for ids of any size: ``numbers`` holds what stood
    for the ids in training, see :func:`id_numbers`."""

    def __init__(self, model: ALSModel, numbers: dict[str, DataFrame]):
        self.model, self.numbers = model, numbers

    def _factors(self, factors: DataFrame, column: str) -> DataFrame:
        if column not in self.numbers:
            return factors
        return (factors.withColumnRenamed("id", "number").join(self.numbers[column], "number")
                .select("id", "features"))

    @property
    def userFactors(self) -> DataFrame:
        return self._factors(self.model.userFactors, self.model.getUserCol())

    @property
    def itemFactors(self) -> DataFrame:
        return self._factors(self.model.itemFactors, self.model.getItemCol())

    def transform(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` with their ``prediction``, without those that have an id that was not
        in training. Ids that went by numbers come back as numbers."""
        for column in {self.model.getUserCol(), self.model.getItemCol()} - set(self.numbers):
            pairs = pairs.filter(F.col(column).isNull() | F.col(column).between(-INT - 1, INT))
        return self.model.transform(with_numbers(pairs, self.numbers))


def train_als(ratings: DataFrame, rank: int = 50, max_iter: int = 5, reg: float = 0.01,
              seed: int = 42, user_col: str = "uid", item_col: str = "mid",
              rating_col: str = "score", checkpoint_every: int = 10,
              blocks: int = ALS_BLOCKS) -> RatingModel:
    """Explicit-feedback alternating least squares on ``uid, mid, score``.

    Every row counts (repeats included); ids are any long integers.
    Factor lineage is checkpointed to the session's shared checkpoint folder
    every ``checkpoint_every`` iterations, so a lost executor never replays
    the whole training.  ``blocks`` is the number of user and of item blocks.
    The starting factors depend on it, so it is fixed rather than taken from
    the cluster: raise it for large tables and keep it from run to run."""
    checkpoint_root(ratings.sparkSession)
    als = ALS(checkpointInterval=checkpoint_every, numUserBlocks=blocks, numItemBlocks=blocks,
              rank=rank, maxIter=max_iter, regParam=reg, seed=seed, userCol=user_col,
              itemCol=item_col, ratingCol=rating_col, coldStartStrategy="drop",
              implicitPrefs=False, nonnegative=False)
    numbers = id_numbers(ratings, [user_col, item_col])
    return RatingModel(als.fit(with_numbers(ratings.select(user_col, item_col, rating_col), numbers, "left")),
                       numbers)


def model_factors(model: RatingModel) -> DataFrame:
    """``side, id, features`` of a trained model: side 'user' or 'item'."""
    users = model.userFactors.select(F.lit("user").alias("side"),
                                     F.col("id").cast("bigint").alias("id"), "features")
    items = model.itemFactors.select(F.lit("item").alias("side"),
                                     F.col("id").cast("bigint").alias("id"), "features")
    return users.unionByName(items)


def predict_ratings(pairs: DataFrame, user_factors: DataFrame,
                    item_factors: DataFrame) -> DataFrame:
    """``uid, mid, prediction`` for each pair with factors on both sides; the
    prediction is the unclipped dot product."""
    u = user_factors.select(F.col("id").alias("uid"), F.col("features").alias("uf"))
    i = item_factors.select(F.col("id").alias("mid"), F.col("features").alias("vf"))
    return (pairs.join(u, "uid").join(i, "mid")
            .select("uid", "mid", dot(F.col("uf"), F.col("vf")).alias("prediction")))


def rmse(actual: DataFrame, predicted: DataFrame) -> DataFrame:
    """One row ``n, rmse`` over the rows of ``actual`` (repeats each counted)
    whose ``(uid, mid)`` has a prediction."""
    joined = actual.select("uid", "mid", "score").join(predicted, ["uid", "mid"])
    return joined.agg(F.count(F.lit(1)).alias("n"),
                      F.sqrt(F.avg(F.pow(F.col("score") - F.col("prediction"), 2))).alias("rmse"))


def fold_in(ratings: DataFrame, item_factors: DataFrame, reg: float = 0.01) -> DataFrame:
    """Vectors of users from their own ``ratings`` (one row per ``uid, mid``) and
    the known vectors of the movies: ``id, features``.

    Each vector minimises the squared error of the user's scores plus ``reg`` times
    their number times its squared length, as a training step would.  Users without
    a rated movie that has a vector get no row."""
    rated = (ratings.join(item_factors.select(F.col("id").alias("mid"), "features"), "mid")
             .groupBy("uid").agg(F.collect_list("score").alias("scores"),
                                 F.flatten(F.collect_list(F.col("features").cast("array<double>"))).alias("flat")))

    def solve(batches):
        for batch in batches:
            vectors = []
            for scores, flat in zip(batch["scores"], batch["flat"]):
                s = scores.values.to_numpy()
                x = flat.values.to_numpy().reshape(len(s), -1)
                vectors.append(np.linalg.solve(x.T @ x + reg * len(s) * np.eye(x.shape[1]), x.T @ s))
            yield pa.RecordBatch.from_arrays([batch["uid"], pa.array(vectors, pa.list_(pa.float64()))],
                                             ["id", "features"])

    return rated.mapInArrow(solve, "id long, features array<double>")


def _blocks(count: int, block: int) -> int:
    return max(1, math.ceil(count / block))


def _with_block(df: DataFrame, nblocks: int, col: str = "id") -> DataFrame:
    return df.withColumn("blk", F.pmod(F.xxhash64(col), F.lit(nblocks)).cast("int"))


def _as_matrix(features: pd.Series) -> np.ndarray:
    if len(features) == 0:
        return np.zeros((0, 0))
    return np.vstack([np.asarray(v, dtype=np.float64) for v in features])


def _unit(df: DataFrame) -> DataFrame:
    """Cast to double and scale each vector to length 1; zero vectors drop."""
    norm = F.sqrt(F.aggregate(F.transform("features", lambda x: x.cast("double") * x),
                              F.lit(0.0), lambda a, v: a + v))
    return (df.select("id", F.col("features"), norm.alias("norm"))
            .filter(F.col("norm") > 0)
            .select("id", F.transform("features", lambda x: x.cast("double") / F.col("norm"))
                    .alias("v")))


EDGE_SCHEMA = T.StructType([T.StructField("mid", T.LongType()), T.StructField("rid", T.LongType()),
                            T.StructField("r", T.DoubleType())])


def _similar_blocks(blocked: DataFrame, pairs: DataFrame, threshold: float,
                    digits: int | None) -> DataFrame:
    """Multiply the unit vectors of each listed block pair ``(b, p)``, ``b <= p``,
    in one task and keep the pairs above the threshold, in both directions."""
    left = blocked.join(pairs, blocked["blk"] == pairs["b"]).select(
        "b", "p", F.lit(0).alias("side"), "id", "v")
    right = blocked.join(pairs.filter(F.col("b") < F.col("p")),
                         blocked["blk"] == pairs["p"]).select(
        "b", "p", F.lit(1).alias("side"), "id", "v")

    def multiply(pdf: pd.DataFrame) -> pd.DataFrame:
        a = pdf[pdf["side"] == 0]
        same = bool(pdf["b"].iloc[0] == pdf["p"].iloc[0])
        b = a if same else pdf[pdf["side"] == 1]
        if len(a) == 0 or len(b) == 0:
            return pd.DataFrame({"mid": [], "rid": [], "r": []})
        sims = _as_matrix(a["v"]) @ _as_matrix(b["v"]).T
        ia, ib = np.nonzero(
            (sims if digits is None else np.round(sims, digits)) > threshold)
        mids, rids, rs = a["id"].to_numpy()[ia], b["id"].to_numpy()[ib], sims[ia, ib]
        if same:
            off = mids != rids
            return pd.DataFrame({"mid": mids[off], "rid": rids[off], "r": rs[off]})
        return pd.DataFrame({"mid": np.concatenate([mids, rids]),
                             "rid": np.concatenate([rids, mids]),
                             "r": np.concatenate([rs, rs])})

    n_pairs = max(1, int(pairs.count()))
    return (left.unionByName(right).repartition(n_pairs, "b", "p")
            .groupBy("b", "p").applyInPandas(multiply, EDGE_SCHEMA))


def item_similarity(item_factors: DataFrame, threshold: float = 0.6,
                    digits: int | None = None, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Cosine similarity of every ordered pair of different items, kept when
    above ``threshold`` (after rounding to ``digits``, if given); both directions appear, with no cap per
    item.  Returns ``mid, rid, r``.

    Items are hashed into blocks of about ``block`` rows.  Block ``b`` is
    paired with every block ``p >= b`` through an equi-join on generated
    ``(b, p)`` keys, and each pair is multiplied in one task, where the
    threshold is applied before any edge leaves it."""
    unit = _unit(item_factors)
    nblocks = _blocks(unit.count(), block)
    spark = item_factors.sparkSession
    pairs = spark.range(nblocks).select(F.col("id").cast("int").alias("b")).select(
        "b", F.explode(F.sequence(F.col("b"), F.lit(nblocks - 1))).alias("p"))
    return _similar_blocks(_with_block(unit, nblocks), pairs, threshold, digits)


def sign_plan(items: int, block: int, threshold: float, recall: float) -> tuple[int, int]:
    """How many random planes make one bucket number, and how many such numbers
    each item needs: buckets of about ``block`` items, and a pair exactly at the
    ``threshold`` shares at least one with probability ``recall``."""
    planes = max(0, math.ceil(math.log2(max(1, items) / block)))
    together = (1 - math.acos(threshold) / math.pi) ** planes
    return planes, 1 if planes == 0 else math.ceil(math.log(1 - recall) / math.log(1 - together))


def item_similarity_approx(item_factors: DataFrame, threshold: float = 0.6, recall: float = 0.95,
                           digits: int | None = None, block: int = DEFAULT_BLOCK,
                           seed: int = 42) -> DataFrame:
    """Most of the edges of :func:`item_similarity`, for catalogues too large to
    compare every pair: ``mid, rid, r``, with exact ``r`` and in both directions.

    Random planes through the origin cut the space into buckets, several times
    over, and only items that share a bucket are compared. Similar items are rarely
    on two sides of a plane, so each edge is found with probability ``recall`` or
    more (``threshold`` must not be negative). A pair is reported by the first
    bucket that it shares, so no duplicates have to be removed. Buckets with more
    than ``block`` items are compared in pairs of blocks, however many items share
    one direction."""
    unit = _unit(item_factors)
    size = unit.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    planes, tables = sign_plan(size[0], block, threshold, recall)
    normals = np.random.default_rng(seed).normal(size=(tables * planes, size[1] or 0))

    def buckets(batches):
        for batch in batches:
            sides = np.vstack([v.values.to_numpy() for v in batch["v"]]) @ normals.T > 0
            codes = sides.reshape(len(sides), tables, planes) @ (1 << np.arange(planes, dtype=np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["v"], pa.array(list(codes), pa.list_(pa.int64()))], ["id", "v", "codes"])

    coded = materialise(unit.mapInArrow(buckets, "id long, v array<double>, codes array<long>"), "buckets")
    placed = coded.select("id", "v", "codes", F.posexplode("codes").alias("t", "code"))
    split = (placed.groupBy("t", "code").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks")))
    mine = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    # A block meets itself and each other block of its bucket once, under the key (b, p) with b <= p.
    met = (placed.join(split, ["t", "code"]).withColumn("blk", mine)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("t", "code", F.least("blk", "other").alias("b"), F.greatest("blk", "other").alias("p"),
                   (F.col("blk") > F.col("other")).alias("second"), "id", "v", "codes"))

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        same = bool(pdf["b"].iloc[0] == pdf["p"].iloc[0])
        a = pdf if same else pdf[~pdf["second"]]
        b = pdf if same else pdf[pdf["second"]]
        if len(a) == 0 or len(b) == 0:
            return pd.DataFrame({"mid": [], "rid": [], "r": []})
        sims = _as_matrix(a["v"]) @ _as_matrix(b["v"]).T
        ia, ib = np.nonzero((sims if digits is None else np.round(sims, digits)) > threshold)
        mids, rids, r = a["id"].to_numpy()[ia], b["id"].to_numpy()[ib], sims[ia, ib]
        earlier = np.zeros(len(ia), bool)
        codes_a, codes_b = np.vstack(a["codes"]), np.vstack(b["codes"])
        for t in range(int(pdf["t"].iloc[0])):
            earlier |= codes_a[ia, t] == codes_b[ib, t]
        keep = ~earlier & (mids != rids)
        edges = pd.DataFrame({"mid": mids[keep], "rid": rids[keep], "r": r[keep]})
        return edges if same else pd.concat([edges, edges.rename(columns={"mid": "rid", "rid": "mid"})])

    return met.groupBy("t", "code", "b", "p").applyInPandas(compare, EDGE_SCHEMA)


RECS_SCHEMA = T.StructType([T.StructField("uid", T.LongType()), T.StructField("mid", T.LongType()),
                            T.StructField("r", T.DoubleType())])


def best_items(users: np.ndarray, items: np.ndarray, rated_rows: np.ndarray, rated_cols: np.ndarray,
               n: int, min_score: float, digits: int, chunk: int):
    """Each user's best ``n`` items by dot product above ``min_score``, ties of the
    last included, without the pairs ``rated_rows, rated_cols``: user rows, item
    rows, scores, and the number of products that were computed.

    Items are taken by falling length of their vectors. A product is at most the
    product of both lengths, so a user is done once that bound falls below the
    ``n``-th best score so far; the result equals that of all products."""
    lengths = np.linalg.norm(items, axis=1)
    order = np.argsort(-lengths, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    rated_at = place[rated_cols]
    reach = np.linalg.norm(users, axis=1)
    best = np.full((len(users), n), -np.inf)
    slack = 10.0 ** -digits  # scores are compared after rounding
    found, products = [], 0
    for start in range(0, len(order), chunk):
        cols = order[start:start + chunk]
        bound = reach * lengths[cols[0]]
        active = np.nonzero(bound * (1 + 1e-9) + slack >= np.maximum(best[:, -1], min_score))[0]
        if len(active) == 0:
            break
        scores = users[active] @ items[cols].T
        products += scores.size
        valid = scores > min_score
        row_of = np.full(len(users), -1)
        row_of[active] = np.arange(len(active))
        inside = (rated_at >= start) & (rated_at < start + len(cols)) & (row_of[rated_rows] >= 0)
        valid[row_of[rated_rows[inside]], rated_at[inside] - start] = False
        rounded = np.where(valid, np.round(scores, digits), -np.inf)
        pool = np.concatenate([best[active], rounded], axis=1)
        best[active] = -np.partition(-pool, n - 1, axis=1)[:, :n]
        r, c = np.nonzero(valid & (rounded >= best[active, -1][:, None]))
        found.append((active[r], cols[c], scores[r, c], rounded[r, c]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), products
    rows, cols, scores, rounded = map(np.concatenate, zip(*found))
    last = rounded >= best[rows, -1]
    return rows[last], cols[last], scores[last], products


def user_recs(user_factors: DataFrame, item_factors: DataFrame, n: int = 10,
              exclude: DataFrame | None = None, min_score: float = 0.0,
              digits: int = 9, user_block: int = 8192, item_block: int = 16384,
              chunk: int = 1024) -> DataFrame:
    """Best ``n`` items per user by predicted score (dot product), keeping
    only predictions ``> min_score``.  With ``exclude`` (``uid, mid`` rows,
    for example the ratings), those items are removed *before* the cut, so
    lists are not shortened.  Returns ``uid, rank, mid, r``.

    Users and items are hashed into blocks and every (user block, item block)
    pair is scored in one task.  Each user's vector travels once per item
    block and each item's once per user block, so blocks are large; inside
    the task :func:`best_items` scores ``chunk`` items at a time, longest
    vectors first, which bounds memory and lets it stop early, and only each
    user's best ``n`` (with ties at the boundary) leave the task.  A final
    top-``n`` per user, limited map-side, merges them."""
    users = user_factors.select("id", F.col("features").alias("v"))
    n_users = users.count()
    # At least about two user blocks per core, so small inputs still use the
    # whole cluster; large inputs are bounded by ``user_block``.
    cores = user_factors.sparkSession.sparkContext.defaultParallelism
    user_block = max(1, min(user_block, max(256, math.ceil(n_users / (2 * cores)))))
    n_ub = _blocks(n_users, user_block)
    if exclude is not None:
        rated = (exclude.select(F.col("uid").alias("id"), "mid")
                 .groupBy("id").agg(F.collect_set("mid").alias("rated")))
        users = users.join(rated, "id", "left")
    else:
        users = users.withColumn("rated", F.lit(None).cast("array<bigint>"))
    items = item_factors.select("id", F.col("features").alias("v"))
    n_ib = _blocks(items.count(), item_block)
    u = _with_block(users, n_ub).select(
        F.col("blk").alias("ub"), F.explode(F.sequence(F.lit(0), F.lit(n_ib - 1))).alias("ib"),
        F.lit(0).alias("side"), "id", "v", "rated")
    i = _with_block(items, n_ib).select(
        F.explode(F.sequence(F.lit(0), F.lit(n_ub - 1))).alias("ub"), F.col("blk").alias("ib"),
        F.lit(1).alias("side"), "id", "v", F.lit(None).cast("array<bigint>").alias("rated"))

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        us = pdf[pdf["side"] == 0]
        its = pdf[pdf["side"] == 1]
        if len(us) == 0 or len(its) == 0:
            return pd.DataFrame({"uid": [], "mid": [], "r": []})
        user_ids = us["id"].to_numpy()
        item_ids = its["id"].to_numpy()
        uvec = _as_matrix(us["v"])
        ivec = _as_matrix(its["v"])
        rated = us["rated"].to_numpy()
        lengths = np.array([0 if x is None else len(x) for x in rated])
        if lengths.sum():
            rated_rows = np.repeat(np.arange(len(us)), lengths)
            rated_mids = np.concatenate([np.asarray(x, np.int64) for x in rated if x is not None])
            rated_cols = (pd.Series(np.arange(len(item_ids)), index=item_ids)
                          .reindex(rated_mids).to_numpy())
            hit = ~np.isnan(rated_cols)
            rated_rows, rated_cols = rated_rows[hit], rated_cols[hit].astype(np.int64)
        else:
            rated_rows = rated_cols = np.zeros(0, np.int64)
        rows, cols, scores, _ = best_items(uvec, ivec, rated_rows, rated_cols, n, min_score, digits, chunk)
        return pd.DataFrame({"uid": user_ids[rows], "mid": item_ids[cols], "r": scores})

    # One partition per block pair: a fixed-count repartition is kept as is by
    # adaptive execution, so the heavy groups are never merged into one task.
    partial = (u.unionByName(i).repartition(n_ub * n_ib, "ub", "ib")
               .groupBy("ub", "ib").applyInPandas(score, RECS_SCHEMA))
    return top_n(partial, ["uid"], desc_score("r"), n).select(
        "uid", F.col("rank").cast("int"), "mid", "r")


def tune_als(ratings: DataFrame, ranks=(30, 40, 50, 60, 70), regs=(1.0, 0.1, 0.001),
             max_iter: int = 5, seed: int = 42, validation: DataFrame | None = None,
             parallelism: int = 3, blocks: int = ALS_BLOCKS):
    """Fit one model per ``(rank, reg)`` and measure its error on the training
    rows (or on ``validation`` when given).  Returns a list of
    ``(rank, reg, rmse)`` tuples; the grid is small and fixed, so the list is
    a handful of numbers.  ``parallelism`` fits run at once, each a normal
    distributed job, as a cross-validator would run them."""
    train = ratings.select("uid", "mid", "score")
    test = (validation if validation is not None else ratings).select("uid", "mid", "score")
    checkpoint_root(ratings.sparkSession)
    numbers = id_numbers(train, ["uid", "mid"])
    if numbers:
        train = materialise(with_numbers(train, numbers, "left"), "numbered")
    als = ALS(numUserBlocks=blocks, numItemBlocks=blocks, maxIter=max_iter, seed=seed, userCol="uid", itemCol="mid", ratingCol="score",
              coldStartStrategy="drop", implicitPrefs=False)
    grid = ParamGridBuilder().addGrid(als.rank, list(ranks)).addGrid(als.regParam, list(regs)).build()

    def fit_one(params):
        model = RatingModel(als.copy(params).fit(train), numbers)
        err = (model.transform(test)
               .agg(F.sqrt(F.avg(F.pow(F.col("score") - F.col("prediction"), 2)))).first()[0])
        return int(params[als.rank]), float(params[als.regParam]), math.nan if err is None else float(err)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(fit_one, grid))


def halve_als(train: DataFrame, validation: DataFrame, ranks=(30, 40, 50, 60, 70),
              regs=(1.0, 0.1, 0.001), first_iter: int = 1, max_iter: int = 9, keep: float = 1 / 3,
              seed: int = 42, parallelism: int = 3, blocks: int = ALS_BLOCKS) -> list[tuple]:
    """Search the grid of ``(rank, reg)`` by successive halving: every setting is
    fitted with ``first_iter`` iterations, the best ``keep`` of them by error on
    ``validation`` go on with ``1 / keep`` times as many, and so on up to ``max_iter``.

    Returns ``(rank, reg, iterations, rmse)`` per fit, a handful of numbers. The
    setting with the least error among the fits with most iterations wins. A setting
    whose predictions are not finite, or that predicts nothing, comes last."""
    settings = [(rank, reg) for rank in ranks for reg in regs]
    iterations, fits = first_iter, []
    while True:
        errors = []
        for rank in sorted({rank for rank, _ in settings}):
            errors += tune_als(train, [rank], [reg for r, reg in settings if r == rank], iterations, seed,
                               validation, parallelism, blocks)
        errors.sort(key=lambda fit: (not math.isfinite(fit[2]), fit[2], fit[0], fit[1]))
        fits += [(rank, reg, iterations, err) for rank, reg, err in errors]
        if iterations >= max_iter or len(errors) == 1:
            return fits
        settings = [(rank, reg) for rank, reg, _ in errors[:math.ceil(len(errors) * keep)]]
        iterations = min(max_iter, math.ceil(iterations / keep))
