"""Streaming jobs: log filter, event parser, ratings upsert, recent-history
state and real-time recommendation lists."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cinerank import schemas
from cinerank.operators import events, lists, realtime
from cinerank.operators.maintenance import upsert_ratings

BATCH_COL = "batch_id"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def log_stream(spark: SparkSession, location: str, file_glob: str | None = None,
               fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """The rating log as a stream of ``seq, arrived, value`` rows, read from
    files landing in ``location``, a folder or a path
    pattern (optionally only names matching ``file_glob``).  Any other streaming source with the same columns, such as
    a message queue, can be passed to the jobs instead."""
    reader = spark.readStream.format(fmt).schema(schemas.RATING_LOG)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(location)


def _writer(df: DataFrame, checkpoint: str, available_now: bool, interval: str):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/{BATCH_COL}={batch_id}"


# ---- log filter -----------------------------------------------------------------

def start_log_filter(lines: DataFrame, out_dir: str, checkpoint: str,
                     available_now: bool = False, interval: str = "2 seconds") -> StreamingQuery:
    """Forward the text after the marker of every marked line to the Parquet
    table ``out_dir`` (``seq, key, value``).  The file sink commits each
    micro-batch once, so a restart neither loses nor repeats lines."""
    out = events.filter_rating_log(lines)
    return (_writer(out, checkpoint, available_now, interval)
            .format("parquet").outputMode("append").start(out_dir))


# ---- event parser -----------------------------------------------------------------

def _write_events(batch: DataFrame, batch_id: int, out_dir: str,
                  place: tuple[str, ...] = ("seq",)) -> None:
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        batch.filter("ok").select(*place, "uid", "mid", "score", "timestamp").write.mode(
            "overwrite").parquet(_batch_path(f"{out_dir}/events", batch_id))
        batch.filter(~F.col("ok")).select(*place, "payload").write.mode("overwrite").parquet(
            _batch_path(f"{out_dir}/quarantine", batch_id))
    finally:
        batch.unpersist()


def start_event_parser(lines: DataFrame, out_dir: str, checkpoint: str,
                       available_now: bool = False, interval: str = "2 seconds") -> StreamingQuery:
    """Parse rating events; accepted events go to ``out_dir/events`` and
    malformed ones (``seq, payload``) to ``out_dir/quarantine``, one folder
    per micro-batch."""
    parsed = events.split_events(lines)
    return (_writer(parsed, checkpoint, available_now, interval)
            .foreachBatch(lambda df, bid: _write_events(df, bid, out_dir)).start())


QUEUE_PLACE = ("partition", "offset", "arrived")
QUEUE_EVENT_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("arrived", T.TimestampType()), T.StructField("uid", T.LongType()),
    T.StructField("mid", T.LongType()), T.StructField("score", T.DoubleType()),
    T.StructField("timestamp", T.LongType())])


def queue_events(records: DataFrame) -> DataFrame:
    """Parse the records of a message queue, in the columns that Spark's queue
    sources give (``value`` as bytes, ``partition``, ``offset``, ``timestamp``).

    Returns ``partition, offset, arrived`` and the columns of
    :func:`~cinerank.operators.events.split_events`.  Row-wise, so it serves
    batch and streaming reads."""
    place = F.struct("partition", "offset", F.col("timestamp").alias("arrived"))
    lines = records.select(place.alias("seq"), F.col("value").cast("string").alias("value"))
    return events.split_events(lines).select("seq.*", "payload", "uid", "mid", "score",
                                             "timestamp", "ok")


def start_queue_events(records: DataFrame, out_dir: str, checkpoint: str,
                       available_now: bool = False,
                       interval: str = "2 seconds") -> StreamingQuery:
    """Like :func:`start_event_parser` for queue records: events and malformed
    ones keep their partition and offset.  The checkpoint holds the offsets, and
    a repeated micro-batch overwrites its own folder, so a restart neither loses
    nor repeats records."""
    return (_writer(queue_events(records), checkpoint, available_now, interval)
            .foreachBatch(lambda df, bid: _write_events(df, bid, out_dir, QUEUE_PLACE)).start())


def read_batches(spark: SparkSession, root: str, schema: T.StructType, after: int = -1) -> DataFrame:
    """All rows that finished micro-batches later than ``after`` wrote under
    ``root``, with ``batch_id``.  A batch that is still being written is left
    out; an empty or missing folder reads as an empty table."""
    full = T.StructType(schema.fields + [T.StructField(BATCH_COL, T.LongType())])
    done = [_batch_path(root, n) for n in _list_ids(spark, root, f"{BATCH_COL}=") if n > after]
    if not done:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", root).parquet(*done)


EVENT_SCHEMA = T.StructType([T.StructField("seq", T.LongType()), T.StructField("uid", T.LongType()),
                             T.StructField("mid", T.LongType()),
                             T.StructField("score", T.DoubleType()),
                             T.StructField("timestamp", T.LongType())])
QUARANTINE_SCHEMA = T.StructType([T.StructField("seq", T.LongType()),
                                  T.StructField("payload", T.StringType())])


# ---- ratings upsert -------------------------------------------------------------

DELTA_SCHEMA = T.StructType([
    T.StructField("uid", T.LongType()), T.StructField("mid", T.LongType()),
    T.StructField("last_seq", T.LongType()), T.StructField("last_score", T.DoubleType()),
    T.StructField("first_seq", T.LongType()), T.StructField("first_ts", T.LongType())])


def _write_deltas(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    accepted = batch.filter("ok")
    deltas = (accepted.groupBy("uid", "mid")
              .agg(F.max(F.struct("seq", "score")).alias("l"),
                   F.min(F.struct("seq", "timestamp")).alias("f"))
              .select("uid", "mid", F.col("l.seq").alias("last_seq"),
                      F.col("l.score").alias("last_score"), F.col("f.seq").alias("first_seq"),
                      F.col("f.timestamp").alias("first_ts")))
    deltas.write.mode("overwrite").parquet(_batch_path(f"{out_dir}/deltas", batch_id))


def start_ratings_upsert(lines: DataFrame, out_dir: str, checkpoint: str,
                         available_now: bool = False,
                         interval: str = "2 seconds") -> StreamingQuery:
    """Record, per micro-batch, each rated pair's last score and first time in
    arrival (``seq``) order under ``out_dir/deltas``; ``current_ratings``
    merges them over the stored table."""
    parsed = events.split_events(lines)
    return (_writer(parsed, checkpoint, available_now, interval)
            .foreachBatch(lambda df, bid: _write_deltas(df, bid, out_dir)).start())


def current_ratings(ratings: DataFrame, deltas: DataFrame) -> DataFrame:
    """The ratings table with all recorded deltas applied: the latest
    arrival's score wins, the first timestamp stays."""
    ev = (deltas.groupBy("uid", "mid")
          .agg(F.max(F.struct("last_seq", "last_score")).alias("l"),
               F.min(F.struct("first_seq", "first_ts")).alias("f"))
          .select("uid", "mid", F.col("l.last_score").alias("ev_score"),
                  F.col("f.first_ts").alias("ev_ts")))
    base = (ratings.groupBy("uid", "mid")
            .agg(F.max(F.struct("timestamp", "score")).alias("last"),
                 F.min("timestamp").alias("base_ts"))
            .select("uid", "mid", F.col("last.score").alias("base_score"), "base_ts"))
    return (base.join(ev, ["uid", "mid"], "full")
            .select("uid", "mid", F.coalesce("ev_score", "base_score").alias("score"),
                    F.coalesce("base_ts", "ev_ts").alias("timestamp")))


# ---- recent history as state ------------------------------------------------------

HISTORY_STATE = T.StructType([
    T.StructField("mids", T.ArrayType(T.LongType())),
    T.StructField("scores", T.ArrayType(T.DoubleType())),
    T.StructField("tss", T.ArrayType(T.LongType())),
    T.StructField("seqs", T.ArrayType(T.LongType()))])

HISTORY_ROWS = T.StructType([
    T.StructField("uid", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("pos", T.IntegerType()), T.StructField("mid", T.LongType()),
    T.StructField("score", T.DoubleType()), T.StructField("timestamp", T.LongType()),
    T.StructField("seq", T.LongType())])


def _history_update(limit: int):
    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        uid = int(key[0])
        new = pd.concat(list(batches), ignore_index=True)
        n_mid = new["mid"].to_numpy(np.int64)
        n_score = new["score"].to_numpy(np.float64)
        n_ts = new["timestamp"].to_numpy(np.int64)
        n_seq = new["seq"].to_numpy(np.int64)
        if state.exists:
            o_mid, o_score, o_ts, o_seq = state.get
            mid = np.concatenate([np.asarray(o_mid, np.int64), n_mid])
            score = np.concatenate([np.asarray(o_score, np.float64), n_score])
            ts = np.concatenate([np.asarray(o_ts, np.int64), n_ts])
            seq = np.concatenate([np.asarray(o_seq, np.int64), n_seq])
        else:
            mid, score, ts, seq = n_mid, n_score, n_ts, n_seq
        newest = np.lexsort((score, mid, seq, ts))[::-1][:limit]
        mid, score, ts, seq = mid[newest], score[newest], ts[newest], seq[newest]
        state.update((mid.tolist(), score.tolist(), ts.tolist(), seq.tolist()))
        k, m = len(newest), len(n_mid)
        yield pd.DataFrame({
            "uid": np.full(k + m, uid, np.int64),
            "kind": ["history"] * k + ["event"] * m,
            "pos": np.concatenate([np.arange(1, k + 1), np.zeros(m, np.int64)]).astype(np.int32),
            "mid": np.concatenate([mid, n_mid]),
            "score": np.concatenate([score, n_score]),
            "timestamp": np.concatenate([ts, n_ts]),
            "seq": np.concatenate([seq, n_seq])})
    return update


def use_rocksdb(spark: SparkSession) -> None:
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", "").endswith(
            "RocksDBStateStoreProvider"):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def recent_history(accepted: DataFrame, limit: int = realtime.HISTORY) -> DataFrame:
    """Keep each user's ``limit`` newest events (by time, then offset) as
    streaming state.  For every user touched by a micro-batch it emits the new
    history (``kind = 'history'``, ``pos`` 1 = newest) and the batch's own
    events (``kind = 'event'``), so later steps also see events that fall
    outside the history."""
    use_rocksdb(accepted.sparkSession)
    return accepted.groupBy("uid").applyInPandasWithState(
        _history_update(limit), HISTORY_ROWS, HISTORY_STATE, "update",
        GroupStateTimeout.NoTimeout)


def _write_history(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    nested = (batch.filter(F.col("kind") == "history")
              .groupBy("uid").agg(F.sort_array(F.collect_list(F.struct(
                  "pos", "mid", "score"))).alias("items"))
              .select("uid", F.transform("items", lambda x: F.struct(
                  x["mid"].alias("mid"), x["score"].alias("score"))).alias("recent")))
    nested.write.mode("overwrite").parquet(_batch_path(f"{out_dir}/recent", batch_id))


def start_recent_history(lines: DataFrame, out_dir: str, checkpoint: str,
                         available_now: bool = False,
                         interval: str = "2 seconds") -> StreamingQuery:
    """Keep recent-history state and write the new history of every touched
    user, per micro-batch, under ``out_dir/recent``."""
    accepted, _ = events.parse_rating_events(lines)
    return (_writer(recent_history(accepted), checkpoint, available_now, interval)
            .outputMode("update")
            .foreachBatch(lambda df, bid: _write_history(df, bid, out_dir)).start())


def latest_per_key(versions: DataFrame, key: str) -> DataFrame:
    """The row of each key from the latest batch that wrote it."""
    newest = versions.groupBy(key).agg(F.max(BATCH_COL).alias(BATCH_COL))
    return versions.join(newest, [key, BATCH_COL]).drop(BATCH_COL)


RECENT_SCHEMA = T.StructType([T.StructField("uid", T.LongType()),
                              T.StructField("recent", schemas.RECENT)])


# ---- real-time recommendation lists ------------------------------------------------

NESTED_RECS_SCHEMA = T.StructType([T.StructField("uid", T.LongType()),
                                   T.StructField("recs", schemas.RECS)])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


EDGE_SCHEMA = T.StructType([T.StructField("mid", T.LongType()), T.StructField("nth", T.IntegerType()),
                            T.StructField("rid", T.LongType()), T.StructField("r", T.DoubleType())])

#: What the state gives for each user of a micro-batch: the newest ratings in
#: order, the batch's own events, and every movie the user has ever rated.
ACTIVITY = ("uid long, mids array<long>, scores array<double>, rated array<long>, "
            "new_mids array<long>, new_scores array<double>, new_times array<long>, "
            "new_seqs array<long>")


class UserActivity(StatefulProcessor):
    """Keeps each user's newest ``limit`` events and the set of rated movies.

    The set starts from the stored ratings, which are read once, when the
    stream first starts; from then on a micro-batch costs only its own users.
    It can hold no more than the catalogue does."""

    def __init__(self, limit: int):
        self.limit = limit

    def init(self, handle: StatefulProcessorHandle) -> None:
        # One value for everything: each access is a round trip between Python and Spark.
        self.known = handle.getValueState("known", T.StructType(
            HISTORY_STATE.fields + [T.StructField("rated", T.ArrayType(T.LongType()))]))

    def handleInitialState(self, key, initialState: Row, timerValues) -> None:
        self.known.update(([], [], [], [], list(initialState["mids"])))

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        events = [(row["mid"], row["score"], row["timestamp"], row["seq"]) for row in rows]
        *old, rated = self.known.get() or ([], [], [], [], [])
        kept = sorted([*zip(*old), *events], key=lambda e: (e[2], e[3], e[0], e[1]), reverse=True)
        history = [list(column) for column in zip(*kept[:self.limit])]
        fresh = [list(column) for column in zip(*events)]
        rated = list({*rated, *fresh[0]})
        self.known.update((*history, rated))
        yield Row(uid=key[0], mids=history[0], scores=history[1], rated=rated, new_mids=fresh[0],
                  new_scores=fresh[1], new_times=fresh[2], new_seqs=fresh[3])

    def close(self) -> None:
        pass


def user_activity(accepted: DataFrame, ratings: DataFrame,
                  limit: int = realtime.HISTORY) -> DataFrame:
    """One row per user and micro-batch (see ``ACTIVITY``) from the accepted
    events, with the rated sets of ``ratings`` as initial state."""
    use_rocksdb(accepted.sparkSession)
    rated = ratings.groupBy("uid").agg(F.collect_set("mid").alias("mids"))
    return accepted.groupBy("uid").transformWithState(
        UserActivity(limit), ACTIVITY, "Update", "None", initialState=rated.groupBy("uid"))


def stored_edges(sims: DataFrame, out_dir: str) -> DataFrame:
    """The similarity edges, each numbered by its place among those of its
    movie, written once under ``out_dir``.  A restarted job reads that copy."""
    path = f"{out_dir}/edges"
    if not path_exists(sims.sparkSession, f"{path}/_SUCCESS"):
        (realtime.ranked_edges(sims).select(EDGE_SCHEMA.names).repartitionByRange("mid", "nth")
         .sortWithinPartitions("mid", "nth").write.mode("overwrite").parquet(path))
    return sims.sparkSession.read.schema(EDGE_SCHEMA).parquet(path)


def _write_lists(batch: DataFrame, batch_id: int, out_dir: str, edges: DataFrame) -> None:
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fresh = batch.select("uid", F.inline(F.arrays_zip("new_mids", "new_scores", "new_times",
                                                          "new_seqs")).alias(
            "mid", "score", "timestamp", "seq"))
        time_ordered_deltas(fresh).write.mode("overwrite").parquet(
            _batch_path(f"{out_dir}/rating_deltas", batch_id))
        history = batch.select("uid", F.inline(F.arrays_zip("mids", "scores")).alias("mid", "score"))
        triggers = batch.select("uid", F.col("mids")[0].alias("mid"))
        rated = batch.select("uid", F.explode("rated").alias("mid"))
        candidates = realtime.unseen_ranked(triggers, edges, rated)
        scored = realtime.realtime_scores(candidates, history, edges)
        ranked = lists.top_n(scored, ["uid"], lists.desc_score("r"), realtime.CANDIDATES)
        nested = lists.nest_recs(ranked, "uid")
        store = (batch.select("uid").join(nested, "uid", "left")
                 .select("uid", F.coalesce("recs", F.array().cast(schemas.RECS)).alias("recs")))
        store.write.mode("overwrite").parquet(_batch_path(f"{out_dir}/recs", batch_id))
    finally:
        batch.unpersist()


def start_stream_recs(lines: DataFrame, ratings: DataFrame, sims: DataFrame, out_dir: str,
                      checkpoint: str, available_now: bool = False,
                      interval: str = "2 seconds") -> list[StreamingQuery]:
    """Real-time recommendation job.

    Keeps each user's recent history and rated movies as state.  Every
    micro-batch rebuilds the list of each of its users from the unseen
    neighbours of the newest rated movie, scored against the history, and stores
    it nested, an empty list included, under ``out_dir/recs``; the changed ratings
    go to ``out_dir/rating_deltas``.  A second query diverts malformed events to
    ``out_dir/quarantine``.

    ``ratings`` is read when the stream first starts and ``sims`` is written once
    in the form that the job needs; later micro-batches and restarts read neither."""
    edges = stored_edges(sims, out_dir)
    accepted, _ = events.parse_rating_events(lines)
    recs = (_writer(user_activity(accepted, ratings), f"{checkpoint}/lists", available_now, interval)
            .outputMode("update")
            .foreachBatch(lambda df, bid: _write_lists(df, bid, out_dir, edges)).start())
    bad = events.split_events(lines).filter(~F.col("ok")).select("seq", "payload")
    quarantine = (_writer(bad, f"{checkpoint}/quarantine", available_now, interval)
                  .format("parquet").outputMode("append").start(f"{out_dir}/quarantine"))
    return [recs, quarantine]


def stored_lists(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current real-time lists in long form ``uid, rank, mid, r``."""
    store = latest_per_key(read_versions(spark, f"{out_dir}/recs", NESTED_RECS_SCHEMA), "uid")
    return lists.explode_recs(store, "uid")


TIMED_DELTA_SCHEMA = T.StructType([
    T.StructField("uid", T.LongType()), T.StructField("mid", T.LongType()),
    T.StructField("last_ts", T.LongType()), T.StructField("last_seq", T.LongType()),
    T.StructField("last_score", T.DoubleType()), T.StructField("first_ts", T.LongType()),
    T.StructField("first_seq", T.LongType()), T.StructField("first_score", T.DoubleType())])


def time_ordered_deltas(evs: DataFrame) -> DataFrame:
    """Per rated pair of a micro-batch: its last and first event in
    ``(timestamp, seq, score)`` order."""
    key = F.struct("timestamp", "seq", "score")
    return (evs.groupBy("uid", "mid").agg(F.max(key).alias("l"), F.min(key).alias("f"))
            .select("uid", "mid", F.col("l.timestamp").alias("last_ts"),
                    F.col("l.seq").alias("last_seq"), F.col("l.score").alias("last_score"),
                    F.col("f.timestamp").alias("first_ts"), F.col("f.seq").alias("first_seq"),
                    F.col("f.score").alias("first_score")))


def stream_ratings(spark: SparkSession, ratings: DataFrame, out_dir: str) -> DataFrame:
    """The ratings table with the recommendation job's accepted events merged
    in, as ``upsert_ratings`` does: the latest event by time wins, the first
    stored timestamp stays.  Per-batch deltas are merged on read."""
    deltas = read_versions(spark, f"{out_dir}/rating_deltas", TIMED_DELTA_SCHEMA)
    as_events = (deltas.select("uid", "mid", F.col("last_score").alias("score"),
                               F.col("last_ts").alias("timestamp"), F.col("last_seq").alias("seq"))
                 .unionByName(deltas.select("uid", "mid", F.col("first_score").alias("score"),
                                            F.col("first_ts").alias("timestamp"),
                                            F.col("first_seq").alias("seq"))))
    return upsert_ratings(ratings, as_events)


# ---- compaction of per-batch folders ------------------------------------------------

COMPACTED = "_compacted"


def _list_ids(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Numbers ``N`` of the finished sub-folders ``<prefix>N`` directly under
    ``root``.  A folder is finished once Spark has put ``_SUCCESS`` there, so a
    batch or snapshot still being written is left for the next time."""
    if not path_exists(spark, root):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if (status.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit()
                and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))):
            ids.append(int(name[len(prefix):]))
    return sorted(ids)


def read_versions(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Rows written per micro-batch under ``root``, starting from the newest
    compacted snapshot: the snapshot plus only the batches after it.  Folder
    names starting with '_' are not read as batches."""
    snapshots = _list_ids(spark, f"{root}/{COMPACTED}", "upto=")
    if not snapshots:
        return read_batches(spark, root, schema)
    upto = snapshots[-1]
    full = T.StructType(schema.fields + [T.StructField(BATCH_COL, T.LongType())])
    snapshot = spark.read.schema(full).parquet(f"{root}/{COMPACTED}/upto={upto}")
    return snapshot.unionByName(read_batches(spark, root, schema, after=upto))


def compact_versions(spark: SparkSession, root: str, schema: T.StructType, reduce) -> int:
    """Fold every batch written so far under ``root`` into a new snapshot.

    ``reduce`` turns all versions (with ``batch_id``) into the rows to keep,
    for example the latest version per key.  The snapshot is written under
    ``root/_compacted/upto=N`` for the newest batch ``N``; later readers start
    from it, so reads stay proportional to the live rows plus the batches
    since the last compaction.  Nothing is deleted.  Returns ``N`` (-1 when
    there is nothing to compact)."""
    ids = _list_ids(spark, root, f"{BATCH_COL}=")
    if not ids:
        return -1
    upto = ids[-1]
    snapshots = _list_ids(spark, f"{root}/{COMPACTED}", "upto=")
    if snapshots and snapshots[-1] >= upto:  # nothing new to fold in
        return snapshots[-1]
    rows = reduce(read_versions(spark, root, schema).filter(F.col(BATCH_COL) <= upto))
    rows.write.mode("overwrite").parquet(f"{root}/{COMPACTED}/upto={upto}")
    return upto


def latest_rows(key: str):
    """Reducer keeping each key's newest version."""
    def reduce(versions: DataFrame) -> DataFrame:
        newest = versions.groupBy(key).agg(F.max(BATCH_COL).alias(BATCH_COL))
        return versions.join(newest, [key, BATCH_COL])
    return reduce


def merged_deltas(versions: DataFrame) -> DataFrame:
    """Reducer folding time-ordered rating deltas to one row per pair."""
    last = F.max(F.struct("last_ts", "last_seq", "last_score"))
    first = F.min(F.struct("first_ts", "first_seq", "first_score"))
    return (versions.groupBy("uid", "mid").agg(last.alias("l"), first.alias("f"),
                                               F.max(BATCH_COL).alias(BATCH_COL))
            .select("uid", "mid", "l.last_ts", "l.last_seq", "l.last_score",
                    "f.first_ts", "f.first_seq", "f.first_score", BATCH_COL))


def compact_stream_recs(spark: SparkSession, out_dir: str) -> dict:
    """Compact the stores of the real-time recommendation job: the list store
    (newest list per user) and the rating deltas (one row per pair)."""
    return {
        "recs": compact_versions(spark, f"{out_dir}/recs", NESTED_RECS_SCHEMA, latest_rows("uid")),
        "rating_deltas": compact_versions(spark, f"{out_dir}/rating_deltas", TIMED_DELTA_SCHEMA,
                                          merged_deltas),
    }
