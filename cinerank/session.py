"""Session helpers: building a session and locating shared storage.

Jobs that write tables or keep streaming state need a shared folder that every
executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; it is always read from the session.  Only when it is
unset on a ``local`` master is a folder under the SQL warehouse used instead.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.cinerank.output.dir"


def build_session(master: str | None = None, app_name: str = "cinerank",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins at run time (broadcast when the built
    side turns out small, skew splitting when one key is hot), coalesces small
    shuffle partitions and keeps the per-group top-n limits map-side.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Per-user streaming state lives in RocksDB; changelog checkpoints
        # upload only the changes of each micro-batch.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    ``spark.checkpoint.dir`` wins; then a directory already set on the context;
    then, only for a ``local`` master, a folder under the SQL warehouse, which is
    also registered so that ``DataFrame.checkpoint()`` works.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    fallback = _join(spark.conf.get("spark.sql.warehouse.dir"), "_cinerank_checkpoints")
    sc.setCheckpointDir(fallback)
    return fallback


def output_root(spark: SparkSession) -> str:
    """Where jobs run without an explicit target write their tables."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    return _join(checkpoint_root(spark), "cinerank_tables")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return _join(output_root(spark), f"{job}-{stamp}-{uuid.uuid4().hex[:12]}")


def new_checkpoint_dir(spark: SparkSession, job: str) -> str:
    """A fresh streaming checkpoint location for one run of ``job``."""
    return _join(checkpoint_root(spark), "streams", f"{job}-{uuid.uuid4().hex[:12]}")


def materialise(df, name: str = "table", **options: str):
    """Write ``df`` once as Parquet under the shared checkpoint folder and
    read it back.

    Used for intermediates that a plan reads several times (postings, parsed
    log events, similarity edges): they are computed once, and the written
    copy cuts the lineage, so a lost executor re-reads files instead of
    recomputing the whole chain.  (``DataFrame.checkpoint`` would compute an
    unpersisted plan twice.)  ``options`` go to the Parquet writer."""
    spark = df.sparkSession
    path = _join(checkpoint_root(spark), "tables", f"{name}-{uuid.uuid4().hex}")
    df.write.options(**options).parquet(path)
    return spark.read.parquet(path)
