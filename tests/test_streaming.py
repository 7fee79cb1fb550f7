"""Streams must give the same tables as the batch queries, however the log is
split into files and micro-batches, and across a stop and restart."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cinerank.operators import events, maintenance
from cinerank.streaming import jobs


def _split_log(src_dir: str, dst: str, parts: int) -> list[str]:
    """Copy the log into ``parts`` files (in shuffled row order) under ``dst``
    and return their paths; they are added to the stream one by one."""
    table = pq.read_table(os.path.join(src_dir, "rating_log.parquet"))
    n = table.num_rows
    order = sorted(range(n), key=lambda i: (i * 7919) % n)
    table = table.take(order)
    os.makedirs(dst, exist_ok=True)
    paths = []
    for k in range(parts):
        chunk = table.slice(k * n // parts, (k + 1) * n // parts - k * n // parts)
        paths.append(os.path.join(dst, f"part-{k:03d}.parquet"))
        pq.write_table(chunk, paths[-1] + ".tmp")
    return paths


def _land(path_tmp: str) -> None:
    os.rename(path_tmp + ".tmp", path_tmp)


def _run(spark, start, src, out, ckpt, **kw):
    q = start(jobs.log_stream(spark, src, file_glob="part-*.parquet",
                              max_files_per_trigger=1), out, ckpt, available_now=True, **kw)
    for each in q if isinstance(q, list) else [q]:
        each.awaitTermination()


def _rounded(df):
    return df.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c)
                       for c, t in df.dtypes])


def _same(a, b):
    a, b = _rounded(a), _rounded(b)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def staged(scratch, tiny):
    paths = _split_log(tiny, os.path.join(scratch, "log"), 4)
    return os.path.join(scratch, "log"), paths


def test_log_filter_and_parser_survive_restart(spark, tiny, scratch, staged):
    src, paths = staged
    for p in paths[:2]:
        _land(p)
    out, ckpt = scratch + "/filter", scratch + "/ckpt-filter"
    pout, pckpt = scratch + "/parse", scratch + "/ckpt-parse"
    _run(spark, jobs.start_log_filter, src, out, ckpt)
    _run(spark, jobs.start_event_parser, src, pout, pckpt)
    for p in paths[2:]:
        _land(p)
    _run(spark, jobs.start_log_filter, src, out, ckpt)
    _run(spark, jobs.start_event_parser, src, pout, pckpt)
    log = spark.read.parquet(tiny + "/rating_log.parquet")
    _same(spark.read.parquet(out), events.filter_rating_log(log))
    accepted, bad = events.parse_rating_events(log)
    _same(jobs.read_batches(spark, pout + "/events", jobs.EVENT_SCHEMA).drop("batch_id"),
          accepted)
    _same(jobs.read_batches(spark, pout + "/quarantine", jobs.QUARANTINE_SCHEMA)
          .drop("batch_id"), bad)


def test_upsert_ratings_worked_example(spark):
    ratings = spark.createDataFrame([(1, 2, 2.0, 100)],
                                    "uid bigint, mid bigint, score double, timestamp bigint")
    evs = spark.createDataFrame([(1, 2, 5.0, 200, 9), (3, 4, 1.0, 50, 1), (3, 4, 2.0, 40, 2)],
                                "uid bigint, mid bigint, score double, timestamp bigint, seq bigint")
    got = {(r.uid, r.mid): (r.score, r.timestamp)
           for r in maintenance.upsert_ratings(ratings, evs).collect()}
    assert got == {(1, 2): (5.0, 100), (3, 4): (1.0, 40)}


def test_streams_read_a_table_in_any_layout(spark, tiny, scratch):
    """A folder of files gives the same events as a single file, and a missing
    table is an error."""
    from cinerank.plans import streams
    log = spark.read.parquet(f"{tiny}/rating_log.parquet")
    log.repartition(4).write.parquet(f"{scratch}/rating_log.parquet")
    for job in (streams.log_filter_job, streams.parse_rating_events):
        one, many = job(spark, tiny), job(spark, scratch)
        assert one.count() > 0
        assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    with pytest.raises(Exception):
        streams.log_filter_job(spark, f"{scratch}/nothing")


def test_events_with_line_breaks_or_infinite_scores_are_malformed(spark):
    from cinerank.operators import events
    rows = [(1, "abc:1|2|3.5|100"), (2, "abc:1|2|3.5|100\n"), (3, "abc:1|2|" + "9" * 400 + "|100")]
    good, bad = events.parse_rating_events(spark.createDataFrame(rows, "seq long, value string"))
    assert [r.seq for r in good.collect()] == [1]
    assert sorted(r.seq for r in bad.collect()) == [2, 3]
