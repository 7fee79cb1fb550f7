import glob
import os

import pytest
from pyspark.sql import functions as F

from cinerank.operators import maintenance, search
from cinerank.plans import in_place
from cinerank.plans.catalogue import search_documents
from cinerank.sources import change_keyed_table, create_keyed_table, read_keyed_table
from tests.oracle import assert_matches_sql


def _files(spark, table):
    """Path, size and time of change of every file that the table reads, by part."""
    found = {}
    for url in spark.table(table).inputFiles():
        path = url.removeprefix("file://")
        part = int(os.path.dirname(path).rsplit("=", 1)[1])
        found.setdefault(part, set()).add((path, os.path.getsize(path), os.path.getmtime(path)))
    return found


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_whole_log_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(in_place.keyed_upsert_job(spark, data_dir), in_place.KEYED_UPSERT_SQL, data_dir)


def test_small_batch_leaves_other_parts_untouched(spark, tiny, scratch):
    ratings = spark.read.parquet(tiny + "/ratings.parquet").groupBy("uid", "mid").agg(
        F.max("score").alias("score"), F.min("timestamp").alias("timestamp"))
    create_keyed_table(ratings, "few_ratings", ["uid", "mid"], scratch + "/ratings", parts=16)
    known = ratings.orderBy("uid", "mid").first()
    new = spark.createDataFrame([(known.uid, known.mid, 0.5, 1, 1), (-5, 7, 4.0, 2, 2)],
                                "uid long, mid long, score double, timestamp long, seq long")
    before = _files(spark, "few_ratings")
    on_disk = set(glob.glob(scratch + "/ratings/**/*.parquet", recursive=True))
    parts = in_place.upsert_keyed_ratings(spark, "few_ratings", new, scratch + "/change")
    after = _files(spark, "few_ratings")
    assert 1 <= len(parts) <= 2 and len(before) == 16
    assert {p for p in after if after[p] != before[p]} == set(parts)
    assert on_disk == set(glob.glob(scratch + "/ratings/**/*.parquet", recursive=True))
    assert _same(read_keyed_table(spark, "few_ratings"), maintenance.upsert_ratings(ratings, new))


def test_parts_can_start_and_end_empty(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (None, "n")], "id long, v string")
    create_keyed_table(rows.limit(0), "at_first_empty", ["id"], scratch + "/t", parts=4)
    changed = change_keyed_table(spark, "at_first_empty", rows, lambda held: held.unionByName(rows),
                                 scratch + "/one")
    assert _same(read_keyed_table(spark, "at_first_empty"), rows)
    assert change_keyed_table(spark, "at_first_empty", rows, lambda held: held.limit(0),
                              scratch + "/two") == changed
    assert read_keyed_table(spark, "at_first_empty").count() == 0
    assert change_keyed_table(spark, "at_first_empty", rows.limit(0), lambda held: held,
                              scratch + "/three") == []


def test_rows_of_other_keys_are_refused(spark, scratch):
    rows = spark.range(100)
    create_keyed_table(rows, "hundred", ["id"], scratch + "/t", parts=8)
    with pytest.raises(ValueError):
        change_keyed_table(spark, "hundred", rows.filter("id = 1"), lambda held: rows, scratch + "/one")
    assert _same(read_keyed_table(spark, "hundred"), rows)


def test_tags_refresh_only_their_documents(spark, tiny, scratch):
    docs = search_documents(spark.read.parquet(tiny + "/movies.parquet"),
                            spark.read.parquet(tiny + "/tags.parquet"))
    create_keyed_table(docs, "tagged_docs", ["mid"], scratch + "/docs", parts=16)
    create_keyed_table(search.build_postings(docs), "tagged_postings", ["mid"], scratch + "/postings", parts=16)
    mid = docs.agg(F.min("mid")).first()[0]
    new = spark.createDataFrame([(3, mid, "quite new", 5, 1, 1), (3, -9, "no such movie", 5, 1, 2)],
                                "uid long, mid long, tag string, timestamp long, ts long, request_id long")
    before = _files(spark, "tagged_docs"), _files(spark, "tagged_postings")
    parts = in_place.tag_keyed_documents(spark, "tagged_docs", "tagged_postings", new, scratch + "/change")
    for table, old in zip(("tagged_docs", "tagged_postings"), before):
        now = _files(spark, table)
        assert {p for p in now if now[p] != old.get(p)} <= set(parts)
    stored = read_keyed_table(spark, "tagged_docs")
    assert stored.filter(F.col("mid") == mid).first().tags.endswith("quite new")
    assert stored.count() == docs.count()
    assert _same(read_keyed_table(spark, "tagged_postings"), search.build_postings(stored))
