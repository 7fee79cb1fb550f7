import pytest

from cinerank import session
from cinerank.sources import write_table


def test_run_folders_are_fresh_and_shared(spark):
    root = session.checkpoint_root(spark)
    a = session.new_run_dir(spark, "job")
    b = session.new_run_dir(spark, "job")
    assert a != b and a.startswith(session.output_root(spark))
    assert session.new_checkpoint_dir(spark, "s").startswith(root)


def test_materialise_reads_back_the_same_rows(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice")
    back = session.materialise(df, "probe")
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_write_table_never_replaces_existing_data(spark, scratch):
    path = scratch + "/t"
    write_table(spark.range(3), path)
    with pytest.raises(Exception):
        write_table(spark.range(5), path)
    assert spark.read.parquet(path).count() == 3
