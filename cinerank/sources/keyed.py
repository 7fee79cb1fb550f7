"""Stored tables split by a hash of their key, so that a small batch of changes
rewrites only the parts that hold its keys.

A table is a partitioned external table of the session's catalogue. A change
writes new files for the parts it touches and then points the catalogue at them.
Files are never replaced or removed: the earlier version of a part stays where it
was, for readers that still use it and for a way back. Parts change over one by
one, so a reader in between can see some new and some old parts. One writer at a
time may change a table. With a metastore behind the catalogue the table outlives
the session.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PART = "key_part"
KEY_PROPERTY = "cinerank.key"
PARTS_PROPERTY = "cinerank.parts"


def create_keyed_table(df: DataFrame, name: str, key: Sequence[str], path: str,
                       parts: int = 64) -> None:
    """Store ``df`` as the new table ``name`` with its files under ``path``, split
    into ``parts`` by a hash of the ``key`` columns.

    Choose ``parts`` so that one part is a few files; it stays fixed."""
    spark = df.sparkSession
    (_with_part(df, key, parts).hint("rebalance", PART)
     .write.partitionBy(PART).option("path", path).saveAsTable(name))
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES "
              f"('{KEY_PROPERTY}' = '{','.join(key)}', '{PARTS_PROPERTY}' = '{parts}')")


def read_keyed_table(spark: SparkSession, name: str) -> DataFrame:
    """The rows of a keyed table, without the column that tells their part."""
    return spark.table(name).drop(PART)


def change_keyed_table(spark: SparkSession, name: str, keys: DataFrame,
                       change: Callable[[DataFrame], DataFrame], path: str) -> list[int]:
    """Replace the parts of table ``name`` that can hold ``keys`` and return their
    numbers.

    ``keys`` has the table's key columns. ``change`` gets all rows of these parts and
    returns their new rows, those of other keys included; a row that belongs to
    another part is an error. ``path`` is a new folder for the files."""
    properties = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    key, parts = properties[KEY_PROPERTY].split(","), int(properties[PARTS_PROPERTY])
    touched = _part_numbers(_with_part(keys.select(*key), key, parts))
    if not touched:
        return []
    current = spark.table(name).filter(F.col(PART).isin(touched)).drop(PART)
    (_with_part(change(current), key, parts).hint("rebalance", PART)
     .write.partitionBy(PART).parquet(path))
    written = _part_numbers(spark.read.schema(f"{PART} INT").parquet(path))
    if not set(written) <= set(touched):
        raise ValueError(f"the change of {name} returned rows whose keys are not in its batch")
    for number in touched:
        part = f"PARTITION ({PART} = {number})"
        if number in written:
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {part}")
            spark.sql(f"ALTER TABLE {name} {part} SET LOCATION '{path}/{PART}={number}'")
        else:  # an external table keeps the files of a dropped partition
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {part}")
    spark.catalog.refreshTable(name)
    return touched


def _with_part(df: DataFrame, key: Sequence[str], parts: int) -> DataFrame:
    return df.withColumn(PART, F.pmod(F.xxhash64(*key), F.lit(parts)).cast("int"))


def _part_numbers(df: DataFrame) -> list[int]:
    """The parts that occur in ``df``: never more than the table has."""
    return sorted(r[0] for r in df.select(PART).distinct().collect())
