"""Reading and writing the stored tables.

Every table is read with its declared schema (no inference), so a scan only
decodes the columns a plan uses and filters reach the Parquet reader.  Writes
replace a table in one step and cluster its files by a key so that later
lookups skip row groups by min/max statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank import schemas
from cinerank.functions.columns import trim_ascii


def table_path(location: str, name: str, fmt: str = "parquet") -> str:
    """Path of table ``name`` inside a folder of ``<name>.<fmt>`` tables."""
    return f"{location.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet",
               options: dict | None = None) -> DataFrame:
    """Full typed scan of the stored table ``name`` found in folder ``location``."""
    schema = schemas.TABLES[name]
    reader = spark.read.format(fmt).schema(schema).options(**(options or {}))
    return reader.load(table_path(location, name, fmt))


def write_table(df: DataFrame, path: str, cluster_by: list[str] | None = None,
                fmt: str = "parquet", mode: str = "errorifexists",
                partitions: int | None = None) -> None:
    """Write ``df`` as a new table at ``path``.

    By default the path must not exist yet: jobs write every run to a fresh
    folder and never replace data they did not create.  Pass ``mode`` to
    choose otherwise.

    ``cluster_by`` range-partitions and sorts the rows so that each file holds
    a narrow key range.  Give a compound key (for example ``mid, uid``) where
    one value of the first column can hold a large share of the rows: range
    boundaries then fall inside the hot value and no single task writes it all.
    """
    if cluster_by:
        df = (df.repartitionByRange(partitions, *cluster_by) if partitions
              else df.repartitionByRange(*cluster_by))
        df = df.sortWithinPartitions(*cluster_by)
    df.write.mode(mode).format(fmt).save(path)


def load_movies_text(spark: SparkSession, path: str, mode: str = "FAILFAST") -> DataFrame:
    """Read the ``^``-delimited catalogue file (ten fields, no header, no
    quoting) and trim its nine text fields; an empty field is an empty text.

    A malformed line fails the load by default, as for the other files."""
    raw = (spark.read.schema(schemas.MOVIES).option("mode", mode).option("sep", "^").option("quote", "")
           .option("header", "false").csv(path))
    return raw.select("mid", *[F.coalesce(trim_ascii(F.col(c)), F.lit("")).alias(c)
                               for c in schemas.MOVIE_TEXT_FIELDS])


def load_ratings_text(spark: SparkSession, path: str, mode: str = "FAILFAST") -> DataFrame:
    """Read the comma-delimited ratings file ``uid,mid,score,timestamp``.

    A malformed line fails the load by default; pass ``mode='DROPMALFORMED'``
    or ``'PERMISSIVE'`` to keep going."""
    return (spark.read.schema(schemas.RATINGS).option("mode", mode)
            .option("header", "false").csv(path))


def load_tags_text(spark: SparkSession, path: str, mode: str = "FAILFAST") -> DataFrame:
    """Read the comma-delimited tags file ``uid,mid,tag,timestamp`` and trim
    the tag text; an empty tag is an empty text."""
    raw = (spark.read.schema(schemas.TAGS).option("mode", mode).option("quote", "")
           .option("header", "false").csv(path))
    return raw.select("uid", "mid", F.coalesce(trim_ascii(F.col("tag")), F.lit("")).alias("tag"), "timestamp")
