"""Exact duplicates by naming blocks.

The normalised text is cut into blocks of fixed size.  Equal blocks are brought
together by sorting and get one integer name, the number of one of their rows.
Names of adjacent blocks are then named as pairs, again and again, until each
document has a single name.  Two documents of the same block count have the
same name exactly when their texts are equal: blocks are compared as text, never
by a hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.texts import id_and_text
from cinerank.session import materialise

BLOCK = 8192
SALTS = 64
#: A block is hot from this share of all blocks on, so there are at most as many.
HOT_SHARE = 1000


def normalised(text: Column) -> Column:
    """Null as empty, each run of ASCII white space as one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def name_equal(rows: DataFrame, content: list[str]) -> DataFrame:
    """Replace the columns ``content`` by ``name``, the least ``_id`` among the
    rows that agree in them.

    Contents that make up a large share of the rows would crowd one task.  They
    are found by counting hashes and named within salted groups first; the few
    names of each (at most ``HOT_SHARE * SALTS`` in all) are then reconciled.
    Hashes only decide how work is spread, never what is equal.
    """
    digest = F.xxhash64(*content)
    counts = rows.groupBy(digest.alias("hash")).count()
    limit = max(1000, rows.count() // HOT_SHARE)
    hot = [row.hash for row in counts.filter(F.col("count") > limit).collect()]
    is_hot = digest.isin(hot) if hot else F.lit(False)
    group = Window.partitionBy(*content, "_salt")
    first = F.when(F.col("_hot") & (F.col("_id") == F.col("name")), F.struct(*content))
    named = materialise(
        rows.withColumn("_hot", is_hot)
        .withColumn("_salt", F.when(F.col("_hot"), F.pmod("_id", F.lit(SALTS))).otherwise(0))
        .withColumn("name", F.min("_id").over(group)).withColumn("_content", first)
        .drop("_hot", "_salt", *content), "block_names")
    final = named.filter("_content is not null").select(
        "name", F.min("name").over(Window.partitionBy("_content")).alias("_final"))
    return (named.drop("_content").join(F.broadcast(final), "name", "left")
            .withColumn("name", F.coalesce("_final", "name")).drop("_final"))


def identities(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(documents, names)``: ``_doc, doc_id, text_sha256, blocks`` for every
    row, and its single ``name`` by ``_doc``."""
    texts = id_and_text(docs).select(
        F.monotonically_increasing_id().alias("_doc"), "doc_id",
        normalised(F.col("text")).cast("binary").alias("_text"))
    last = F.expr(f"cast(greatest(length(_text) - 1, 0) div {BLOCK} as int)")
    blocks = (texts.withColumn("text_sha256", F.sha2("_text", 256)).withColumn("blocks", last + 1)
              .withColumn("_at", F.explode(F.sequence(F.lit(0), last)))
              .withColumn("content", F.col("_text").substr(F.col("_at") * BLOCK + 1, F.lit(BLOCK)))
              .select("_doc", "_at", "blocks", "content",
                      *[F.when(F.col("_at") == 0, F.col(c)).alias(c)
                        for c in ("doc_id", "text_sha256")],
                      F.monotonically_increasing_id().alias("_id")))
    level = name_equal(blocks, ["content"])
    documents = level.filter("_at = 0").select("_doc", "doc_id", "text_sha256", "blocks")
    done = level.filter("blocks = 1").select("_doc", "name")
    level = level.filter("blocks > 1").select("_doc", "_at", "name", "_id")
    length = documents.agg(F.max("blocks")).first()[0] or 1
    while length > 1:
        length = (length + 1) // 2
        odd = F.col("_at") % 2
        pairs = (level.groupBy("_doc", F.expr("_at div 2").cast("int").alias("_at"))
                 .agg(F.max(F.when(odd == 0, F.col("_id"))).alias("_id"),
                      F.max(F.when(odd == 0, F.col("name"))).alias("left"),
                      F.max(F.when(odd == 1, F.col("name"))).alias("right")))
        # A pair goes by the number of its left block, which no repeated task can change.
        level = name_equal(pairs, ["left", "right"]).select("_doc", "_at", "name", "_id")
    return documents, done.union(level.select("_doc", "name"))


def exact_copies(docs: DataFrame) -> DataFrame:
    """Groups of equal texts, one row per row of ``docs``.

    ``keep_id`` is the smallest ``doc_id`` of the group, ``group_size`` its
    rows, ``kept`` true for the one row that stays, and ``text_sha256`` the
    digest of the normalised text.  Null texts equal empty ones.  Null ids come
    last; of rows that repeat an id, one stays.
    """
    documents, names = identities(docs)
    named = documents.join(names, "_doc")
    order = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "_doc")
    groups = named.groupBy("blocks", "name").agg(F.min(order).alias("_first"),
                                                 F.count("*").alias("group_size"))
    return named.join(groups, ["blocks", "name"]).select(
        "doc_id", F.col("_first.doc_id").alias("keep_id"), "group_size",
        (F.col("_doc") == F.col("_first._doc")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one that
    :func:`exact_copies` keeps, with all its columns."""
    kept = exact_copies(docs).filter("kept").select("doc_id", "text_sha256").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.sha2(
        normalised(F.col("text")).cast("binary"), 256).alias("digest"))
    same = rows["id"].eqNullSafe(kept["doc_id"]) & (rows["digest"] == kept["text_sha256"])
    again = Window.partitionBy("id", "digest").orderBy("id")  # rows that repeat id and text
    return (rows.join(kept, same, "left_semi").withColumn("again", F.row_number().over(again))
            .filter("again = 1").select("row.*"))
