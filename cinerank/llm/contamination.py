"""Finding benchmark passages in a corpus.

Every item is cut into windows of ten consecutive words (a shorter item is one
window).  A text can only hold a window if it holds all its shingles, so it is
enough to look for the rarest one: shingles of all windows are counted in the
corpus, windows with a shingle that never occurs are out, and the others join
on their rarest shingle alone.  Where it occurs, the window must fit into the
text around it, and then all its words are compared.

Texts are cut into words once and never shuffled.  The windows go out to them, in
blocks of a fixed number of rows, and only places where a window occurs come back.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.session import materialise

ASCII = "".join(map(chr, range(128)))
#: What each ASCII character counts as: letters in lower case, digits, or a space between words.
COUNTS_AS = "".join(c.lower() if c.isalnum() else " " for c in ASCII)
WINDOW, SHINGLE = 10, 3
#: Rows of windows or shingles that are broadcast at once: 30 MB or so.
BLOCK = 100_000


def words_of(text: Column) -> Column:
    """The words of a text in order, A to Z lower-cased; none for null."""
    plain = F.coalesce(F.translate(text.cast("string"), ASCII, COUNTS_AS), F.lit(""))
    return F.array_remove(F.split(plain, " "), "")


def item_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """``item_id`` and ``window`` (an array of words) of every window."""
    count = F.size("words")
    starts = F.sequence(F.lit(1), F.greatest(count - size + 1, F.lit(1)))
    return (items.select("item_id", words_of(F.col("text")).alias("words"))
            .filter(count > 0).select("item_id", "words", F.explode(starts).alias("start"))
            .select("item_id", F.slice("words", F.col("start"), F.lit(size)).alias("window")).distinct())


def in_blocks(rows: DataFrame, key: str, join: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``join`` of each block of ``rows``, at most about ``BLOCK`` of them at
    once, so that what a join broadcasts is bounded."""
    blocks = 1 + rows.count() // BLOCK
    return reduce(DataFrame.unionAll, (
        join(F.broadcast(rows.filter(F.pmod(F.xxhash64(key), F.lit(blocks)) == block)))
        for block in range(blocks)))


def shingle_places(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """``key`` of the shingle of each length at every place ``at`` of ``words``."""
    places = texts.select("*", F.posexplode("words").alias("at", "_word"))
    keys = [F.xxhash64("_word", *(F.get("words", F.col("at") + i) for i in range(1, length)))
            for length in lengths]
    key = keys[0] if len(keys) == 1 else F.explode(F.array(*keys))
    return places.withColumn("key", key).drop("_word")


def occurrences(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Places of ``windows`` (``id``, ``window``) in ``texts`` (``text_key``,
    ``words``): ``text_key, id, start, length``, once for equal texts."""
    length = F.least(F.lit(SHINGLE), F.size("window"))
    offsets = F.sequence(F.lit(0), F.size("window") - length)
    shingles = windows.select("id", length.alias("length"), F.posexplode(F.transform(
        offsets, lambda i: F.xxhash64(F.slice("window", i + 1, length)))).alias("offset", "key"))
    lengths = sorted(row.length for row in shingles.select("length").distinct().collect())
    if not lengths:
        return windows.limit(0).selectExpr("'' as text_key", "id", "0 as start", "0 as length")
    keys = materialise(shingles.select("key").distinct(), "shingles")
    count = materialise(in_blocks(keys, "key", lambda block: shingle_places(
        texts.select("words"), lengths).join(block, "key").select("key"))
        .groupBy("key").agg(F.count("*").alias("n")), "shingle_counts")
    rarest = (shingles.join(count, "key", "left").groupBy("id")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "key", "offset")).alias("r"))
              .filter("r.n > 0").select("id", "r.key", "r.offset"))
    anchors = materialise(windows.join(rarest, "id"), "rarest_shingles")

    def verified(block: DataFrame) -> DataFrame:
        start, size = F.col("at") - F.col("offset"), F.size("window")
        fits = (start >= 0) & (start + size <= F.size("words"))
        same = F.slice("words", F.greatest(start, F.lit(0)) + 1, size) == F.col("window")
        return (shingle_places(texts, lengths).join(block, "key").filter(fits & same)
                .select("text_key", "id", start.alias("start"), size.alias("length")))

    return in_blocks(anchors, "id", verified).distinct()


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How much of every document stands in the ``items`` (``item_id``, ``text``).

    One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside
    any occurrence of a window) and ``items``, the ids of the items with such
    windows, as sorted strings.  A null or empty text has no words; an item
    without words is never found, and one without an id marks words but is not
    named.  Other columns are ignored.
    """
    texts = materialise(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.unhex(F.sha2(F.col("text").cast("string"), 256)).alias("text_key"),
        words_of(F.col("text")).alias("words")), "words")
    by_item = materialise(item_windows(items), "item_windows")
    windows = materialise(by_item.select("window").distinct()
                          .select(F.monotonically_increasing_id().alias("id"), "window"), "windows")
    found = materialise(occurrences(texts.drop("doc_id"), windows), "occurrences")

    end = F.col("start") + F.col("length")
    before = Window.partitionBy("text_key").orderBy("start", "length").rowsBetween(
        Window.unboundedPreceding, -1)
    new = end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0)))
    hit = (found.select("text_key", "start", "length").distinct().withColumn("new", new)
           .groupBy("text_key").agg(F.sum(F.greatest("new", F.lit(0))).alias("n_hit")))
    named = (found.select("text_key", "id").distinct()
             .join(windows.join(by_item, "window").select("id", "item_id"), "id")
             .groupBy("text_key").agg(F.array_sort(F.collect_set(
                 F.col("item_id").cast("string"))).alias("items")))
    # Written first, so that the join below can split a text that very many documents share.
    marked = materialise(hit.join(named, "text_key", "left"), "marked_texts")
    none = F.array().cast("array<string>")
    return (texts.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"))
            .join(marked, "text_key", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", none).alias("items")))
