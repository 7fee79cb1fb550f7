"""Rating events carried in the raw application log.

A rating event is a log line holding the marker ``abc:`` followed by
``uid|mid|score|timestamp``.  The same functions serve batch tables and
streaming DataFrames: they are row-wise and need no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.columns import RATING_MARKER, payload_after_marker, shortest_double_text

INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def filter_rating_log(lines: DataFrame, marker: str = RATING_MARKER) -> DataFrame:
    """Keep lines that carry the marker and forward the text after it (up to a
    second marker or the line end) under key ``log``."""
    return (lines.filter(F.col("value").contains(marker))
            .select("seq", F.lit("log").alias("key"),
                    payload_after_marker(F.col("value"), marker).alias("value")))


def split_events(lines: DataFrame, marker: str = RATING_MARKER) -> DataFrame:
    """Parse marked lines into ``seq, payload, uid, mid, score, timestamp, ok``.

    An event is accepted when its payload has exactly four '|'-separated
    fields, untrimmed: uid, mid and timestamp decimal integers that fit in 64
    bits and score a finite decimal number."""
    fields = F.split(F.col("payload"), r"\|", -1)
    parsed = (filter_rating_log(lines, marker).select("seq", F.col("value").alias("payload"))
              .withColumn("_f", fields))
    f = [F.get(F.col("_f"), i) for i in range(4)]
    uid = F.when(f[0].rlike(INTEGER_TEXT), f[0].try_cast("bigint"))
    mid = F.when(f[1].rlike(INTEGER_TEXT), f[1].try_cast("bigint"))
    score = F.when(f[2].rlike(DECIMAL_TEXT), f[2].try_cast("double"))
    ts = F.when(f[3].rlike(INTEGER_TEXT), f[3].try_cast("bigint"))
    typed = parsed.select("seq", "payload", F.size("_f").alias("_n"), uid.alias("uid"),
                          mid.alias("mid"), score.alias("score"), ts.alias("timestamp"))
    ok = ((F.col("_n") == 4) & F.col("uid").isNotNull() & F.col("mid").isNotNull()
          & (F.abs("score") < float("inf")) & F.col("timestamp").isNotNull())
    return typed.withColumn("ok", F.coalesce(ok, F.lit(False))).drop("_n")


def parse_rating_events(lines: DataFrame, marker: str = RATING_MARKER
                        ) -> tuple[DataFrame, DataFrame]:
    """Accepted events ``seq, uid, mid, score, timestamp`` and the quarantine
    of malformed ones ``seq, payload``."""
    split = split_events(lines, marker)
    accepted = split.filter("ok").select("seq", "uid", "mid", "score", "timestamp")
    quarantine = split.filter(~F.col("ok")).select("seq", "payload")
    return accepted, quarantine


def rating_log_lines(ratings: DataFrame, marker: str = RATING_MARKER,
                     seconds_col: str = "timestamp") -> DataFrame:
    """Publish ratings as log lines ``<marker>uid|mid|score|timestamp``; the
    score is written as the shortest decimal that reads back the same."""
    return ratings.select(F.concat(
        F.lit(marker), F.col("uid").cast("string"), F.lit("|"), F.col("mid").cast("string"),
        F.lit("|"), shortest_double_text(F.col("score")), F.lit("|"),
        F.col(seconds_col).cast("string")).alias("value"))
