"""The declared schemas of the stored tables.  Tables are never inferred."""

from pyspark.sql import types as T

MOVIE_TEXT_FIELDS = ["name", "descri", "timelong", "issue", "shoot", "language",
                     "genres", "actors", "directors"]

MOVIES = T.StructType(
    [T.StructField("mid", T.LongType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in MOVIE_TEXT_FIELDS])

USERS = T.StructType([
    T.StructField("uid", T.LongType(), False),
    T.StructField("username", T.StringType(), False),
    T.StructField("first", T.BooleanType(), False),
    T.StructField("timestamp", T.LongType(), False),
    T.StructField("pref_genres", T.ArrayType(T.StringType()), True),
])

RATINGS = T.StructType([
    T.StructField("uid", T.LongType(), False),
    T.StructField("mid", T.LongType(), False),
    T.StructField("score", T.DoubleType(), False),
    T.StructField("timestamp", T.LongType(), False),
])

TAGS = T.StructType([
    T.StructField("uid", T.LongType(), False),
    T.StructField("mid", T.LongType(), False),
    T.StructField("tag", T.StringType(), False),
    T.StructField("timestamp", T.LongType(), False),
])

RATING_LOG = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("arrived", T.TimestampType(), False),
    T.StructField("value", T.StringType(), False),
])

API_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("route", T.StringType(), False),
    T.StructField("username", T.StringType(), True),
    T.StructField("mid", T.LongType(), True),
    T.StructField("score", T.DoubleType(), True),
    T.StructField("tag", T.StringType(), True),
    T.StructField("query", T.StringType(), True),
    T.StructField("genres", T.StringType(), True),
    T.StructField("num", T.IntegerType(), True),
])

RECENT_DUMP = T.StructType([
    T.StructField("uid", T.LongType(), False),
    T.StructField("entries", T.ArrayType(T.StringType()), False),
])

RECS = T.ArrayType(T.StructType([
    T.StructField("rid", T.LongType(), True),
    T.StructField("r", T.DoubleType(), True),
]))

RATINGS_CHANGE = T.StructType([
    T.StructField("mid", T.LongType(), True),
    T.StructField("score", T.DoubleType(), True),
    T.StructField("timestamp", T.LongType(), True),
])

RECENT = T.ArrayType(T.StructType([
    T.StructField("mid", T.LongType(), True),
    T.StructField("score", T.DoubleType(), True),
]))

STORE_BATCHES = T.StructType([
    T.StructField("batch", T.LongType(), False),
    T.StructField("committed", T.TimestampType(), True),
])

STORE_WRITES = T.StructType([
    T.StructField("write_id", T.LongType(), False),
    T.StructField("batch", T.LongType(), False),
    T.StructField("uid", T.LongType(), False),
    T.StructField("recs", RECS, False),
    T.StructField("rated", T.ArrayType(RATINGS_CHANGE), False),
])

TABLES = {
    "movies": MOVIES,
    "users": USERS,
    "ratings": RATINGS,
    "tags": TAGS,
    "rating_log": RATING_LOG,
    "api_requests": API_REQUESTS,
    "recent_dump": RECENT_DUMP,
    "store_batches": STORE_BATCHES,
    "store_writes": STORE_WRITES,
}
