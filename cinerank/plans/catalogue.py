"""Catalogue loading, cleaning, search documents and text search."""

from __future__ import annotations

from string import ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import catalog, lookups, search, stats
from cinerank.plans.statistics import TRIM_CHARS
from cinerank.schemas import MOVIE_TEXT_FIELDS
from cinerank.session import materialise, new_run_dir
from cinerank.sources import read_table, write_table


def clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue with every text field trimmed as the loader does."""
    return catalog.clean_movies(read_table(spark, data_dir, "movies"))


def clean_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags with the tag text trimmed; every row kept."""
    return catalog.clean_tags(read_table(spark, data_dir, "tags"))


def run_clean_ratings(ratings: DataFrame, out_dir: str) -> dict:
    """Write valid ratings and the quarantine (with ``reason``) under ``out_dir``."""
    valid, quarantine = catalog.clean_ratings(ratings)
    paths = {"ratings": f"{out_dir}/ratings", "quarantine": f"{out_dir}/ratings_quarantine"}
    write_table(valid, paths["ratings"], cluster_by=["mid", "uid"])
    write_table(quarantine, paths["quarantine"])
    return paths


def clean_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate ratings: write the valid rows and a quarantine; return the valid rows."""
    out_dir = out_dir or new_run_dir(spark, "clean_ratings")
    paths = run_clean_ratings(read_table(spark, data_dir, "ratings"), out_dir)
    return spark.read.parquet(paths["ratings"])


def search_documents(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """One search document per movie: trimmed fields plus its distinct trimmed
    tags joined by '|', null when the movie has no tags."""
    return catalog.clean_movies(movies).join(stats.tags_per_movie(tags), "mid", "left")


def run_load(movies: DataFrame, ratings: DataFrame, tags: DataFrame, out_dir: str) -> dict:
    """Write the base tables, the search documents and the search index.

    Movies and tags are trimmed; ratings are written unchanged.  The index is
    a postings table plus per-field and per-term statistics."""
    paths = {name: f"{out_dir}/{name}" for name in
             ["movies", "ratings", "tags", "documents", "postings", "field_stats", "term_stats"]}
    write_table(catalog.clean_movies(movies), paths["movies"], cluster_by=["mid"])
    write_table(ratings, paths["ratings"], cluster_by=["mid", "uid"])
    write_table(catalog.clean_tags(tags), paths["tags"], cluster_by=["mid", "uid"])
    spark = movies.sparkSession
    clean_m = spark.read.parquet(paths["movies"])
    docs = clean_m.join(stats.tags_per_movie(spark.read.parquet(paths["tags"])), "mid", "left")
    write_table(docs, paths["documents"], cluster_by=["mid"])
    run_index(spark.read.parquet(paths["documents"]), out_dir, paths)
    return paths


def run_index(documents: DataFrame, out_dir: str, paths: dict | None = None) -> dict:
    """Write postings and term statistics of ``documents`` under ``out_dir``."""
    paths = paths if paths is not None else {}
    for name in ["postings", "field_stats", "term_stats"]:
        paths.setdefault(name, f"{out_dir}/{name}")
    write_table(search.build_postings(documents), paths["postings"],
                cluster_by=["field", "term", "mid"])
    postings = documents.sparkSession.read.parquet(paths["postings"])
    write_table(search.field_stats(postings), paths["field_stats"])
    write_table(search.term_stats(postings), paths["term_stats"], cluster_by=["field", "term"])
    return paths


def load_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load job: write trimmed movies, unchanged ratings, trimmed tags, the
    search documents and their index; return the documents."""
    out_dir = out_dir or new_run_dir(spark, "load")
    paths = run_load(*[read_table(spark, data_dir, t) for t in ("movies", "ratings", "tags")],
                     out_dir)
    return spark.read.parquet(paths["documents"])


def movie_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings of the search documents built from the stored tables,
    materialised once: every search reads them several times."""
    docs = search_documents(read_table(spark, data_dir, "movies"),
                            read_table(spark, data_dir, "tags"))
    return materialise(search.build_postings(docs))


def search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term postings ``field, term, mid, tf, dl`` of the movie search documents."""
    docs = search_documents(read_table(spark, data_dir, "movies"),
                            read_table(spark, data_dir, "tags"))
    return search.build_postings(docs)


def search_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 name/description matches for every distinct search text."""
    requests = lookups.route(read_table(spark, data_dir, "api_requests"), "search")
    return search.search_movies(requests.filter(F.col("query").isNotNull()),
                                movie_postings(spark, data_dir), 100)


def fuzzy_genre_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 typo-tolerant genre-term matches for every distinct genre query."""
    requests = lookups.route(read_table(spark, data_dir, "api_requests"), "genres")
    return search.fuzzy_search(requests.filter(F.col("query").isNotNull()),
                                     movie_postings(spark, data_dir), 100)


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three near terms for every word of the search texts that no movie's name or
    description has."""
    requests = lookups.route(read_table(spark, data_dir, "api_requests"), "search")
    return search.spelling_suggestions(requests, movie_postings(spark, data_dir))


def more_like_this(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten movies textually like each movie asked for by a 'same' request."""
    movies = read_table(spark, data_dir, "movies")
    seeds = (lookups.route(read_table(spark, data_dir, "api_requests"), "same")
             .select(F.col("mid").alias("seed")).distinct()
             .join(movies.select(F.col("mid").alias("seed")), "seed", "left_semi"))
    return search.more_like_this(seeds, movie_postings(spark, data_dir), 10)


# Reference SQL (DuckDB).
def _trim(col: str) -> str:
    return f"trim({col}, {TRIM_CHARS})"


CLEAN_MOVIES_SQL = ("SELECT mid, " + ", ".join(f"{_trim(c)} AS {c}" for c in MOVIE_TEXT_FIELDS)
                    + " FROM movies")

CLEAN_TAGS_SQL = f"SELECT uid, mid, {_trim('tag')} AS tag, timestamp FROM tags"

CLEAN_RATINGS_SQL = """
SELECT uid, mid, score, timestamp FROM ratings
WHERE score BETWEEN 0.5 AND 5.0 AND score * 2 = floor(score * 2)
  AND timestamp > 0 AND timestamp < 100000000000"""

SEARCH_DOCUMENTS_SQL = f"""
SELECT m.*, t.tags FROM ({CLEAN_MOVIES_SQL}) m LEFT JOIN (
  SELECT mid, array_to_string(list_sort(list(DISTINCT {_trim('tag')})), '|') AS tags
  FROM tags GROUP BY mid) t USING (mid)"""

LOAD_JOB_SQL = SEARCH_DOCUMENTS_SQL

SEARCH_INDEX_SQL = f"""
WITH docs AS ({SEARCH_DOCUMENTS_SQL}),
fields AS (
  SELECT mid, unnest(['name', 'descri', 'genres', 'actors', 'directors', 'tags']) AS field,
         unnest([name, descri, genres, actors, directors, tags]) AS text FROM docs),
toks AS (
  SELECT mid, field, list_transform(regexp_extract_all(text, '[\\p{{L}}\\p{{N}}]+'),
                                    lambda x: lower(x)) AS t FROM fields WHERE text IS NOT NULL)
SELECT field, term, mid, CAST(count(*) AS INTEGER) AS tf, CAST(max(dl) AS INTEGER) AS dl
FROM (SELECT mid, field, len(t) AS dl, unnest(t) AS term FROM toks WHERE len(t) > 0)
GROUP BY field, term, mid"""

BM25_POSTINGS_SQL = f"""
WITH p AS ({SEARCH_INDEX_SQL}),
fs AS (SELECT field, count(*) AS n_docs, avg(dl) AS avgdl
       FROM (SELECT DISTINCT field, mid, dl FROM p) GROUP BY field),
ts AS (SELECT field, term, count(*) AS df FROM p GROUP BY field, term)
SELECT p.*, df, ln(1 + (n_docs - df + 0.5) / (df + 0.5)) AS idf,
       ln(1 + (n_docs - df + 0.5) / (df + 0.5)) * tf * 2.2
         / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl)) AS bm25
FROM p JOIN ts USING (field, term) JOIN fs USING (field)"""

SEARCH_MOVIES_SQL = f"""
WITH bm AS ({BM25_POSTINGS_SQL}),
q AS (SELECT DISTINCT query FROM api_requests WHERE route = 'search' AND query IS NOT NULL),
qt AS (SELECT query, term, count(*) AS qtf FROM (
         SELECT query, unnest(list_transform(regexp_extract_all(query, '[\\p{{L}}\\p{{N}}]+'),
                                             lambda x: lower(x))) AS term FROM q)
       GROUP BY query, term),
pf AS (SELECT query, field, mid, sum(bm25 * qtf) AS s FROM qt JOIN bm USING (term)
       WHERE field IN ('name', 'descri') GROUP BY query, field, mid),
best AS (SELECT query, mid, max(s) AS r FROM pf GROUP BY query, mid)
SELECT query, CAST(rank AS INTEGER) AS rank, mid, r FROM (
  SELECT *, row_number() OVER (PARTITION BY query ORDER BY round(r, 9) DESC, mid) AS rank
  FROM best) WHERE rank <= 100"""

FUZZY_GENRE_SEARCH_SQL = f"""
WITH p AS (SELECT term, mid FROM ({SEARCH_INDEX_SQL}) WHERE field = 'genres'),
q AS (SELECT DISTINCT query, lower(query) AS q, length(lower(query)) AS qlen
      FROM api_requests WHERE route = 'genres' AND query IS NOT NULL),
v AS (SELECT DISTINCT term FROM p),
m AS (SELECT query, term, 1 - levenshtein(q, term) / least(qlen, length(term)) AS score
      FROM q JOIN v ON levenshtein(q, term) <= CASE WHEN qlen <= 2 THEN 0
                                                    WHEN qlen <= 5 THEN 1 ELSE 2 END),
pm AS (SELECT query, mid, max(score) AS r FROM m JOIN p USING (term) GROUP BY query, mid)
SELECT query, CAST(rank AS INTEGER) AS rank, mid, r FROM (
  SELECT *, row_number() OVER (PARTITION BY query ORDER BY round(r, 9) DESC, mid) AS rank
  FROM pm) WHERE rank <= 100"""

# DuckDB counts edits in bytes: accented Latin letters stand as one capital or sign each.
ACCENTED = "".join(map(chr, [*range(0xDF, 0xF7), *range(0xF8, 0x100)]))


def _one_byte(col: str) -> str:
    return f"translate({col}, '{ACCENTED}', '{ascii_uppercase}!#$%&*')"


SPELLING_EDITS = f"levenshtein({_one_byte('word')}, {_one_byte('term')})"

SPELLING_SUGGESTIONS_SQL = f"""
WITH p AS (SELECT DISTINCT term, mid FROM ({SEARCH_INDEX_SQL}) WHERE field IN ('name', 'descri')),
v AS (SELECT term, count(*) AS movies FROM p GROUP BY term),
w AS (SELECT DISTINCT unnest(list_transform(regexp_extract_all(query, '[\\p{{L}}\\p{{N}}]+'),
                                            lambda x: lower(x))) AS word
      FROM api_requests WHERE route = 'search'),
m AS (SELECT word, term, CAST({SPELLING_EDITS} AS INTEGER) AS edits, movies
      FROM w, v WHERE word NOT IN (SELECT term FROM v)
      AND {SPELLING_EDITS} <= CASE WHEN length(word) <= 2 THEN 0
                                          WHEN length(word) <= 5 THEN 1 ELSE 2 END)
SELECT word, CAST(rank AS INTEGER) AS rank, term, edits, movies FROM (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY edits, movies DESC, term) AS rank FROM m)
WHERE rank <= 3"""


def more_like_this_sql(seeds_sql: str, cut: int | None = 10) -> str:
    """Ranked more-like-this hits ``seed, rank, mid, r`` for the seeds the
    given SQL selects (one column ``seed``); ``cut=None`` keeps every rank."""
    limit = f"WHERE rank <= {cut}" if cut else ""
    return f"""
WITH bm AS ({BM25_POSTINGS_SQL}),
seeds AS ({seeds_sql}),
st AS (SELECT s.seed, bm.field, bm.term, bm.tf * bm.idf AS w
       FROM seeds s JOIN bm ON bm.mid = s.seed WHERE bm.tf >= 2 AND bm.df >= 5),
kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seed
           ORDER BY round(w, 9) DESC, field, term) AS tr FROM st) WHERE tr <= 25),
need AS (SELECT seed, greatest(1, floor(count(*) * 0.3)) AS need FROM kept GROUP BY seed),
hits AS (SELECT k.seed, bm.mid, count(*) AS matched, sum(bm.bm25) AS r
         FROM kept k JOIN bm USING (field, term) WHERE bm.mid <> k.seed GROUP BY k.seed, bm.mid)
SELECT seed, CAST(rank AS INTEGER) AS rank, mid, r FROM (
  SELECT h.*, row_number() OVER (PARTITION BY h.seed ORDER BY round(r, 9) DESC, mid) AS rank
  FROM hits h JOIN need USING (seed) WHERE matched >= need) {limit}"""


MORE_LIKE_THIS_SQL = more_like_this_sql(
    "SELECT DISTINCT a.mid AS seed FROM api_requests a JOIN movies m USING (mid) "
    "WHERE a.route = 'same'")


def rating_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows that fail validation, each with its ``reason``
    ('score' or 'timestamp'), for review before they are fixed or dropped."""
    return catalog.clean_ratings(read_table(spark, data_dir, "ratings"))[1]


RATING_QUARANTINE_SQL = """
SELECT uid, mid, score, timestamp,
       CASE WHEN NOT (score BETWEEN 0.5 AND 5.0 AND score * 2 = floor(score * 2)) THEN 'score'
            ELSE 'timestamp' END AS reason
FROM ratings
WHERE NOT (score BETWEEN 0.5 AND 5.0 AND score * 2 = floor(score * 2)
           AND timestamp > 0 AND timestamp < 100000000000)"""
