"""The operators applied to the ``documents`` table of a table folder.

Each function takes ``(spark, folder)`` and returns one row per document unless
it says otherwise.  Vocabulary files are looked up in the folder that the
environment variable ``TOKENIZER_DIR`` names on the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import (contamination, encoding, exact_copies, lexical_search, near_copies,
                          packing, quality, rules, surrogates, token_counts, token_files, toxicity)
from cinerank.llm.bpe import ByteEncoder, WordEncoder
from cinerank.llm.texts import read_documents
from cinerank.session import materialise, new_run_dir

#: Used when a caller has no secret of its own; set one for data that leaves the house.
SURROGATE_KEY = os.environ.get("SURROGATE_KEY", "corpus")

#: Labelled documents that the toxicity models are fitted on at most.
LABELLED = 10_000


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text, decode it again, and return digests of both."""
    coded = encoding.encode_and_decode(read_documents(spark, folder),
                                       ByteEncoder(vocabulary("byte_bpe_50k.json")))
    return coded.select("doc_id", F.expr("cast(length(ids) div 4 as bigint)").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.encode("decoded", "utf-8"), 256).alias("decoded_sha256"))


def pack_documents(docs: DataFrame, capacity: int = 2048) -> DataFrame:
    """Pack ``docs``, each closed by token 0, into sequences: one row per
    piece, with its place and a checksum of its ids."""
    tokens = encoding.encode(docs, WordEncoder(vocabulary("word_bpe_49k.json")))
    closed = tokens.withColumn("ids", F.concat("ids", F.unhex(F.lit("00000000"))))
    pieces = packing.cut_pieces(closed, capacity).withColumn("ids_crc32", F.crc32("ids"))
    return packing.pack(pieces.drop("ids"), capacity)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in as few sequences of at most 2048 tokens as possible."""
    return pack_documents(read_documents(spark, folder))


def compression_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, line and sign counts of every document and whether it is kept."""
    return rules.quality_rules(read_documents(spark, folder))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents to directly addressable files, each
    document closed by token 2, and read them back."""
    path = new_run_dir(spark, "token_files")
    token_files.write_token_files(read_documents(spark, folder),
                                  WordEncoder(vocabulary("word_bpe_49k.json")), 2, path)
    return token_files.read_token_files(spark, path)


def token_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 4096 tokens."""
    return token_counts.token_counts(read_documents(spark, folder),
                                     vocabulary("piece_bpe_32k.model"), 4096)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document and which one of it stays."""
    return exact_copies.exact_copies(read_documents(spark, folder))


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by keyed stand-ins."""
    return surrogates.replace_personal_data(read_documents(spark, folder), SURROGATE_KEY)


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document and whether it is kept."""
    return quality.quality_scores(read_documents(spark, folder))


def fitted_chain(docs: DataFrame, folder: str) -> toxicity.Chain:
    """Toxicity models from the ``labels`` table for documents of ``docs``."""
    labels = docs.sparkSession.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return toxicity.fit_chain(toxicity.labelled(labels, LABELLED), docs)


def toxicity_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the ``labels`` table."""
    docs = read_documents(spark, folder)
    return toxicity.toxicity(docs, fitted_chain(docs, folder))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document's set of four-word shingles and the smallest id
    that links of 85 % similarity lead to."""
    return near_copies.near_copies(read_documents(spark, folder), n=4, percent=85)


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in the ``benchmark`` table too."""
    found = contamination.contamination(read_documents(spark, folder), read_benchmark(spark, folder))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each item of the ``benchmark`` table best."""
    index = lexical_search.write_index(read_documents(spark, folder))
    return lexical_search.search(index, read_benchmark(spark, folder))
