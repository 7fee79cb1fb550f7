"""From raw documents to packed training sequences.

The stages run in order; each reads what the one before has written:

* toxicity: toxic documents go;
* exact_copies: one document of each group of equal texts stays;
* near_copies: one document of each group of nearly equal texts stays;
* personal_data: personal data is replaced by stand-ins;
* packing: the texts are tokenised and packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.llm import queries
from cinerank.llm.exact_copies import drop_copies
from cinerank.llm.near_copies import drop_near_copies
from cinerank.llm.surrogates import replace_personal_data
from cinerank.llm.texts import read_documents
from cinerank.llm.toxicity import drop_toxic
from cinerank.session import materialise


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_toxic(docs, queries.fitted_chain(docs, sf_dir))


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_copies(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return replace_personal_data(docs, queries.SURROGATE_KEY)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return queries.pack_documents(docs)


STAGES = [("toxicity", toxicity), ("exact_copies", exact_copies), ("near_copies", near_copies),
          ("personal_data", personal_data), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
