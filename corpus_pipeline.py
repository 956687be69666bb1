"""Prepare a document collection for training: from raw documents to token files.

Each stage takes what the one before it kept and returns the columns of ``documents``; the last returns the listing of the
token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kartoteka.llm.contamination import without_contamination
from kartoteka.llm.language import fit_languages, with_known_language
from kartoteka.llm.mixture import mixed_documents
from kartoteka.llm.near_duplicates import without_near_duplicates
from kartoteka.llm.tables import staged
from kartoteka.llm.token_files import tokens_of


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in none of the languages that the collection's tags name."""
    return with_known_language(docs, fit_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, keep or leave out documents so that the sources have their target shares."""
    return mixed_documents(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode all texts as token ids."""
    return tokens_of(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixture", mix),
    ("token files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``, each written and read again before the next one."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
