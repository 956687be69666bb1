"""Exact duplicates by progressive refinement: equal length, then equal beginning, then equal content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartoteka.llm.tables import staged


def exact_duplicates(docs: DataFrame, prefix_chars: int = 128) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are compared as they are; NULL counts as empty. Of equal texts the row with the largest id stays. Rows
    repeated under one id stay or go together, and rows without an id stay only where all equal texts lack one.

    One scan takes each text's length, the hash of its beginning and its digest. A text whose length, or length and
    beginning, no other has is settled by narrow counts; only the others are grouped by digest. All counts are combined
    before the shuffle, so a group of copies of any size reaches a task as one row for each input task.
    """
    text = F.coalesce("text", F.lit(""))
    prints = staged(docs.select("doc_id", F.octet_length(text).alias("n_bytes"), F.xxhash64(F.substring(text, 1, prefix_chars)).alias("beginning"), F.sha2(text, 256).alias("text_sha256")), "exact-duplicates")

    def shared(rows: DataFrame, *key: str) -> DataFrame:
        return rows.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1").select(*key)

    same_length = prints.join(shared(prints, "n_bytes"), "n_bytes", "left_semi")
    same_beginning = prints.join(shared(same_length, "n_bytes", "beginning"), ["n_bytes", "beginning"], "left_semi")
    groups = same_beginning.groupBy("text_sha256").agg(F.max("doc_id").alias("last_id"), F.count("*").alias("n")).where("n > 1")
    in_group = F.col("n").isNotNull()
    keep = F.when(in_group, F.col("last_id")).otherwise(F.col("doc_id"))
    return prints.join(groups, "text_sha256", "left").select("doc_id", keep.alias("keep_id"), F.coalesce("n", F.lit(1)).cast("long").alias("group_size"), F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def document_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Find the groups of identical texts in a collection and the document of each that stays."""
    return exact_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
