"""Language identification by ranked n-gram profiles.

A profile lists the most frequent letter n-grams of a language in order. A document is compared with each profile by how
far its own most frequent n-grams are out of place there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kartoteka.llm.tables import held_out, map_batches, passage

UNDETERMINED = "und"


@cache
def letter_table() -> np.ndarray:
    """Each character's code if it is a letter, else 0."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(0x110000)], np.uint64)


def ranked_ngrams(text: str, size: int) -> np.ndarray:
    """The ``size`` most frequent runs of one to three characters of a text, ties by code.

    Letters count in lower case. Anything else is a word border, which may begin or end an n-gram.
    """
    codes = letter_table()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)]
    pairs = (codes[:-1] << np.uint64(21)) | codes[1:]
    triples = (codes[:-2] << np.uint64(42)) | pairs[1:]
    grams, counts = np.unique(np.concatenate([codes[codes > 0], pairs[pairs > 0], triples[codes[1:-1] > 0]]), return_counts=True)
    return grams[np.argsort(-counts, kind="stable")[:size]]


@dataclass(frozen=True)
class LanguageModel:
    """Known n-grams in ascending order, and each one's rank in each language (``size`` where it has none)."""

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def predict(self, text: str) -> tuple[str, float]:
        """The nearest language, and 1 less the mean distance as a share of the largest one."""
        own = ranked_ngrams(text, self.size)
        if not len(own) or not self.languages:
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        ranks = np.where((self.grams[at] == own)[:, None], self.ranks[at], self.size)
        away = np.where(ranks < self.size, np.abs(ranks - np.arange(len(own))[:, None]), self.size).mean(axis=0)
        best = int(np.argmin(away))
        return self.languages[best], float(1 - away[best] / self.size)


def fit_languages(docs: DataFrame, per_language: int = 2000, sample_chars: int = 4096, size: int = 400) -> LanguageModel:
    """Learn a profile for each value of ``lang`` from a passage each of at most ``per_language`` documents.

    Held-out documents and those without text or language are left out. The documents are those with the lowest
    random keys. Each language's count tells which keys can be among them, so only about twice the sample is sorted.
    """
    key = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out())
    shares = [F.lit(x) for r in known.groupBy("lang").count().collect() for x in (r["lang"], min(1.0, 2 * per_language / r["count"]))]
    if not shares:
        return LanguageModel((), np.zeros(1, np.uint64), np.zeros((1, 0)), size)
    likely = known.where(key < F.element_at(F.create_map(*shares), F.col("lang")) * (1 << 30))
    order = Window.partitionBy("lang").orderBy(key, "doc_id")
    sample = (likely.select("lang", "doc_id", passage(F.col("text"), sample_chars).alias("passage"))
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
              .groupBy("lang").agg(F.concat_ws("\n", F.sort_array(F.collect_list("passage"))).alias("text")))
    schema = T.StructType([T.StructField("lang", T.StringType()), T.StructField("grams", T.ArrayType(T.LongType()))])

    def profile(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        grams = [ranked_ngrams(t, size).astype(np.int64) for t in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(grams, pa.list_(pa.int64()))], names=schema.names)

    profiles = sorted((r["lang"], np.array(r["grams"], np.uint64)) for r in map_batches(sample, profile, schema).collect() if r["grams"])
    grams = np.unique(np.concatenate([np.zeros(1, np.uint64), *(p for _, p in profiles)]))
    ranks = np.full((len(grams), len(profiles)), size)
    for k, (_, own) in enumerate(profiles):
        ranks[np.searchsorted(grams, own), k] = np.arange(len(own))
    return LanguageModel(tuple(lang for lang, _ in profiles), grams, ranks, size)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` (0 to 1) for every row.

    Whole texts are read. A text that is NULL or has no letter is ``und`` with a score of 0.
    """
    schema = T.StructType([docs.schema["doc_id"], T.StructField("held_out", T.BooleanType()), T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def scan(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = [model.predict(t.as_py() or "") for t in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], names=schema.names)

    return map_batches(docs.select("doc_id", "text", held_out().alias("held_out")), scan, schema)


def with_known_language(docs: DataFrame, model: LanguageModel, least: float = 0.3) -> DataFrame:
    """The rows whose text is in one of the model's languages, with a score of ``least`` or more.

    Texts in known languages score above 0.4. Other scripts, codes and texts without letters score near 0.
    """
    text = docs.columns.index("text")

    def scan(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = (model.predict(t.as_py() or "") for t in batch.column(text))
        yield batch.filter(pa.array([lang != UNDETERMINED and score >= least for lang, score in found], pa.bool_()))

    return map_batches(docs, scan, docs.schema)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the language of every document after learning from the collection's own language tags."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return identify_language(docs, fit_languages(docs))
