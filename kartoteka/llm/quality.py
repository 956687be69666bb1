"""Text quality by compression: which dictionary packs a text better, one of good text or one of bad text?"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kartoteka.llm.tables import held_out, map_batches, passage

#: Texts are compressed in pieces of this many bytes, so that the dictionary matters all through a long text.
PIECE = 1024


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the calibration of their compressed sizes; without both classes, a constant score."""

    good: bytes = b""
    bad: bytes = b""
    centre: tuple[float, ...] = ()
    spread: tuple[float, ...] = ()
    weights: tuple[float, ...] = ()
    constant: float = 0.5

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        return [zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d)) for d in (self.good, self.bad)]

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The chance that a text is good; a text without bytes scores 0."""
        empty = np.array([not t for t in texts], bool)
        if not self.weights:
            return np.where(empty, 0.0, self.constant)
        x = (measures(texts, self.compressors()) - self.centre) / self.spread
        return np.where(empty, 0.0, logistic(terms(x) @ np.array(self.weights)))


def measures(texts: list[bytes], compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    """The normalised difference of the two compressed sizes, and the log of each size per byte of text."""
    sizes = np.ones((len(texts), 2))
    for row, text in zip(sizes, texts, strict=True):
        for at in range(0, len(text), PIECE):
            row += [len(c.compress(text[at: at + PIECE])) for c in compressors]
    length = np.array([len(t) for t in texts]) + 1
    return np.column_stack([(sizes[:, 0] - sizes[:, 1]) / sizes.max(axis=1), *np.log(sizes / length[:, None]).T])


def terms(x: np.ndarray) -> np.ndarray:
    """A constant, the measures, and their products."""
    pairs = [x[:, i] * x[:, j] for i in range(x.shape[1]) for j in range(i + 1)]
    return np.column_stack([np.ones(len(x)), x, *pairs])


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def calibration(x: np.ndarray, good: np.ndarray, weight: np.ndarray, penalty: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    x, w = terms(x), np.zeros(terms(x[:1]).shape[1])
    for _ in range(steps):
        p = logistic(x @ w)
        slope = x.T @ (weight * (p - good)) + penalty * w
        w -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), slope)
    return w


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int, sample_chars: int) -> DataFrame:
    """For each label at most ``per_class`` labelled documents that aren't held out, in an order that depends on the id alone."""
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out()).select("doc_id", "quality")
    sample = None
    for label in (0, 1):
        ids = known.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        sample = ids if sample is None else sample.unionByName(ids)
    text = docs.select("doc_id", passage(F.coalesce("text", F.lit("")), sample_chars).alias("passage"))
    return text.join(F.broadcast(sample), "doc_id").where(F.col("passage") != "")


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 3000, sample_chars: int = 4096,
                dictionary_bytes: int = 1 << 17) -> QualityModel:
    """Learn from a bounded sample: a passage each of at most ``per_class`` documents of either label.

    Half of the sample fills the dictionaries, the other half calibrates the sizes, as texts that a dictionary has
    seen would look better than new ones. The calibration weighs the classes as they occur among all labels.
    """
    rows = sorted((r["doc_id"], r["quality"], r["passage"].encode()) for r in labelled_sample(docs, labels, per_class, sample_chars).collect())
    of = [[text for _, quality, text in rows if quality == label] for label in (0, 1)]
    shares = dict(labels.where(F.col("quality").isin(0, 1) & ~held_out()).groupBy("quality").count().collect())
    base = shares.get(1, 0) / max(1, sum(shares.values())) if shares else 0.5
    if min(map(len, of)) < 20:
        return QualityModel(constant=base)
    bad, good = (dictionary(texts[::2], dictionary_bytes) for texts in of)
    compressors = QualityModel(good, bad).compressors()
    x = measures([*of[0][1::2], *of[1][1::2]], compressors)
    y = np.repeat([0.0, 1.0], [len(texts[1::2]) for texts in of])
    weight = np.where(y == 1, base / y.mean(), (1 - base) / (1 - y.mean()))
    centre, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    weights = calibration((x - centre) / spread, y, weight)
    return QualityModel(good, bad, tuple(centre), tuple(spread), tuple(weights), base)


def dictionary(texts: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the plain joined texts where there are too few to train one."""
    pieces = [t[i: i + PIECE] for t in texts for i in range(0, len(t), PIECE)]
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-size:]


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on).

    Whole texts are scored. NULL counts as an empty text and scores 0. Repeated rows get one result each.
    """
    schema = T.StructType([docs.schema["doc_id"], T.StructField("held_out", T.BooleanType()), T.StructField("score", T.DoubleType())])

    def scan(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = [t.encode() for t in batch["text"].fill_null("").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], pa.array(model.scores(texts), pa.float64())], names=schema.names)

    scored = map_batches(docs.select("doc_id", "text", held_out().alias("held_out")), scan, schema)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document of a collection after learning from its labels."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return score_quality(docs, fit_quality(docs, spark.read.parquet(f"{tables}/labels.parquet")))
