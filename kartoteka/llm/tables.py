"""Tables between the steps of an operation, kept in the session's shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kartoteka.session import run_folder


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a step's rows to the shared folder and read them back.

    Later steps then read the table instead of repeating the work, also after an executor is lost.
    """
    path = f"{run_folder(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(id_column: str = "doc_id") -> Column:
    """True for the quarter of documents that no model learns from, chosen by the checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 4 == 2, F.lit(False))


def passage(text: Column, length: int) -> Column:
    """At most ``length`` characters of a text, from a place that depends on the text alone."""
    spare = F.greatest(F.char_length(text) - length, F.lit(0))
    return F.substring(text, F.lit(1) + F.pmod(F.xxhash64(text), spare + 1).cast("int"), F.lit(length))


def map_batches(df: DataFrame, scan: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]], schema: T.StructType) -> DataFrame:
    """Run ``scan`` on each Arrow batch of ``df``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from scan(batch)

    return df.mapInArrow(run, schema)
