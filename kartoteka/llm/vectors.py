"""Tables of vectors as blocks of whole numbers, for passes that read them many times."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from kartoteka.llm.tables import staged

#: Components are whole numbers below this, so that sums of their products stay exact.
LARGEST = 1 << 40


def usable_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows whose vector isn't NULL and holds finite numbers only, their lengths, and all their components in a row."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = np.array(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), np.int64)
    owner = np.repeat(np.arange(len(column)), lengths)
    good = column.is_valid().to_numpy(zero_copy_only=False).copy()
    good[owner[~np.isfinite(flat)]] = False
    return np.flatnonzero(good), lengths[good], flat[good[owner]]


def packed(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as they all fit into."""
    size = next(b for b in (1, 2, 4, 8) if b == 8 or not len(values) or -(1 << 8 * b - 1) <= values.min() and values.max() < 1 << 8 * b - 1)
    return values.astype(f"<i{size}").tobytes()


def matrix(data: bytes, n: int, width: int) -> np.ndarray:
    """``n`` packed vectors as rows."""
    return np.frombuffer(data, f"<i{len(data) // (n * width)}").reshape(n, width) if n * width else np.zeros((n, width), np.int8)


def vector_blocks(rows: DataFrame, convert: Callable[[np.ndarray], np.ndarray], size: int, name: str) -> tuple[DataFrame, int]:
    """Blocks of up to ``size`` vectors with a ``block`` key, their ``ids`` and ``data``, written as a table, and the vectors' length.

    ``rows`` has an id and a vector. ``convert`` turns components into whole numbers. Vectors that are NULL or hold NULL or a number
    that isn't finite are left out. The others must have one length.
    """
    id_field, vector = rows.schema[0], rows.columns[1]
    schema = T.StructType([T.StructField("block", T.StringType()), T.StructField("ids", T.ArrayType(id_field.dataType)), T.StructField("n", T.IntegerType()), T.StructField("width", T.IntegerType()), T.StructField("data", T.BinaryType())])
    kind = pa.list_(to_arrow_type(id_field.dataType))

    def block(ids: list[pa.Array], parts: list[np.ndarray], width: int) -> pa.RecordBatch:
        every = pa.chunked_array(ids).combine_chunks()
        listed = pa.ListArray.from_arrays(pa.array([0, len(every)], pa.int32()), every).cast(kind)
        data = packed(np.concatenate(parts))
        return pa.RecordBatch.from_arrays([pa.array([uuid.uuid4().hex]), listed, pa.array([len(every)], pa.int32()), pa.array([width], pa.int32()), pa.array([data], pa.binary())], names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, held, width = [], [], 0, -1
        for batch in batches:
            keep, lengths, flat = usable_vectors(batch[vector])
            own = batch[0].take(pa.array(keep))
            # Runs of vectors of one length; all of them are one run, unless the table is at fault.
            cuts = np.flatnonzero(np.diff(lengths, prepend=-1, append=-1))
            ends = np.concatenate([[0], np.cumsum(lengths)])
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                if held and lengths[a] != width:
                    yield block(ids, parts, width)
                    ids, parts, held = [], [], 0
                width = int(lengths[a])
                while a < b:
                    last = min(b, a + size - held)
                    values = convert(flat[ends[a]: ends[last]])
                    if (np.abs(values) >= LARGEST).any():
                        raise ValueError("a vector has a component that is too large")
                    ids.append(own.slice(a, last - a))
                    parts.append(values.astype(np.int64))
                    held, a = held + last - a, last
                    if held == size:
                        yield block(ids, parts, width)
                        ids, parts, held = [], [], 0
        if held:
            yield block(ids, parts, width)

    blocks = staged(rows.mapInArrow(run, schema), name)
    least, most = blocks.agg(F.min("width"), F.max("width")).first()
    if least != most:
        raise ValueError(f"the vectors have between {least} and {most} components")
    return blocks, most or 0

