"""Exact search for the vectors with the largest inner products, by a table of pivots.

Some vectors are pivots. A task sorts the vectors of a share of the table by their nearest pivot and cuts them into cells; the pivot table keeps the range of
distances from each cell to every pivot. By the triangle inequality, a query whose distance to a pivot lies outside a cell's range is at least as far
from all of the cell. The largest such distance over all pivots bounds the cell's inner products from above.

Queries take the cells in the order of their bounds and stop when no cell left can have a better vector than the ones found. Nothing is left out
that could count, so the result is exact. Where vectors have no structure, bounds are weak and most cells are compared.

Queries come in lots and vectors in shares, both of bounded size. Each lot meets each share in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kartoteka.llm.vectors import matrix, packed, usable_vectors, vector_blocks

TOP = 20
PIVOTS = 32
#: Pivots are chosen among at most so many vectors. The choice changes the work, never the result.
PIVOT_SAMPLE = 1024
BLOCK_VECTORS = 1 << 14
CELL_VECTORS = 256
#: Queries that go through the cells together.
BATCH_QUERIES = 256
#: Vectors and queries that meet in one task, about. A few lots are made of fewer queries too, so that several tasks can work.
SHARE_VECTORS, LOT_QUERIES, LOTS = 1 << 18, 1 << 15, 8


def whole(components: np.ndarray) -> np.ndarray:
    return np.floor(64 * components)


def choose_pivots(vectors: DataFrame, n: int, convert: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Up to ``n`` vectors that lie far from each other, each the farthest from those before, out of a bounded sample.

    Any point can be a pivot, so the origin is one where the sample has no usable vector.
    """
    sample = vectors.where(F.col(vectors.columns[1]).isNotNull()).orderBy(F.xxhash64(vectors.columns[0])).limit(PIVOT_SAMPLE).toArrow()
    found, _, flat = usable_vectors(sample[1].combine_chunks())
    if not len(found):
        return np.zeros((1, width))
    x = convert(flat).reshape(len(found), width)
    chosen, nearest = [0], np.full(len(x), np.inf)
    while len(chosen) < min(n, len(x)):
        nearest = np.minimum(nearest, np.linalg.norm(x - x[chosen[-1]], axis=1))
        chosen.append(int(nearest.argmax()))
    return x[chosen]


def distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = np.square(x).sum(axis=1)[:, None] + np.square(pivots).sum(axis=1) - 2 * (x @ pivots.T)
    return np.sqrt(np.maximum(squares, 0))


@dataclass
class PivotTable:
    """The vectors of a share in cells, with each cell's range of distances to all pivots and its largest squared length."""

    vectors: np.ndarray
    order: np.ndarray
    first: np.ndarray
    low: np.ndarray
    high: np.ndarray
    longest: np.ndarray

    @classmethod
    def build(cls, x: np.ndarray, pivots: np.ndarray) -> PivotTable:
        far = distances(x.astype(float), pivots)
        home = far.argmin(axis=1)
        order = np.lexsort((far[np.arange(len(x)), home], home))
        first, far, x = np.arange(0, len(x), CELL_VECTORS), far[order], x[order]
        return cls(x, order, np.append(first, len(x)), np.minimum.reduceat(far, first), np.maximum.reduceat(far, first), np.maximum.reduceat(np.square(x.astype(float)).sum(axis=1), first))

    def bounds(self, queries: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """The most that each query's inner product with a vector of each cell can be."""
        far, least = distances(queries.astype(float), pivots), np.zeros((len(queries), len(self.low)))
        for p in range(len(pivots)):
            own = far[:, p, None]
            np.maximum(least, np.maximum(self.low[:, p] - own, own - self.high[:, p]), out=least)
        lengths = np.square(queries.astype(float)).sum(axis=1)[:, None] + self.longest
        # The margin covers rounding.
        return (lengths - np.square(least)) / 2 + 1e-9 * lengths + 0.5


def exact_type(a: np.ndarray, b: np.ndarray) -> type:
    """A number type in which all inner products of two sets of vectors are exact, the fastest one."""
    most = float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0)) * a.shape[1]
    if most >= 1 << 63:
        raise ValueError("inner products are too large")
    return np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64


def best(row: np.ndarray, score: np.ndarray, ids: np.ndarray, place: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` entries of each row with the highest scores, of equal ones those with smaller ids."""
    order = np.lexsort((ids[place], -score, row))
    row, score, place = row[order], score[order], place[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < k], score[rank < k], place[rank < k]


def search_batch(table: PivotTable, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, score and place of the best vectors for each query. ``own`` is the place of the query itself, or -1."""
    found = tuple(np.zeros(0, np.int64) for _ in range(3))
    waiting, n_waiting, least = [], 0, np.full(len(queries), -np.inf)
    promise = bounds.max(axis=0)
    for cell in np.argsort(-promise, kind="stable").tolist():
        if promise[cell] < least.min():
            break
        asking = np.flatnonzero(bounds[:, cell] >= least)
        if not len(asking):
            continue
        a, b = table.first[cell], table.first[cell + 1]
        scores = queries[asking] @ table.vectors[a:b].T
        row, at = np.nonzero(scores >= least[asking, None])
        other = own[asking[row]] != at + a
        row, at = row[other], at[other]
        waiting.append((asking[row], scores[row, at].astype(np.int64), at + a))
        n_waiting += len(row)
        if n_waiting > 4 * k * len(queries):
            found, waiting, n_waiting = merged(found, waiting, ids, k), [], 0
            counts = np.bincount(found[0], minlength=len(queries))
            last = np.cumsum(counts) - 1
            least = np.where(counts == k, found[1][last], -np.inf)
    return merged(found, waiting, ids, k)


def merged(found: tuple, waiting: list[tuple], ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row, score, place = (np.concatenate(c) for c in zip(found, *waiting, strict=True))
    return best(row, score, ids, place, k)


def searcher(pivots: np.ndarray, width: int, k: int, names: list[str]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Search one share of the vectors for one lot of queries."""

    def search(lots: pa.Table, shares: pa.Table) -> pa.Table:
        if not len(lots) or not len(shares):
            return empty
        x = np.concatenate([matrix(r["data"].as_py(), r["n"].as_py(), width) for r in rows_of(shares)])
        blocks = dict(zip(shares["block"].to_pylist(), np.cumsum([0, *shares["n"].to_pylist()[:-1]]).tolist(), strict=True))
        ids = pa.concat_arrays([r["ids"].values for r in rows_of(shares)])
        table = PivotTable.build(x, pivots)
        place = np.empty(len(x), np.int64)
        place[table.order] = np.arange(len(x))
        queries = np.concatenate([matrix(r["data"].as_py(), r["n"].as_py(), width) for r in rows_of(lots)])
        own = np.concatenate([place[np.array(r["at"].as_py(), np.int64) + blocks[r["block"].as_py()]] if r["block"].as_py() in blocks else np.full(r["n"].as_py(), -1) for r in rows_of(lots)])
        kind = exact_type(queries, x)
        table.vectors = table.vectors.astype(kind)
        # NULL ids come last among equal scores.
        numbers = ids.fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)[table.order]
        # Queries near the same pivot want the same cells.
        order = distances(queries.astype(float), pivots).argmin(axis=1).argsort(kind="stable")
        parts = []
        for a in range(0, len(order), BATCH_QUERIES):
            batch = order[a: a + BATCH_QUERIES]
            row, score, at = search_batch(table, numbers, queries[batch].astype(kind), own[batch], table.bounds(queries[batch], pivots), k)
            parts.append((batch[row], score, table.order[at]))
        row, score, at = (np.concatenate(c) for c in zip(*parts, strict=True))
        counts = np.array(lots["n"].to_pylist())
        piece = np.repeat(np.arange(len(counts)), counts)
        query_at = np.concatenate([np.array(a.as_py()) for a in lots["at"]])
        query_ids = pa.concat_arrays([r["ids"].values for r in rows_of(lots)])
        columns = [lots["block"].take(pa.array(piece[row])), pa.array(query_at[row].astype(np.int32)), query_ids.take(pa.array(row)), ids.take(pa.array(at)), pa.array(score)]
        return pa.table(columns, names=names)

    empty = pa.table([pa.array([], t) for t in (pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64())], names=names)
    return search


def rows_of(table: pa.Table) -> Iterator[dict[str, pa.Scalar]]:
    for batch in table.to_batches():
        for i in range(len(batch)):
            yield {name: batch[name][i] for name in batch.schema.names}


def query_pieces(blocks: DataFrame, is_query: Callable[[Column], Column], width: int) -> DataFrame:
    """The queries of each block: where they stand in it, their ids and vectors."""
    schema = T.StructType([f for f in blocks.schema if f.name != "width"] + [T.StructField("at", T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in rows_of(pa.Table.from_batches([batch])):
                at = np.array(r["at"].as_py(), np.int64)
                data = packed(matrix(r["data"].as_py(), r["n"].as_py(), width)[at].ravel())
                ids = r["ids"].values.take(pa.array(at))
                yield pa.RecordBatch.from_arrays([pa.array([r["block"].as_py()]), pa.ListArray.from_arrays(pa.array([0, len(at)], pa.int32()), ids), pa.array([len(at)], pa.int32()), pa.array([data], pa.binary()), pa.array([at.tolist()], pa.list_(pa.int32()))], names=schema.names)

    places = F.filter(F.transform("ids", lambda x, i: F.when(is_query(x), i)), lambda i: i.isNotNull())
    return blocks.drop("width").withColumn("at", places).where(F.size("at") > 0).mapInArrow(run, schema)


def largest_products(vectors: DataFrame, is_query: Callable[[Column], Column], k: int = TOP, convert: Callable[[np.ndarray], np.ndarray] = whole) -> DataFrame:
    """``query_id``, ``rank`` from 1 on, ``vec_id`` and ``score`` of the ``k`` vectors with the largest inner products for each query.

    ``vectors`` has a whole number as id and a vector, in this order. ``is_query`` tells by the id which rows are queries; they are searched for among all rows
    but themselves. ``convert`` turns components into whole numbers, so that scores are exact. Equal scores rank by id; all rows count where there are
    fewer than ``k``.

    Vectors that are NULL or hold NULL or a number that isn't finite take no part. Repeated rows are vectors and queries of their own. A row without
    an id can be found, after others of its score. All vectors must have one length.
    """
    vectors = vectors.select(F.col(vectors.columns[0]).cast("long").alias("id"), F.col(vectors.columns[1]).alias("vector"))
    result = T.StructType([T.StructField("block", T.StringType()), T.StructField("at", T.IntegerType()), *(T.StructField(c, T.LongType()) for c in ("query_id", "vec_id", "score"))])
    blocks, width = vector_blocks(vectors, convert, BLOCK_VECTORS, "vector-search")
    pieces = query_pieces(blocks, is_query, width)
    n = blocks.agg(F.sum("n")).first()[0] or 0
    n_queries = blocks.select(F.explode("ids").alias("id")).where(is_query(F.col("id"))).count()
    n_shares = 1 + n // SHARE_VECTORS
    n_lots = max(1 + n_queries // LOT_QUERIES, min(LOTS, 1 + n_queries // BATCH_QUERIES))
    pivots = choose_pivots(vectors, PIVOTS, convert, width)
    lot, share = F.pmod(F.xxhash64("block"), F.lit(n_lots)).cast("int"), F.pmod(F.xxhash64("block"), F.lit(n_shares)).cast("int")
    lots = pieces.withColumn("lot", lot).withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(n_shares - 1))))
    shares = blocks.drop("width").withColumn("share", share).withColumn("lot", F.explode(F.sequence(F.lit(0), F.lit(n_lots - 1))))
    found = lots.groupBy("lot", "share").cogroup(shares.groupBy("lot", "share")).applyInArrow(searcher(pivots, width, k, result.names), result)
    rank = F.row_number().over(Window.partitionBy("block", "at").orderBy(F.desc("score"), F.asc_nulls_last("vec_id")))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The nearest embeddings of every twentieth one of a collection."""
    return largest_products(spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding"), lambda vec_id: vec_id % 20 == 0)
