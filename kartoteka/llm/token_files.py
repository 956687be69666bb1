"""Token files: a collection's token ids in document order, as independently coded blocks that are read in parallel."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kartoteka.llm.entropy_coding import Block, FrequencyTable, decode, encode
from kartoteka.llm.tables import map_batches, staged
from kartoteka.llm.tokenization import text_encoder
from kartoteka.session import run_folder

#: Documents are gathered into a block until it has this many ids; a longer document is a block of its own.
BLOCK_IDS = 1 << 20
#: Texts are encoded in groups of this many rows.
GROUP_ROWS = 500

BLOCKS = ("part long, block long, n_ids long, doc_ids array<{id}>, lengths array<long>, states binary, places binary, words binary, checksum long")


def tokenized(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``doc_id`` and packed ``ids`` of every text, the end id last."""
    schema = T.StructType([docs.schema["doc_id"], T.StructField("ids", T.BinaryType())])
    end = np.array([end_id], np.uint32).tobytes()

    def scan(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        encoder, pack = text_encoder(tokenizer), zstandard.ZstdCompressor(level=1)
        for at in range(0, len(batch), GROUP_ROWS):
            rows = batch.slice(at, GROUP_ROWS)
            ids = [pack.compress(split_bytes(own + end)) for own in encoder.encode(rows["text"].fill_null("").to_pylist())]
            yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(ids, pa.binary())], names=schema.names)

    return map_batches(docs.select("doc_id", "text"), scan, schema)


def split_bytes(ids: bytes) -> bytes:
    """All lowest bytes, then the next ones, and so on: the upper ones are mostly alike and pack well."""
    return np.frombuffer(ids, np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(ids: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(ids), np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel()


def token_counts(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs in the whole collection."""

    def scan(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for ids in batch["ids"].to_pylist():
            own = np.bincount(unpacked(ids))
            counts, own = sorted((counts, own), key=len)[::-1]
            counts = counts.copy() if not counts.flags.writeable else counts
            counts[: len(own)] += own
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["id", "n"])

    rows = map_batches(tokens.select("ids"), scan, T.StructType([T.StructField("id", T.LongType()), T.StructField("n", T.LongType())])).groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    counts[rows["id"]] = rows["n"]
    return counts


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> FrequencyTable:
    """Write the ids of all texts below ``path``, in ascending order of ``doc_id`` (NULL first), and return their frequencies.

    NULL texts count as empty: they have the end id alone. Rows under one id follow each other, ordered by their tokens.
    ``path/blocks`` holds the coded blocks, ``path/frequencies`` the slots of every id, which all blocks share.
    """
    tokens = staged(tokenized(docs, tokenizer, end_id), "tokens")
    table = FrequencyTable.from_counts(token_counts(tokens))
    spark = docs.sparkSession
    spark.createDataFrame([(table.slots.astype("<u4").tobytes(),)], "slots binary").write.parquet(f"{path}/frequencies")
    schema = T.StructType.fromDDL(BLOCKS.format(id=docs.schema["doc_id"].dataType.simpleString()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, names, ids, size = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pa.RecordBatch:
            b = encode(np.concatenate(ids), table)
            row = {"part": part, "block": number, "n_ids": b.n, "doc_ids": names, "lengths": [len(x) for x in ids], "states": b.states.astype("<u8").tobytes(), "places": b.places.astype("<i8").tobytes(), "words": b.words.astype("<u4").tobytes(), "checksum": b.checksum}
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        for batch in batches:
            arrow = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(batch.schema.field("doc_id").type)), ("lengths", pa.list_(pa.int64())), ("states", pa.binary()), ("places", pa.binary()), ("words", pa.binary()), ("checksum", pa.int64())])
            for name, packed in zip(batch["doc_id"].to_pylist(), batch["ids"], strict=True):
                own = unpacked(packed.as_py())
                if ids and size + len(own) > BLOCK_IDS:
                    yield block()
                    number, names, ids, size = number + 1, [], [], 0
                names.append(name)
                ids.append(own)
                size += len(own)
        if ids:
            yield block()

    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(run, schema).write.parquet(f"{path}/blocks")
    return table


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Decode token files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``.

    Every block is decoded on its own and held against its checksum.
    """
    slots = spark.read.parquet(f"{path}/frequencies").first()["slots"]
    table = FrequencyTable(np.frombuffer(slots, "<u4").astype(np.uint64))
    blocks = spark.read.parquet(f"{path}/blocks")
    schema = T.StructType([T.StructField("doc_id", blocks.schema["doc_ids"].dataType.elementType), *(T.StructField(c, T.LongType()) for c in ("part", "block", "place", "n_tokens", "ids_crc32"))])

    def scan(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for k in range(len(batch)):
            row = {name: batch[name][k].as_py() for name in batch.schema.names if name != "doc_ids"}
            ids = decode(Block(row["n_ids"], np.frombuffer(row["states"], "<u8"), np.frombuffer(row["places"], "<i8"), np.frombuffer(row["words"], "<u4"), row["checksum"]), table)
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends, strict=True)]
            n = len(ends)
            yield pa.RecordBatch.from_arrays([batch["doc_ids"][k].values, pa.array(np.full(n, row["part"])), pa.array(np.full(n, row["block"])), pa.array(starts), pa.array(ends - starts), pa.array(sums, pa.int64())], names=schema.names)

    before = F.sum("n_ids").over(Window.orderBy("part", "block")) - F.col("n_ids")
    places = blocks.select("part", "block", "n_ids").withColumn("before", before)
    return map_batches(blocks, scan, schema).join(places, ["part", "block"]).select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, tables: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write a collection's token files and list its documents from them.

    ``tokenizer`` is the path of a tokenizer file; by default the byte-level one in the folder that TOKENIZER_DIR names.
    """
    return tokens_of(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer, end_id)


def tokens_of(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write token files of ``docs`` to a new folder and list the documents from them."""
    path = run_folder(docs.sparkSession, "token-files")
    write_tokens(docs, path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id)
    return read_tokens(docs.sparkSession, path)
