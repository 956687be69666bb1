"""Score documents with an n-gram model of their own collection, by stupid backoff.

A word's score is how often it follows the words before it, as a share of their occurrences. Where this n-gram doesn't
occur elsewhere, it is 0.4 times the score after one word less, down to the word's own share of all words. A document's own
occurrences never count, so that it is judged by the rest of the collection.

The counts are tables partitioned by the n-grams' hashes. Documents are read in blocks; each block asks for the counts of its
distinct n-grams, which a join by partition answers, and sums up the scores of its documents.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kartoteka.llm.tables import staged
from kartoteka.llm.textscan import BASE, LOWER, grouped_texts, mixed, word_hashes, word_spans

BACKOFF = 0.4
#: Words of the longest n-grams.
ORDER = 3
#: Bits of a hash beyond those that number all n-grams. About one n-gram in two to this power shares the hash of another one, and then its counts.
SPARE_BITS = 20
#: Words of a block. More words share more of their n-grams, fewer need less memory.
BLOCK_WORDS = 1_500_000
#: Distinct n-grams that one partition of the count tables gathers from all blocks, about.
PARTITION_GRAMS = 6_000_000


def packed(values: np.ndarray) -> bytes:
    """Compress integers with all lowest bytes first, as the upper ones are much alike."""
    width = values.dtype.itemsize
    return zstandard.ZstdCompressor(level=1).compress(values.view(np.uint8).reshape(-1, width).T.tobytes())


def unpacked(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(width, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def word_blocks(docs: DataFrame) -> DataFrame:
    """The collection as blocks: documents with their numbers of words, all words by number, and the hashes of these words."""
    schema = T.StructType([T.StructField("block", T.StringType()), T.StructField("doc_ids", T.ArrayType(docs.schema["doc_id"].dataType)), T.StructField("lengths", T.ArrayType(T.LongType())),
                           T.StructField("n_words", T.LongType()), T.StructField("words", T.BinaryType()), T.StructField("vocabulary", T.BinaryType())])

    def block(ids: list, lengths: list[np.ndarray], hashes: list[np.ndarray]) -> pa.RecordBatch:
        vocabulary, words = np.unique(np.concatenate(hashes), return_inverse=True)
        deltas = np.diff(vocabulary, prepend=np.uint64(0))
        row = [pa.array([uuid.uuid4().hex]), pa.ListArray.from_arrays([0, sum(map(len, ids))], pa.concat_arrays(ids)), pa.array([np.concatenate(lengths)], pa.list_(pa.int64())),
               pa.array([len(words)]), pa.array([packed(words.astype(np.uint32))], pa.binary()), pa.array([packed(deltas)], pa.binary())]
        return pa.RecordBatch.from_arrays(row, names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, hashes = [], [], []
        for batch in batches:
            for texts in grouped_texts(batch["text"]):
                data = LOWER[texts.data]
                starts, ends, rows = word_spans(data, texts.offsets)
                ids.append(batch["doc_id"].slice(texts.first, texts.last - texts.first))
                lengths.append(np.diff(rows))
                hashes.append(word_hashes(data, starts, ends))
                if sum(map(len, hashes)) >= BLOCK_WORDS:
                    yield block(ids, lengths, hashes)
                    ids, lengths, hashes = [], [], []
        if ids:
            yield block(ids, lengths, hashes)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def hash_bits(n_words: int, order: int) -> int:
    """As many bits as tell nearly all n-grams of a collection apart. Shorter hashes make smaller tables."""
    return min(64, (order * n_words).bit_length() + SPARE_BITS)


def block_ngrams(words: np.ndarray, vocabulary: np.ndarray, lengths: np.ndarray, order: int, bits: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """A block's distinct n-grams in order of hash and their counts; for each length up to ``order``, each word's n-gram among them.

    The n-gram of a word is the one that it ends. Words with too few before them in their document have none, given as -1.
    """
    position = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    hashes, counts, numbers = [mixed(vocabulary + np.uint64(1))], [np.bincount(words, minlength=len(vocabulary))], [words.astype(np.int64)]
    for n in range(1, order):
        at = np.flatnonzero(position >= n)
        found, which = np.unique(numbers[-1][at - 1].astype(np.uint64) << np.uint64(32) | words[at], return_inverse=True)
        hashes.append(mixed(hashes[-1][found >> np.uint64(32)] * BASE + vocabulary[found & np.uint64(0xFFFFFFFF)]))
        counts.append(np.bincount(which, minlength=len(found)))
        numbers.append(np.full(len(words), -1))
        numbers[-1][at] = which
    grams = np.concatenate(hashes) >> np.uint64(64 - bits)
    by_hash = np.argsort(grams)
    place = np.empty(len(by_hash) + 1, np.int64)
    place[by_hash] = np.arange(len(by_hash))
    place[-1] = -1
    firsts = np.cumsum([0, *map(len, hashes)])
    return grams[by_hash], np.concatenate(counts)[by_hash], [place[np.where(own < 0, -1, own + first)] for own, first in zip(numbers, firsts, strict=False)]


def read_block(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return unpacked(row["words"], np.uint32), np.cumsum(unpacked(row["vocabulary"], np.uint64), dtype=np.uint64), np.array(row["lengths"], np.int64)


def requests(blocks: DataFrame, partitions: int, order: int, bits: int) -> DataFrame:
    """What each block asks of each partition: its n-grams whose hashes lie there, with its own counts."""
    schema = T.StructType([T.StructField("partition", T.LongType()), T.StructField("block", T.StringType()), T.StructField("grams", T.BinaryType()), T.StructField("counts", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        borders = np.array([(k << bits) // partitions for k in range(1, partitions)], np.uint64)
        for batch in batches:
            for row in batch.to_pylist():
                grams, counts, _ = block_ngrams(*read_block(row), order, bits)
                cuts = [0, *np.searchsorted(grams, borders).tolist(), len(grams)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    if a < b:
                        yield pa.RecordBatch.from_pylist([{"partition": k, "block": row["block"], "grams": packed(np.diff(grams[a:b], prepend=np.uint64(0))), "counts": packed(counts[a:b].astype(np.uint32))}], schema=arrow)

    arrow = pa.schema([("partition", pa.int64()), ("block", pa.string()), ("grams", pa.binary()), ("counts", pa.binary())])
    return blocks.select("block", "lengths", "words", "vocabulary").mapInArrow(run, schema)


def collection_counts(asked: DataFrame) -> DataFrame:
    """Add up each n-gram's counts over all blocks and answer every block in the order that it asked in."""

    def answer(table: pa.Table) -> pa.Table:
        grams = [np.cumsum(unpacked(g.as_py(), np.uint64), dtype=np.uint64) for g in table["grams"]]
        counts = np.concatenate([unpacked(c.as_py(), np.uint32) for c in table["counts"]])
        _, which = np.unique(np.concatenate(grams), return_inverse=True)
        totals = np.bincount(which, weights=counts).astype(np.uint64)[which]
        parts = np.split(totals, np.cumsum([len(g) for g in grams])[:-1])
        return pa.table([table["partition"], table["block"], pa.array([packed(p) for p in parts], pa.binary())], names=["partition", "block", "totals"])

    return asked.groupBy("partition").applyInArrow(answer, "partition long, block string, totals binary")


def scorer(n_total: int, names: list[str], order: int, bits: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Sum up the log scores of each document in a block, given the collection's counts of the block's n-grams."""

    def score(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        words, vocabulary, lengths = read_block(blocks.to_pylist()[0])
        _, _, numbers = block_ngrams(words, vocabulary, lengths, order, bits)
        parts = answers.sort_by("partition")["totals"]
        totals = np.concatenate([np.zeros(0, np.uint64), *(unpacked(p.as_py(), np.uint64) for p in parts)]).astype(np.int64)
        doc = np.repeat(np.arange(len(lengths)), lengths)

        def elsewhere(gram: np.ndarray) -> np.ndarray:
            """How often each word's n-gram occurs in other documents."""
            _, which, own = np.unique(doc * (len(totals) + 1) + gram, return_inverse=True, return_counts=True)
            return np.where(gram < 0, 0, totals[gram] - own[which]) if len(gram) else gram

        known = [elsewhere(gram) for gram in numbers]
        value = np.maximum(known[0], BACKOFF) / np.maximum(n_total - lengths, 1)[doc]
        for gram, shorter, longer in zip(numbers[1:], known, known[1:], strict=False):
            before = np.concatenate([shorter[:1], shorter[:-1]])
            value = np.where(gram < 0, value, np.where(longer > 0, longer / np.maximum(before, 1), BACKOFF * value))
        sums = np.bincount(doc, weights=np.log(value), minlength=len(lengths))
        ids = blocks["doc_ids"].combine_chunks().flatten()
        mean = pa.array(sums / np.maximum(lengths, 1), mask=lengths == 0)
        return pa.table([ids, pa.array(lengths), pa.array(np.bincount(doc, weights=known[1] > 0, minlength=len(lengths)).astype(np.int64)), pa.array(sums), mean], names=names)

    return score


def score_documents(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_known_pairs``, ``log_score`` and ``mean_log_score`` for every row.

    ``log_score`` is the sum of the natural logs of the words' scores, ``mean_log_score`` its share for each word. Words are
    compared in lower case. A word that no other document has counts as 0.4 occurrences. Texts without words, and
    NULL, have a sum of 0 and no mean. Repeated rows count as different documents. ``order``, 2 or more, is the number of words
    of the longest n-grams.
    """
    blocks = staged(word_blocks(docs), "language-model")
    n_total = blocks.agg(F.sum("n_words")).first()[0] or 0
    bits = hash_bits(n_total, order)
    answers = collection_counts(requests(blocks, 1 + (order - 1) * n_total // PARTITION_GRAMS, order, bits))
    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_words", T.LongType()), T.StructField("n_known_pairs", T.LongType()), T.StructField("log_score", T.DoubleType()), T.StructField("mean_log_score", T.DoubleType())])
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(scorer(n_total, schema.names, order, bits), schema)


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document of a collection by how well the others predict its words."""
    return score_documents(spark.read.parquet(f"{tables}/documents.parquet"))
