"""Find benchmark items inside documents.

Every window of a document that is as long as an item gets a SimHash fingerprint. The items' fingerprints are cut into blocks, one more than the bits in which
similar texts may differ, and each block has an index. Two fingerprints within that radius agree in one block at least, so the indexes find all
of them. The exact weighted-shingle similarity then decides.

A window that has too few word shingles in common with all items together can't be similar to any, and gets no fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from kartoteka.llm.tables import map_batches
from kartoteka.llm.textscan import LOWER, grouped_texts, shingle_hashes, word_hashes, word_spans

SHINGLE = 5
SIMILARITY = 0.8
#: Fingerprints of texts at the similarity limit differ in about 10 of 64 bits, and in more than this many in less than
#: one case in a thousand.
RADIUS = 19
#: Shingles of a document whose windows are searched together.
CHUNK = 1 << 14
#: Items are searched for in lots of about this many bytes, each in one pass over the documents.
LOT_BYTES = 4 << 20

#: Bytes between words: ASCII other than letters and digits.
APART = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of all words in lower case, and each row's first one."""
    data = LOWER[data]
    starts, ends, rows = word_spans(data, offsets, APART)
    return word_hashes(data, starts, ends), starts, ends, rows


def signs(hashes: np.ndarray) -> np.ndarray:
    """Each hash's 64 bits as +1 or -1."""
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1


def fingerprint(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums > 0, axis=1).view(np.uint64).ravel()


class BlockIndex:
    """The fingerprints of items with one number of shingles, found by any of their blocks."""

    def __init__(self, items: list[int], prints: np.ndarray):
        self.items, self.prints = np.array(items), prints
        edges = np.linspace(0, 64, RADIUS + 2).astype(int).tolist()
        self.blocks = [(np.uint64(a), np.uint64((1 << b - a) - 1)) for a, b in zip(edges, edges[1:], strict=False)]
        self.tables = []
        for shift, mask in self.blocks:
            keys = prints >> shift & mask
            order = np.argsort(keys, kind="stable")
            self.tables.append((keys[order], order))

    def near(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a window and an item whose fingerprints are within the radius."""
        pairs = []
        for (shift, mask), (keys, order) in zip(self.blocks, self.tables, strict=True):
            own = windows >> shift & mask
            first, last = np.searchsorted(keys, own), np.searchsorted(keys, own, "right")
            n = last - first
            at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)
            pairs.append(np.repeat(np.arange(len(windows)), n) * len(order) + order[at])
        window, item = np.divmod(np.unique(np.concatenate(pairs)), len(self.prints))
        close = np.bitwise_count(windows[window] ^ self.prints[item]) <= RADIUS
        return window[close], self.items[item[close]]


@dataclass
class ItemIndex:
    """A lot of items: their shingles with weights, and the indexes of their fingerprints by number of shingles.

    Items of fewer words than a shingle are looked up as they are: ``runs`` has their hashes and numbers by number of words.
    """

    ids: list
    words: list[np.ndarray]
    shingles: list[np.ndarray] = field(init=False)
    known: np.ndarray = field(init=False)
    sizes: dict[int, BlockIndex] = field(init=False)
    runs: dict[int, dict[int, list[int]]] = field(init=False)

    def __post_init__(self):
        self.shingles = [runs_of(w, SHINGLE) for w in self.words]
        self.known = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.shingles]))
        numbers: dict[int, list[int]] = {}
        self.runs = {}
        for item, words in enumerate(self.words):
            if len(words) < SHINGLE:
                self.runs.setdefault(len(words), {}).setdefault(int(runs_of(words, len(words))[0]), []).append(item)
            else:
                numbers.setdefault(len(self.shingles[item]), []).append(item)
        self.sizes = {n: BlockIndex(items, np.concatenate([fingerprint(signs(self.shingles[i]).sum(axis=0, keepdims=True)) for i in items])) for n, items in numbers.items()}

    def search(self, own: np.ndarray) -> Iterator[tuple[int, float, int, int]]:
        """Item number, similarity and first and last shingle of the best window for each item that a document holds."""
        held = np.concatenate([[0], np.cumsum(np.isin(own, self.known))])
        best: dict[int, tuple[float, int, int]] = {}
        longest = max(self.sizes, default=1)
        for low in range(0, len(own), CHUNK):
            high = min(low + CHUNK + longest, len(own))
            if held[high] > held[low]:
                self.search_chunk(own, held, low, high, best)
        for item, (value, start, size) in best.items():
            yield item, value, start, start + size - 1

    def search_chunk(self, own: np.ndarray, held: np.ndarray, low: int, high: int, best: dict[int, tuple[float, int, int]]) -> None:
        """Update the ``best`` windows by those that begin in a chunk, which reaches to ``high`` with its last window."""
        sums = None
        for n, index in self.sizes.items():
            size = min(n, len(own))
            # Similar windows share so many shingles with their item.
            least = max(1, int(np.ceil(SIMILARITY * (n + size) / (1 + SIMILARITY) - 1e-9)))
            starts = np.flatnonzero(held[low + size: high + 1] - held[low: high + 1 - size] >= least)
            starts = starts[starts < CHUNK]
            if not len(starts):
                continue
            if sums is None:
                sums = np.zeros((high - low + 1, 64), np.int32)
                np.cumsum(signs(own[low: high]), axis=0, out=sums[1:])
            for window, item in zip(*(x.tolist() for x in index.near(fingerprint(sums[starts + size] - sums[starts]))), strict=True):
                if best.get(item, (0,))[0] < 1:
                    start = low + int(starts[window])
                    value = weighted_similarity(self.shingles[item], own[start: start + size])
                    if value >= SIMILARITY and value > best.get(item, (0,))[0]:
                        best[item] = (value, start, size)


def runs_of(words: np.ndarray, size: int) -> np.ndarray:
    return shingle_hashes(words, np.array([0, len(words)]), size)[0]


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity in which a shingle weighs as often as it occurs."""
    every, back = np.unique(np.concatenate([a, b]), return_inverse=True)
    of_a, of_b = (np.bincount(x, minlength=len(every)) for x in (back[: len(a)], back[len(a):]))
    return float(np.minimum(of_a, of_b).sum() / np.maximum(of_a, of_b).sum())


def item_lots(items: DataFrame, lot_bytes: int) -> Iterator[ItemIndex]:
    """The items in lots of bounded size. Items without words, which nothing can hold, are left out."""
    ids, found, size = [], [], 0
    for row in items.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        data = np.frombuffer(row["text"].encode(), np.uint8)
        words = words_of(data, np.array([0, len(data)]))[0]
        if len(words):
            ids.append(row["item_id"])
            found.append(words)
            size += words.nbytes
        if size >= lot_bytes:
            yield ItemIndex(ids, found)
            ids, found, size = [], [], 0
    if ids:
        yield ItemIndex(ids, found)


def find_contamination(docs: DataFrame, items: DataFrame, lot_bytes: int = LOT_BYTES) -> DataFrame:
    """``doc_id``, ``item_id``, ``similarity`` and the passage's ``start`` and ``end`` bytes for each item in a document.

    A passage counts from a similarity of 0.8 on; of an item's passages in a document the best one, then the first, is given. Words
    are compared without case and punctuation, in runs of five. An item of fewer words is found where they stand
    one after another. Whole documents are searched. NULL and empty texts hold nothing; repeated rows are found each.

    The items come in lots of ``lot_bytes``, so any number of them is searched for in bounded memory.
    """
    schema = T.StructType([docs.schema["doc_id"], items.schema["item_id"], T.StructField("similarity", T.DoubleType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    result = docs.sparkSession.createDataFrame([], schema)
    for index in item_lots(items, lot_bytes):
        result = result.unionByName(map_batches(docs.select("doc_id", "text"), searcher(index, schema), schema))
    return result


def searcher(index: ItemIndex, schema: T.StructType):
    """A scan of document batches for one lot of items."""

    def scan(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows, found = [], []
        for texts in grouped_texts(batch["text"]):
            hashes, starts, ends, words = words_of(texts.data, texts.offsets)

            def add(row: int, item: int, similarity: float, first: int, last: int) -> None:
                """Note an item that a text holds from its word ``first`` to its word ``last``."""
                rows.append(texts.first + row)
                found.append((index.ids[item], similarity, int(starts[words[row] + first] - texts.offsets[row]), int(ends[words[row] + last] - texts.offsets[row])))

            own, first = shingle_hashes(hashes, words, SHINGLE)
            hits = np.unique(np.searchsorted(first, np.flatnonzero(np.isin(own, index.known)), "right") - 1)
            for row in hits.tolist():
                for item, similarity, a, b in index.search(own[first[row]: first[row + 1]]):
                    add(row, item, similarity, a, min(b + SHINGLE, words[row + 1] - words[row]) - 1)
            for size, known in index.runs.items():
                runs, first = shingle_hashes(hashes, words, size)
                at = np.flatnonzero(np.isin(runs, np.array(list(known), np.uint64)))
                seen = set()
                for place, row in zip(at.tolist(), (np.searchsorted(first, at, "right") - 1).tolist(), strict=True):
                    for item in known[int(runs[place])]:
                        if (row, item) not in seen:
                            seen.add((row, item))
                            add(row, item, 1.0, place - int(first[row]), place - int(first[row]) + size - 1)
        columns = list(zip(*found, strict=True)) or [[]] * 4
        types = [to_arrow_type(f.dataType) for f in schema.fields[1:]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(rows, pa.int64())), *map(pa.array, map(list, columns), types)], names=schema.names)

    return scan


def without_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item. Rows without an id stay, as none can be traced to a finding."""
    return docs.join(find_contamination(docs, items).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """List the benchmark items that a collection's documents hold."""
    return find_contamination(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet").where(F.col("item_id").isNotNull()))
