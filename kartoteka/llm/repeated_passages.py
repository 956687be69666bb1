"""Remove passages that occur more than once in a collection, by prefix-free parsing.

Every window of 200 bytes is a candidate. Sorting all of them would take as many strings as the collection has bytes, so the texts
are parsed into phrases first:

* A rolling hash picks triggers. The trigger of a window is the place with the least hash near its beginning, so equal
  windows have equal triggers, wherever they stand.
* A phrase is the stretch of text that holds all successive windows with one trigger. The dictionary has each distinct phrase
  once, however often the collection repeats it.
* The string that follows a trigger, its anchor, lies within all these windows. Phrases whose anchor occurs once hold nothing
  repeated. If all phrases with an anchor are the same one, all their windows are repeated. Only where an anchor stands
  in different phrases must windows be compared, once for each distinct phrase.

These phrases are put in order twice: by what stands before the trigger, read backwards, which orders the suffixes of the dictionary's
phrases, and by what follows it, which orders the suffixes of the parse. A window is some bytes before its trigger and the rest after
it, so its place in the order of the whole collection comes from both, and equal windows are neighbours there. Orders are built in blocks
of whole anchors, as equal windows share theirs.

The parse then carries the result from the dictionary to every place in the collection.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kartoteka.llm.tables import map_batches, staged
from kartoteka.llm.textscan import SpanHash, grouped_texts

#: Bytes of a repeated string.
WINDOW = 200
#: A window's trigger is the least of its first so many places.
REACH = 120
#: Bytes that the rolling hash of a place covers.
ROLL = 12
#: Bytes from a trigger that all its windows hold.
ANCHOR = WINDOW - REACH + 1

#: Phrases are put in order in blocks of about this many bytes of text.
BLOCK_BYTES = 1 << 24
#: An anchor with more distinct phrases than this would make a block of its own too large, so its windows are compared one by one by all tasks.
CROWD = 1 << 16

#: Texts are parsed in groups of about this many bytes, as every byte needs some dozens in memory.
GROUP_BYTES = 1 << 19


def least_places(hashes: np.ndarray, reach: int) -> np.ndarray:
    """For each place with ``reach`` places from it on, the place of the least hash among these, the last one if equal.

    Minima over blocks from both sides give those over any ``reach`` places in a row.
    """
    n = len(hashes) - reach + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    size = -(-len(hashes) // reach) * reach
    # The place takes the low bits, counted downwards, so that equal hashes are told apart by it.
    keys = np.full(size, np.iinfo(np.uint64).max)
    keys[: len(hashes)] = (hashes >> np.uint64(32) << np.uint64(32)) | (np.uint64(0xFFFFFFFF) - np.arange(len(hashes), dtype=np.uint64))
    blocks = keys.reshape(-1, reach)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:n], ahead[reach - 1: reach - 1 + n])
    return (np.uint64(0xFFFFFFFF) - (least & np.uint64(0xFFFFFFFF))).astype(np.int64)


def phrases(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and, for each of a text's phrases, its span, anchor and phrase fingerprints.

    A span is the first window's start, the number of further windows and the way from the first start to the trigger. The last two take 8 bits each.
    """
    for texts in grouped_texts(column, GROUP_BYTES):
        spans = SpanHash(texts.data)
        starts = np.arange(max(0, len(texts.data) - ROLL + 1))
        rolling = spans(starts, starts + ROLL)
        for row, (a, b) in enumerate(zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist(), strict=True)):
            if b - a < WINDOW:
                continue
            trigger = least_places(rolling[a: b - WINDOW + REACH], REACH) + a
            first = np.flatnonzero(np.diff(trigger, prepend=-1)) + a
            last = np.append(first[1:], a + len(trigger)) - 1
            at = trigger[first - a]
            span = (first - a) << 16 | (last - first) << 8 | (at - first)
            yield texts.first + row, np.stack([span, spans(at, at + ANCHOR).view(np.int64), spans(first, last + WINDOW).view(np.int64)])


def parse(docs: DataFrame) -> DataFrame:
    """All phrases of all texts: ``doc``, ``span``, ``anchor`` and ``phrase``."""
    schema = longs("doc", "span", "anchor", "phrase")

    def scan(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        keys = batch["doc"].to_numpy(zero_copy_only=False)
        for row, found in phrases(batch["text"]):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(found.shape[1], keys[row])), *map(pa.array, found)], names=schema.names)

    return map_batches(docs, joined_batches(scan), schema)


def longs(*names: str) -> T.StructType:
    return T.StructType([T.StructField(c, T.LongType()) for c in names])


def joined_batches(scan: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], rows: int = 1 << 17) -> Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]:
    """Join the small batches that ``scan`` makes to ones of about ``rows`` rows, so that few are held at a time."""

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for part in scan(batch):
            found.append(part)
            size += len(part)
            if size >= rows:
                yield from pa.Table.from_batches(found).combine_chunks().to_batches()
                found, size = [], 0
        if found:
            yield from pa.Table.from_batches(found).combine_chunks().to_batches()

    return run


def phrase_texts(wanted: DataFrame) -> DataFrame:
    """``span``, ``anchor``, ``phrase`` and ``content`` of the wanted phrases, cut from their texts."""
    schema = T.StructType([*longs("span", "anchor", "phrase"), T.StructField("content", T.BinaryType())])

    def scan(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for text, own in zip(batch["text"], batch["wanted"], strict=True):
            data = text.as_buffer()
            columns = own.values.flatten()
            span = columns[0].to_numpy()
            first = span >> 16
            ends = first + (span >> 8 & 255) + WINDOW
            content = [data[a:b].to_pybytes() for a, b in zip(first.tolist(), ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(content, pa.binary())], names=schema.names)

    return map_batches(wanted, joined_batches(scan, 1 << 14), schema)


class Order:
    """Strings of equal width in order, with the number of bytes that each shares with the one before it."""

    def __init__(self, strings: np.ndarray):
        n, width = strings.shape
        self.order = np.argsort(np.ascontiguousarray(strings).view(f"S{width}").ravel())
        strings = strings[self.order]
        apart = strings[1:] != strings[:-1]
        self.common = np.zeros(n, np.int64)
        self.common[1:] = np.where(apart.any(axis=1), apart.argmax(axis=1), width)

    def classes(self, depth: int) -> np.ndarray:
        """A number for each string that those with the same first ``depth`` bytes share."""
        out = np.empty(len(self.order), np.int64)
        out[self.order] = np.cumsum(self.common < depth)
        return out


def repeated_in_block(span: np.ndarray, content: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that several phrases of a block hold: index of the phrase, first and last window."""
    offsets = np.frombuffer(content.buffers()[1], np.int64)[content.offset: content.offset + len(content) + 1]
    # Bytes beyond a phrase's own are never part of its windows, so it doesn't matter what they are.
    data = np.concatenate([np.zeros(REACH, np.uint8), np.frombuffer(content.buffers()[2], np.uint8), np.zeros(WINDOW, np.uint8)])
    further, ahead = span >> 8 & 255, span & 255
    trigger = offsets[:-1] + ahead + REACH
    around = np.lib.stride_tricks.sliding_window_view(data, REACH - 1 + WINDOW)[trigger - REACH + 1]
    before, after = Order(around[:, REACH - 2:: -1]), Order(around[:, REACH - 1:])
    repeated = np.zeros((len(span), REACH + 1), np.int8)
    for left in range(REACH):
        own = np.flatnonzero((left <= ahead) & (ahead - left <= further))
        place = before.classes(left)[own] << 32 | after.classes(WINDOW - left)[own]
        order = np.argsort(place)
        same = np.flatnonzero(place[order[1:]] == place[order[:-1]])
        found = own[np.concatenate([order[same], order[same + 1]])]
        repeated[found, ahead[found] - left] = 1
    change = np.diff(repeated, axis=1, prepend=0)
    phrase, first = np.nonzero(change == 1)
    return phrase, first, np.nonzero(change == -1)[1] - 1


def ordered_windows(dictionary: DataFrame) -> DataFrame:
    """``phrase``, ``from`` and ``to`` of the runs of windows that also stand in another phrase, by the order of all windows."""
    schema = longs("phrase", "from", "to")

    def compare(block: pa.Table) -> Iterator[pa.RecordBatch]:
        block = block.combine_chunks()
        if len(block):
            phrase, first, last = repeated_in_block(block["span"].to_numpy(), block["content"].chunk(0).cast(pa.large_binary()))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (block["phrase"].to_numpy()[phrase], first, last)], names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            part = pa.Table.from_batches([batch])
            held = part if held is None else pa.concat_tables([held, part])
            if held.nbytes >= BLOCK_BYTES:
                anchors = held["anchor"].to_numpy()
                whole = int(np.searchsorted(anchors, anchors[-1]))
                yield from compare(held[:whole])
                held = held[whole:]
        if held is not None:
            yield from compare(held)

    return dictionary.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, schema)


def crowded_windows(dictionary: DataFrame) -> DataFrame:
    """The same for anchors with too many phrases for a block: fingerprints of all windows are counted by all tasks."""
    schema = longs("phrase", "from", "window")

    def scan(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for phrase, span, content in zip(batch["phrase"].to_pylist(), batch["span"].to_pylist(), batch["content"], strict=True):
            at = np.arange((span >> 8 & 255) + 1)
            found = SpanHash(np.frombuffer(content.as_buffer(), np.uint8))(at, at + WINDOW).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), phrase)), pa.array(at), pa.array(found)], names=schema.names)

    windows = map_batches(dictionary, joined_batches(scan), schema)
    # A phrase holds no window twice, so a window that is found twice here stands in different phrases.
    shared = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    return windows.join(shared, "window").select("phrase", "from", F.col("from").alias("to"))


def repeated_windows(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``doc`` and ``runs``: first and last start of successive repeated windows, for every text that has any."""
    parsed = parse(docs)
    # Counts are tables of their own, as joins can split an anchor or phrase with very many places only beside a table.
    anchors = staged(parsed.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("phrase") < F.max("phrase")).alias("mixed"))
                     .where("n > 1").select("anchor", "mixed"), "repeated-anchors")
    known = staged(parsed.join(anchors, "anchor").select("doc", "span", "phrase", F.when(F.col("mixed"), F.col("anchor")).alias("anchor")), "repeated-phrases")
    mixed = known.where("anchor IS NOT NULL")
    counted = staged(mixed.groupBy("phrase").agg(F.min(F.struct("doc", "span", "anchor")).alias("at"), F.count("*").alias("n")), "distinct-phrases")
    wanted = counted.select("phrase", "at.*").groupBy("doc").agg(F.collect_list(F.struct("span", "anchor", "phrase")).alias("wanted"))
    dictionary = staged(phrase_texts(docs.join(wanted, "doc").select("text", "wanted")), "phrase-dictionary")
    crowded = dictionary.groupBy("anchor").count().where(F.col("count") > crowd).select("anchor")
    shared = ordered_windows(dictionary.join(crowded, "anchor", "left_anti")).unionByName(crowded_windows(dictionary.join(crowded, "anchor", "left_semi")))
    first, last = F.expr("shiftright(span, 16)"), F.expr("shiftright(span, 16) + (shiftright(span, 8) & 255)")
    whole = known.where("anchor IS NULL").unionByName(mixed.join(counted.where("n > 1").select("phrase"), "phrase", "left_semi"))
    partly = mixed.join(counted.where("n = 1").select("phrase"), "phrase", "left_semi").join(shared, "phrase")
    runs = whole.select("doc", first.alias("first"), last.alias("last")).unionByName(
        partly.select("doc", (first + F.col("from")).alias("first"), (first + F.col("to")).alias("last")))
    # Repeated rows share their key, and so their runs.
    return runs.groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("runs"))


def without_repeats(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Every row of ``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes of its text.

    A byte goes if any string of 200 bytes that covers it also starts anywhere else, in the same text too. Texts are
    UTF-8 bytes as given, NULL is empty, and no string crosses texts. ``n_spans`` counts the removed stretches. Repeated
    rows are different texts with equal content, so they lose all but short texts.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("doc"))
    runs = repeated_windows(keyed.select("doc", "text"), crowd)
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")), T.StructField("kept", T.BinaryType())])

    def scan(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows = []
        for text, own in zip(batch["text"], batch["runs"], strict=True):
            data = np.frombuffer(text.as_py().encode(), np.uint8)
            change = np.zeros(len(data) + 1, np.int32)
            if own.is_valid:
                first, last = (c.to_numpy() for c in own.values.flatten())
                np.add.at(change, first, 1)
                np.add.at(change, last + WINDOW, -1)
            gone = np.cumsum(change[:-1]) > 0
            rows.append((len(data), int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)), data[~gone].tobytes()))
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())], names=schema.names)

    return map_batches(keyed.join(runs, "doc", "left").select("doc_id", "text", "runs"), scan, schema)


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document is repeated elsewhere, with a digest of what remains."""
    found = without_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
