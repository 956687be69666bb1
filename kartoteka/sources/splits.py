"""Records of large text files that may cross lines and splits, read by many tasks.

Spark cuts a file into splits and each split into pieces at a delimiter. Whether a piece begins a record depends on all text before it, such as the
objects or quotes that are still open. So each piece has a ``step``, by which it changes that level:

1. Each split adds up its steps. A running sum over the splits of a file tells the level at which each split starts.
2. A piece that can begin a record and stands at level 0 does so. The record takes all pieces up to the next one.
3. A record that crosses splits comes in parts, two for each split at most, which are put together.

Only the parts of step 3 and one row for each split are shuffled, not the text. The text is read three times, which costs little beside parsing it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ARROW = pa.schema([("file", pa.string()), ("position", pa.int64()), ("file_start", pa.int64()), ("split", pa.int64()), ("begins", pa.bool_()), ("ends", pa.bool_()), ("text", pa.string())])
_SCHEMA = "file string, position bigint, file_start bigint, split bigint, begins boolean, ends boolean, text string"


def file_pieces(text: DataFrame) -> DataFrame:
    """``file``, ``block`` (where the split starts) and ``value`` of each piece of files read as text."""
    return text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")


def _split_starts(pieces: DataFrame, modulo: int) -> DataFrame:
    """For each split: the ``level`` at its start, the pieces before it in all files (``split``) and before its file, and the level at which the file ends.

    There is one row for each split, so all of them fit into one task and into a broadcast.
    """
    def level(total: F.Column) -> F.Column:
        return F.pmod(total, F.lit(modulo)) if modulo else total

    totals = pieces.groupBy("file", "block").agg(F.sum("step").alias("step"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    in_all = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("file", "block", level(F.coalesce(F.sum("step").over(earlier), F.lit(0))).alias("level"),
                           F.coalesce(F.sum("n").over(in_all), F.lit(0)).alias("split"), level(F.sum("step").over(Window.partitionBy("file"))).alias("left_open"))
    return starts.withColumn("file_start", F.min("split").over(Window.partitionBy("file")))


class _Cutter:
    """Gathers the pieces of one split, in order, into records and parts of records."""

    def __init__(self, first: dict, delimiter: str, modulo: int):
        self.file, self.file_start, self.split, self.level = first["file"], first["file_start"], first["split"], first["level"]
        self.at, self.delimiter, self.modulo = self.split, delimiter, modulo
        # Text at level 0 before the first record belongs to none.
        self.inside, self.begins, self.position, self.held = self.level != 0, False, None, []

    def rest(self) -> pa.RecordBatch:
        """The record or part that the pieces held so far make up."""
        row = [self.file, self.position, self.file_start, self.split, self.begins, self.level == 0, self.delimiter.join(self.held)]
        rows = [dict(zip(_ARROW.names, row, strict=True))] if self.inside and self.held else []
        return pa.RecordBatch.from_pylist(rows, schema=_ARROW)

    def add(self, values: pa.Array, opens: np.ndarray, steps: np.ndarray) -> Iterator[pa.RecordBatch]:
        after = self.level + np.cumsum(steps)
        before = after - steps
        if self.modulo:
            after, before = after % self.modulo, before % self.modulo
        first = np.flatnonzero(opens & (before == 0))
        if not len(first):
            self.held += values.to_pylist()
        else:
            self.held += values.slice(0, first[0]).to_pylist()
            self.level = 0
            yield self.rest()
            joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(first, pa.int32()), values), self.delimiter).cast(pa.string())
            n, yes = len(joined), pa.array([True] * len(joined), pa.bool_())
            same = [pa.array(np.full(n, v), pa.int64()) for v in (self.file_start, self.split)]
            yield pa.RecordBatch.from_arrays([pa.array([self.file] * n, pa.string()), pa.array(self.at + first[:-1], pa.int64()), *same, yes, yes, joined], schema=_ARROW)
            self.inside, self.begins, self.position, self.held = True, True, int(self.at + first[-1]), values.slice(first[-1]).to_pylist()
        self.level, self.at = int(after[-1]), self.at + len(values)


def _cutting(delimiter: str, modulo: int, fault: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = None
        for batch in batches:
            splits = batch["split"].to_numpy()
            borders = [*np.flatnonzero(np.diff(splits, prepend=-1)).tolist(), len(batch)]
            for a, b in zip(borders, borders[1:], strict=False):
                own = batch.slice(a, b - a)
                if cutter is None or cutter.split != splits[a]:
                    if cutter:
                        yield cutter.rest()
                    first = own.drop_columns("value").slice(0, 1).to_pylist()[0]
                    if first["left_open"]:
                        raise ValueError(f"{first['file']} is not well-formed: {fault}")
                    cutter = _Cutter(first, delimiter, modulo)
                yield from cutter.add(own["value"], own["opens"].to_numpy(zero_copy_only=False), own["step"].to_numpy())
        if cutter:
            yield cutter.rest()

    return cut


def joined_records(pieces: DataFrame, delimiter: str, fault: str, modulo: int = 0) -> DataFrame:
    """``file``, ``position`` and ``text`` of every record, and ``file_start``, the position at which its file starts.

    ``pieces`` has ``file``, ``block`` and ``value``, ``opens`` where a piece can begin a record, and its ``step``. With ``modulo``, levels that many
    steps apart are one. A file that doesn't end at level 0 ends the job with an error that names it and its ``fault``. Positions rise within
    a file and from file to file.
    """
    starts = F.broadcast(_split_starts(pieces, modulo))
    ordered = pieces.withColumn("step", F.col("step").cast("bigint")).join(starts, ["file", "block"])
    cut = ordered.select("file", "value", "opens", "step", "level", "split", "left_open", "file_start").mapInArrow(_cutting(delimiter, modulo, fault), _SCHEMA)
    whole = F.col("begins") & F.col("ends")
    number = F.sum(F.col("begins").cast("int")).over(Window.partitionBy("file").orderBy("split", "begins"))
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("split", "text"))), lambda part: part["text"]), delimiter)
    parts = cut.where(~whole).withColumn("number", number).groupBy("file", "file_start", "number").agg(F.min("position").alias("position"), text.alias("text"))
    columns = ["file", "file_start", "position", "text"]
    return cut.where(whole).select(columns).unionByName(parts.select(columns))
