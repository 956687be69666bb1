"""Near duplicates: documents whose sets of word shingles have a Jaccard similarity of 0.8 or more.

A grouped prefix join. All shingles have one global order. Two similar sets must share some of their first shingles, so
only documents that share enough of these can be linked. Documents with the same prefix and size form one group and are
filtered as one; the members of what is left are compared by their whole sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kartoteka.llm.components import connected_components
from kartoteka.llm.tables import map_batches, staged
from kartoteka.llm.textscan import LOWER, grouped_texts, shingle_hashes, word_hashes, word_spans

SHINGLE = 5
#: The least similarity, in hundredths.
PERCENT = 80
#: Similar sets must share one more of their first shingles for every so many that they have.
SIZE_STEP = 20
#: Up to so many candidate rows are sent to every task that reads texts. More are joined by a shuffle of the texts.
BROADCAST_ROWS = 1_000_000
#: A task compares this many sets at once. More candidates that meet are compared in blocks.
BLOCK_SETS = 4000
#: About so many shingles are searched at once for those that several groups have.
PART_SHINGLES = 1 << 20
SHARED = T.StructType([T.StructField(c, T.LongType()) for c in ("token", "prefix_group", "n")])


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingles in their global order, the order of their hashes."""
    for texts in grouped_texts(column):
        data = LOWER[texts.data]
        starts, ends, rows = word_spans(data, texts.offsets)
        hashes, first = shingle_hashes(word_hashes(data, starts, ends), rows, SHINGLE)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            yield np.unique(hashes[a:b])


def shared_least(n: int) -> int:
    """How many of its first shingles a set of ``n`` has in common with any similar set that isn't smaller."""
    return 1 + n // SIZE_STEP


def prefix_length(n: int) -> int:
    """A similar set lacks at most a fifth of these shingles, so ``shared_least`` common ones are among the first so many."""
    return min(n, n - -(-n * PERCENT // 100) + shared_least(n))


def prefixes(docs: DataFrame) -> DataFrame:
    """Each document's set size ``n``, ``digest`` of the set, packed ``prefix`` and ``prefix_group``, which equal prefixes of equally large sets have in common."""
    schema = T.StructType([docs.schema["doc_id"], T.StructField("n", T.LongType()), T.StructField("digest", T.BinaryType()), T.StructField("prefix_group", T.LongType()),
                           T.StructField("prefix", T.BinaryType())])

    def scan(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes, digests, groups, firsts = [], [], [], []
        for own in shingle_sets(batch["text"]):
            first = own[: prefix_length(len(own))].tobytes()
            sizes.append(len(own))
            digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
            groups.append(int.from_bytes(hashlib.blake2b(first + len(own).to_bytes(8), digest_size=8).digest(), signed=True))
            firsts.append(first)
        columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(groups, pa.int64()), pa.array(firsts, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return map_batches(docs.select("doc_id", "text"), scan, schema)


def packed_shingles(groups: DataFrame, parts: int) -> DataFrame:
    """The shingles of all prefixes, dealt to ``parts``: a row for each batch and part instead of one for each shingle.

    Two groups with a shingle go to the part that looks for it. Any others in the same batch are ``known`` to share it and are dealt out evenly,
    so no part gets all groups with a very common shingle.
    """
    schema = T.StructType([T.StructField("part", T.LongType()), T.StructField("known", T.BooleanType()), *(T.StructField(c, T.BinaryType()) for c in SHARED.names)])

    def pack(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokens = np.frombuffer(b"".join(batch["prefix"].to_pylist()), np.uint64)
        if not len(tokens):
            return
        counts = pc.binary_length(batch["prefix"]).to_numpy() // 8
        group, n = (np.repeat(batch[c].to_numpy(), counts) for c in ("prefix_group", "n"))
        order = np.argsort(tokens)
        known = np.zeros(len(tokens), bool)
        known[order[2:]] = tokens[order[2:]] == tokens[order[:-2]]
        bins = 2 * (np.where(known, group.view(np.uint64), tokens) % np.uint64(parts)).astype(np.int64) + known
        order = np.argsort(bins, kind="stable")
        starts = np.flatnonzero(np.diff(bins[order], prepend=-1))
        ends = [*starts[1:].tolist(), len(order)]
        packed = [pa.array([c[a:b].tobytes() for a, b in zip(starts.tolist(), ends, strict=True)], pa.binary()) for c in (tokens[order], group[order], n[order])]
        own = bins[order[starts]]
        yield pa.RecordBatch.from_arrays([pa.array(own // 2), pa.array(own % 2 == 1), *packed], names=schema.names)

    return map_batches(groups.select("prefix_group", "n", "prefix"), pack, schema)


def find_shared(table: pa.Table) -> pa.Table:
    """The shingles of one part that several groups have, with these groups."""
    tokens, group, n = (np.frombuffer(b"".join(table[c].to_pylist()), np.int64) for c in SHARED.names)
    shared = np.repeat(table["known"].to_numpy(), pc.binary_length(table["token"]).to_numpy() // 8)
    order = np.argsort(tokens)
    same = np.flatnonzero(tokens[order[1:]] == tokens[order[:-1]])
    shared[order[same]] = shared[order[same + 1]] = True
    return pa.table([pa.array(c[shared]) for c in (tokens, group, n)], names=SHARED.names)


def shared_shingles(prints: DataFrame) -> DataFrame:
    """``token``, ``prefix_group`` and ``n`` for each shingle of a prefix that another group has too."""
    groups = prints.where("n > 0").groupBy("prefix_group", "n").agg(F.first("prefix").alias("prefix"))
    # About a quarter of a set is its prefix.
    parts = 1 + (prints.agg(F.sum("n")).first()[0] or 0) // (4 * PART_SHINGLES)
    return packed_shingles(groups, parts).groupBy("part").applyInArrow(find_shared, SHARED)


def meeting_places(prints: DataFrame, passes: int = 2) -> DataFrame:
    """``prefix_group`` and ``place``: groups that can have similar members are together in one place at least.

    A token is shared if two groups have it. A group with too few shared tokens has no similar one and is dropped, which may leave
    others with too few; the second pass sees to most of those. The least group with a token names the place where all groups
    with that token meet, so near copies meet once and not for every token. As similar groups share several tokens, each can
    do without some of its own and they still meet: it stays away from the places that it has fewest tokens for, as long as
    these are less than half of what it must share. Tokens that are shared by chance rarely bring groups together then.
    """
    least = F.floor(F.ceil(F.col("n") * PERCENT / 100) / SIZE_STEP) + 1

    def with_enough(common: DataFrame) -> DataFrame:
        enough = common.groupBy("prefix_group", "n").agg(F.count("*").alias("shared")).where(F.col("shared") >= least).select("prefix_group")
        return common.join(enough, "prefix_group", "left_semi").select(SHARED.names)

    def with_places(tokens: DataFrame) -> DataFrame:
        shared = tokens.groupBy("token").agg(F.min("prefix_group").alias("place"), F.max("prefix_group").alias("last")).where("place < last").select("token", "place")
        return tokens.join(shared, "token")

    tokens = with_enough(staged(shared_shingles(prints), "shared-shingles"))
    for _ in range(passes - 1):
        tokens = with_enough(staged(with_places(tokens), "shared-shingles"))
    counts = with_places(tokens).groupBy("prefix_group", "n", "place").agg(F.count("*").alias("shared"))
    spare = F.sum("shared").over(Window.partitionBy("prefix_group").orderBy("shared", "place"))
    kept = counts.withColumn("spare", spare).where(2 * F.col("spare") > least - 1).select("prefix_group", "place")
    return staged(kept, "near-duplicates")


def linked_sets(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the number of a set that it is connected with through similar ones, the same for all of them.

    Spreads from one set to all similar ones not reached yet, so once a group of copies is found, it is not compared again.
    """
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    own = [codes[b - n: b] for b, n in zip(ends.tolist(), sizes.tolist(), strict=True)]
    label, held = np.arange(len(sets)), np.zeros(len(codes), bool)
    left = np.arange(len(sets))
    while len(left):
        seed, todo = left[0], [left[0]]
        left = left[1:]
        rest = np.concatenate([np.zeros(0, np.int64), *(own[k] for k in left)])
        while todo and len(left):
            k = todo.pop()
            held[own[k]] = True
            n = sizes[left]
            common = np.add.reduceat(held[rest], np.cumsum(n) - n, dtype=np.int64)
            held[own[k]] = False
            similar = 100 * common >= PERCENT * (sizes[k] + n - common)
            if similar.any():
                label[left[similar]] = seed
                todo += left[similar].tolist()
                rest, left = rest[np.repeat(~similar, n)], left[~similar]
    return label


def link_members(schema: T.StructType) -> Callable[[pa.Table], pa.Table]:
    """Compare all sets that meet in one place and link each with one that it is connected with."""

    def link(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].combine_chunks()
        label = linked_sets([np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()])
        moved = np.flatnonzero(label != np.arange(len(label)))
        return pa.table([ids.take(pa.array(moved)), ids.take(pa.array(label[moved]))], names=schema.names)

    return link


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the least id reachable through similar documents, for every row.

    A set holds the distinct runs of five words in lower case; a text of fewer words is one run. Texts without words, and
    NULL, are linked with nothing. Repeated rows belong together like all equal texts.

    Equal sets count once: their least id stands for them all. The others' sets are sent only to the places where their group
    meets others; a group of several sets that meets no other is a place of its own, as its members can be similar too.
    Where more than ``BLOCK_SETS`` meet, each pair of blocks is a place of its own.
    """
    prints = staged(prefixes(docs), "near-duplicates")
    classes = prints.where("n > 0").groupBy("n", "digest", "prefix_group").agg(F.min("doc_id").alias("first_id"))
    met_others = meeting_places(prints)
    alone = classes.groupBy("prefix_group").agg(F.count("*").alias("sets")).where("sets > 1").join(met_others, "prefix_group", "left_anti").select("prefix_group", F.col("prefix_group").alias("place"))
    places = staged(classes.join(met_others.unionByName(alone), "prefix_group").select(F.col("first_id").alias("doc_id"), "place"), "near-duplicates")
    blocks = places.groupBy("place").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("blocks")).where("blocks > 1")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1))
    dealt = places.join(blocks, "place", "left").fillna(1, ["blocks"]).withColumn("own", own).withColumn("other", other)
    met = dealt.groupBy("doc_id").agg(F.collect_list(F.struct("place", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))).alias("places"))
    if places.count() <= BROADCAST_ROWS:
        met = F.broadcast(met)
    edge = T.StructType([T.StructField(c, docs.schema["doc_id"].dataType) for c in ("a", "b")])
    found = with_sets(docs.select("doc_id", "text").join(met, "doc_id"))
    links = found.select("doc_id", "shingles", F.explode("places").alias("p")).groupBy("p.place", "p.i", "p.j").applyInArrow(link_members(edge), edge)
    merged = connected_components(links)
    members = prints.join(classes.select("digest", "n", "first_id"), ["digest", "n"], "left").join(merged, F.col("first_id") == F.col("node"), "left")
    return members.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "first_id", "doc_id").alias("component_id"))


def with_sets(rows: DataFrame) -> DataFrame:
    """Replace ``text`` by its packed ``shingles``."""
    schema = T.StructType([*(f for f in rows.schema if f.name != "text"), T.StructField("shingles", T.BinaryType())])

    def scan(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sets = pa.array([own.tobytes() for own in shingle_sets(batch["text"])], pa.binary())
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in schema.names[:-1]), sets], names=schema.names)

    return map_batches(rows, scan, schema)


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, the one with the least id. Rows without an id stay.

    Of rows that repeat an id and its text, one stays. Different texts under one id all stay.
    """
    others = near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    repeated = docs.groupBy("doc_id").agg(F.count("*").alias("rows")).where("doc_id IS NOT NULL AND rows > 1").select("doc_id")
    kept = docs.join(others, "doc_id", "left_anti")
    # Only rows that repeat an id are sorted out by their texts.
    once, again = kept.join(repeated, "doc_id", "left_anti"), kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return once.unionByName(again).select(docs.columns)


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Group a collection's near duplicates."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
