"""Mix sources to target weights, each cut at its exact word budget."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kartoteka.llm.tables import staged

WORD = r"[^\x20\x09-\x0D]+"
#: A source is dealt into slices of about so many rows.
SLICE_ROWS = 20_000


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def random_key() -> Column:
    """What a source's documents are ordered by; it depends only on the document."""
    return F.xxhash64("doc_id", "text")


def words_taken(rest: str) -> Column:
    """What the last pass takes of a document when it may still take ``rest`` words."""
    return F.greatest(F.lit(0), F.least("size", rest)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    The sources, by name and the unnamed one last, take the weights in turn and divide ``share`` times the total
    size. A target stops at ``most`` times its source; what is over goes to the others by weight. The targets are therefore
    the smaller of that limit and one common level times the weight. Sorted by the level at which a source is full,
    the common level follows from two running sums.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighed = sizes.withColumn("place", place).withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.col("place") - 1) % len(weights) + 1).cast("int")))
    limit, by_level = F.col("source_size") * most, Window.orderBy("full_at", "place")
    level = (F.sum("source_size").over(Window.partitionBy()) * share - F.coalesce(F.sum(limit).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))) / F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("full_at", limit / F.col("weight")).withColumn("level", level)
    common = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(Window.partitionBy())
    return levels.withColumn("common", common).select("source", "source_size", F.least(limit, F.coalesce(F.col("common") * F.col("weight"), limit)).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """How many words of each document the mix takes: ``doc_id``, ``source``, ``size``, ``source_size``,
    ``target`` and ``taken``, with the whole ``passes`` and the words of the ``last_pass`` that make it up. ``place`` says where the
    document stands in its source's order, and how many words (``rest``) the last pass may still take from there.

    ``size`` counts the words of the whole text (0 for NULL). Each source's documents stand in a random order that depends
    only on the document. The mix takes as many whole passes over them as the target holds, then the words up to the
    exact rest, so that at most one document of a source is cut. Repeated rows count each for themselves.

    A source is dealt by its random keys into slices of about ``slice_rows`` rows, so a source of any size spreads
    over many tasks: running sums over the slices' totals, then within each slice, give every document its place.
    """
    sized = staged(docs.select("doc_id", "source", word_count("text").alias("size"), random_key().alias("key")), "mixture")
    slices = max(1, sized.count() // slice_rows)
    sized = sized.withColumn("slice", F.pmod("key", F.lit(slices)))
    totals = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(totals.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, share, most)
    before_slice = F.sum("slice_size").over(Window.partitionBy("source").orderBy("slice")) - F.col("slice_size")
    places = totals.withColumn("before_slice", before_slice).alias("p").join(targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source"))).select("p.source", "p.slice", "before_slice", "source_size", "target")
    within = Window.partitionBy("source", "slice").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = sized.withColumn("before", F.sum("size").over(within) - F.col("size")).alias("d").join(
        places.alias("p"), (F.col("d.slice") == F.col("p.slice")) & F.col("d.source").eqNullSafe(F.col("p.source")))
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    rest = F.col("budget") - F.col("passes") * F.col("source_size") - F.col("before_slice") - F.col("before")
    place = F.struct(F.lit(slices).cast("long").alias("slices"), F.col("d.slice").alias("slice"), "key", F.col("rest"))
    return (placed.withColumn("budget", budget).withColumn("passes", passes).withColumn("rest", rest).withColumn("last", words_taken("rest"))
            .select("doc_id", "d.source", "size", "source_size", "target", (F.col("passes") * F.col("size") + F.col("last")).alias("taken"), "passes", F.col("last").alias("last_pass"), place.alias("place")))


def first_words(text: Column, n: Column) -> Column:
    """The first ``n`` words of a text, joined by single spaces."""
    return F.array_join(F.slice(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != ""), F.lit(1), n.cast("int")), " ")


def mixed_documents(docs: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """The mix itself: every document as often as the mix takes it, the one at a source's cut shortened to its first words.

    The last pass over a source ends at one place of its order. All documents are held against that place where they are read,
    so no texts are copied to a table in between or shuffled, except those that stand at the place itself.
    """
    last = F.max(F.when(F.col("last_pass") > 0, F.col("place")))
    ends = staged(mix_sources(docs, slice_rows=slice_rows).groupBy("source", "passes").agg(last.alias("end")), "mixture-ends")
    key, row = random_key(), F.struct(*docs.columns).alias("row")
    rows = docs.where(F.col("text").rlike(WORD)).select("doc_id", "source", "text", key.alias("key"), row).alias("d").join(
        F.broadcast(ends.alias("e")), F.col("d.source").eqNullSafe(F.col("e.source"))).drop(F.col("e.source"))
    # Where no words are left for a last pass, the end is made of NULLs, which stand before every place.
    place, end = F.struct(F.pmod("key", "end.slices").alias("slice"), "key"), F.struct("end.slice", "end.key")
    at_end, times = place == end, F.col("passes") + (place < end).cast("long")
    whole = rows.where(~at_end).withColumn("times", times).where("times > 0").withColumn("turn", F.explode(F.sequence(F.lit(1).cast("long"), "times"))).select("row.*")

    # Repeated rows stand at one place, so the words left there are dealt out among them.
    before = F.sum("size").over(Window.partitionBy("source").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    ending = rows.where(at_end).withColumn("size", word_count("text")).withColumn("rest", F.col("end.rest") - before).withColumn("last_pass", words_taken("rest"))
    times = F.col("passes") + (F.col("last_pass") > 0).cast("long")
    turns = ending.withColumn("times", times).where("times > 0").withColumn("turn", F.explode(F.sequence(F.lit(1).cast("long"), "times")))
    cut = (F.col("turn") > F.col("passes")) & (F.col("last_pass") < F.col("size"))
    own = {c: F.col("row")[c] for c in docs.columns}
    changed = {"text": first_words(own["text"], F.col("last_pass"))}
    if "n_chars" in own:
        changed["n_chars"] = F.char_length(changed["text"]).cast(docs.schema["n_chars"].dataType)
    return whole.unionByName(turns.select(*(F.when(cut, changed[c]).otherwise(x).alias(c) if c in changed else x.alias(c) for c, x in own.items())))


def document_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Decide how many words of each document a weighted mix of all sources takes."""
    return mix_sources(spark.read.parquet(f"{tables}/documents.parquet")).drop("source", "passes", "last_pass", "place")
