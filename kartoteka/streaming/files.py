"""Export files that keep arriving: their objects as records, and one structure profile of all of them.

A Structured Streaming query reads new files as text and cuts them into objects like the batch reader. The checkpoint holds which files are done. Each
batch appends rows that carry their file, so a batch that is repeated after a failure repeats rows, and readers take each of them once.

The profile keeps sums, maxima and HyperLogLog sketches for each file and field. All of them can be merged, so new files are added without reading earlier
ones again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.export import FIELD_TYPE, parse_objects
from ..sources.export_files import DELIMITER, cut_objects
from ..sources.splits import file_pieces

RECORD_SCHEMA = f"file string, position bigint, model string, pk string, fields array<{FIELD_TYPE}>, corrupt string"
PROFILE_SCHEMA = "file string, model string, name string, is_field boolean, objects bigint, nulls bigint, max_length int, sketch binary"
#: Binary logarithm of a sketch's size. Estimates are within 2 % nearly always, and counts of up to some hundred values are kept as they are.
SKETCH_SIZE = 14

# One row for each field of an object: whether it is the first one of its name, and the first one that is NULL.
_FIELDS_SQL = """
inline(transform(fields, (f, i) -> named_struct(
    'name', f.name, 'text', CASE WHEN f.refs IS NOT NULL THEN array_join(f.refs, ',') ELSE f.value END,
    'first', NOT exists(slice(fields, 1, i), g -> g.name <=> f.name),
    'first_null', f.is_null AND NOT exists(slice(fields, 1, i), g -> g.name <=> f.name AND g.is_null))))
"""


def start_file_stream(spark: SparkSession, landing: str, checkpoint: str, take: Callable[[DataFrame], None], files_per_batch: int = 10) -> StreamingQuery:
    """Give the objects of new export files to ``take``, some files at a time, until all that have landed are done."""
    text = spark.readStream.option("lineSep", DELIMITER).option("maxFilesPerTrigger", files_per_batch).text(landing)
    stream = file_pieces(text).writeStream.foreachBatch(lambda pieces, _: take(parse_objects(cut_objects(pieces))))
    return stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_export_files(spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int = 10) -> DataFrame:
    """Append the records of all new files to ``table`` and return the records of all files so far."""

    def take(records: DataFrame) -> None:
        records.select("file", "position", "model", "pk", "fields", "corrupt").write.mode("append").parquet(table)

    _finish(start_file_stream(spark, landing, checkpoint, take, files_per_batch))
    return read_once(spark, table, RECORD_SCHEMA, ["file", "position"])


def read_once(spark: SparkSession, table: str, schema: str, key: list[str]) -> DataFrame:
    """The rows of a table that a stream appends to, each once; none where nothing has been written yet."""
    rows = spark.read.schema(schema).option("ignoreMissingFiles", "true").parquet(table)
    return rows.dropDuplicates(key)


def file_profiles(records: DataFrame) -> DataFrame:
    """Statistics of each file that can be merged: one row for each model, and one for each of its fields."""
    objects = records.where("corrupt IS NULL")
    models = objects.groupBy("file", "model").agg(F.count(F.lit(1)).alias("objects")).withColumn("is_field", F.lit(False))
    # Sketches leave out empty texts, but not their hash.
    value = F.when(F.col("text").isNotNull(), F.xxhash64("text"))
    fields = (objects.select("file", "model", F.expr(_FIELDS_SQL)).groupBy("file", "model", "name")
              .agg(F.count_if("first").alias("objects"), F.count_if("first_null").alias("nulls"), F.max(F.char_length("text")).cast("int").alias("max_length"),
                   F.hll_sketch_agg(value, F.lit(SKETCH_SIZE)).alias("sketch")).withColumn("is_field", F.lit(True)))
    return fields.unionByName(models, allowMissingColumns=True).select("file", "model", "name", "is_field", "objects", "nulls", "max_length", "sketch")


def merged_profile(profiles: DataFrame) -> DataFrame:
    """One row for each model and field name of all files: how often it occurs, is NULL, its longest value and number of distinct values."""
    models = profiles.where("not is_field").groupBy(F.col("model").alias("of_model")).agg(F.sum("objects").alias("objects"))
    fields = profiles.where("is_field").groupBy("model", "name").agg(
        F.sum("objects").alias("occurrences"), F.sum("nulls").alias("nulls"), F.count(F.lit(1)).alias("files"), F.max("max_length").alias("max_length"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("distinct_estimate"))
    return fields.join(models, F.col("model") == F.col("of_model")).select("model", "name", "objects", "occurrences", "nulls", "files", "max_length", "distinct_estimate")


def update_profile(spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int = 10) -> DataFrame:
    """Add the profiles of all new files to ``table`` and return the profile of all files so far."""

    def take(records: DataFrame) -> None:
        file_profiles(records).write.mode("append").parquet(table)

    _finish(start_file_stream(spark, landing, checkpoint, take, files_per_batch))
    return merged_profile(read_once(spark, table, PROFILE_SCHEMA, ["file", "model", "name", "is_field"]))
