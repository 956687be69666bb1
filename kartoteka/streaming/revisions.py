"""The current visit table, kept up to date while re-exported visit versions keep arriving.

Each batch appends the latest version that it holds of each visit. Readers take the latest one of each visit over all batches, so versions may arrive in any
order, and a batch that is repeated after a failure changes nothing. ``compact`` writes the current versions to a table of their own, from which a new
stream can go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators.versions import latest_per_key

VISIT_SCHEMA = ("id bigint, patient bigint, doctor bigint, office bigint, created string, date string, "
                "timeFrom string, timeTo string, state string, visit_kind string, reception_mode_choice string, "
                "interview string, examination string, recommendation string, note string, visittype string, "
                "last_revision string, recognition_description string")


def add_versions(versions: DataFrame, table: str) -> None:
    """Append the latest version of each visit in a batch."""
    latest_per_key(versions, "id").write.mode("append").parquet(table)


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The current visit table: the latest version of each visit that any batch brought."""
    return latest_per_key(spark.read.schema(VISIT_SCHEMA).parquet(table), "id")


def compact(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Write only the current versions to the new table ``path``, where superseded ones have piled up; streams can then append there."""
    read_current(spark, table).write.parquet(path)
    return spark.read.schema(VISIT_SCHEMA).parquet(path)


def start_revision_stream(spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int = 1) -> StreamingQuery:
    """Stream visit rows landing as Parquet files into the table; stops once all files are taken."""
    rows = spark.readStream.schema(VISIT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    return (rows.writeStream.foreachBatch(lambda versions, _: add_versions(versions, table))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def run_revision_stream(spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    query = start_revision_stream(spark, landing, table, checkpoint, files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_current(spark, table)
