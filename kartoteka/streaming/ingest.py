"""Incremental ingest: stage export objects as new export files land, in bounded batches.

The landing folder receives files of export rows (object_id, source_file, xml). A Structured Streaming query
reads at most ``files_per_batch`` new files per micro-batch, parses them like the batch ingest and appends
the records to a Parquet file sink. The checkpoint records which files each batch took and the sink's own log
records which batches were committed, so a stopped job resumes where it left off and no file is read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..plans.export_jobs import RECORD_COLUMNS
from ..sources.export import parse_objects

OBJECT_SCHEMA = "object_id bigint, source_file string, xml string"


def start_export_ingest(spark: SparkSession, landing: str, sink: str, checkpoint: str, files_per_batch: int = 1,
                        available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream. With ``available_now`` it processes every file present, then stops."""
    objects = (spark.readStream.schema(OBJECT_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
               .parquet(landing))
    records = parse_objects(objects).select(*RECORD_COLUMNS)
    writer = (records.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_export_ingest(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                      files_per_batch: int = 1) -> DataFrame:
    """Process every landed file not yet ingested, then return the staged records table."""
    query = start_export_ingest(spark, landing, sink, checkpoint, files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(sink)
