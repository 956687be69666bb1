"""Cutting whole XML export files into their objects, in parallel and whatever the order of attributes.

Files are cut after each ``<object``. Such a piece may be an object of the export, a key nested in a field, or an element that only begins alike, so
objects that are still open decide which pieces begin one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .splits import file_pieces, joined_records

DELIMITER = "<object"
# What follows the delimiter where it begins an object: attributes, or the end of the tag.
OPENS = r"\A(?:\s+[^\s<]|/?>)"
# A tag that closes itself. Values in quotes may hold any sign.
CLOSED_TAG = r"""\A(?:[^<>"'/]|/(?!>)|"[^"]*+"|'[^']*+')*+/>"""
CLOSES = r"</object\s*>"
ASIDE = r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>"


def cut_objects(pieces: DataFrame) -> DataFrame:
    """One row for each object directly below a file's root: ``object_id``, ``source_file``, ``xml``, and the whole ``file`` path with the ``position`` in it.

    ``object_id`` rises with the position in the file and differs between files read together. A file that opens more objects than it closes, or the other way round, ends
    the job with an error that names it. Comments and CDATA may hold ``</object>``, but not ``<object``.
    """
    tags = F.when(F.col("value").contains("<!"), F.regexp_replace("value", ASIDE, "")).otherwise(F.col("value"))
    opens = F.col("tags").rlike(OPENS)
    closed = (opens & F.col("tags").rlike(CLOSED_TAG)).cast("int") + F.regexp_count("tags", F.lit(CLOSES))
    steps = pieces.withColumn("tags", tags).withColumn("opens", opens).withColumn("step", opens.cast("int") - closed).drop("tags")
    objects = joined_records(steps, DELIMITER, "it doesn't close as many objects as it opens")
    # What stands between this object and the next one goes. A comment there may hold a closing tag too.
    ends = F.when(F.col("text").contains("-->"), F.regexp_extract("text", rf"(?s)\A.*{CLOSES}(?!(?:(?!<!--).)*-->)", 0)).otherwise(F.regexp_extract("text", rf"(?s)\A.*{CLOSES}", 0))
    own = F.when(F.col("text").rlike(CLOSED_TAG), F.regexp_extract("text", CLOSED_TAG, 0)).otherwise(ends)
    return objects.select(F.col("position").alias("object_id"), F.regexp_extract("file", r"[^/]*\z", 0).alias("source_file"), F.concat(F.lit(DELIMITER), own).alias("xml"),
                          "file", (F.col("position") - F.col("file_start")).alias("position"))


def read_export_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The objects of uncompressed UTF-8 export files, each file read by as many tasks as it has splits."""
    return cut_objects(file_pieces(spark.read.option("lineSep", DELIMITER).text(path)))
