"""Writing tables, target CSV files, JSON lines, text reports and database tables.

Writers never replace an existing folder: every output goes to a new path chosen by the caller, so a rerun
cannot remove what another run left behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import sanitize_newlines
from ..session import run_folder

# Target files are UTF-8 and ';'-separated. Quotes are doubled inside quoted values, nothing is trimmed,
# and NULL and '' are both written as nothing.
TARGET_CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
TARGET_CSV_READ_OPTIONS = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    # The default here is the NUL character, which the reader would then drop from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_issues(issues: DataFrame, job: str) -> str:
    """Write what a job has to report to a table of its own, below ``issues`` and the job's name in the work folder."""
    return write_table(issues, run_folder(issues.sparkSession, f"issues/{job}"))


def write_target_csv(df: DataFrame, path: str, single_file: bool = False, one_line: bool = False) -> str:
    """Write a target table as ';'-separated UTF-8 CSV with a header line.

    Spark writes a folder of part files in parallel, each a complete CSV file with its own header line. Only where
    the caller asks for it with ``single_file`` are the rows gathered into one part. ``one_line`` turns line breaks in texts into
    spaces, for systems that read a record from each line.
    """
    if one_line:
        df = df.select([sanitize_newlines(f.name).alias(f.name) if f.dataType.typeName() == "string" else f.name for f in df.schema])
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**TARGET_CSV_OPTIONS).csv(path)
    return path


def read_target_csv(spark, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read.options(**TARGET_CSV_READ_OPTIONS)
    if schema:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_json_lines(df: DataFrame, json_col: str, path: str) -> str:
    """Write one JSON document per line, as already rendered in ``json_col``."""
    df.select(F.col(json_col).alias("value")).write.mode("errorifexists").text(path)
    return path


def write_text(df: DataFrame, line_col: str, path: str) -> str:
    df.select(F.col(line_col).alias("value")).write.mode("errorifexists").text(path)
    return path


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 10_000, properties: dict | None = None) -> None:
    """Create or replace a database table with the rows of ``df``, inserted in batches.

    ``truncate`` keeps an existing table definition and only deletes its rows, so a rerun replaces the
    earlier content instead of adding to it.
    """
    (df.write.format("jdbc").mode("overwrite")
     .option("url", url).option("dbtable", table)
     .option("batchsize", str(batch_size)).option("truncate", "true")
     .options(**(properties or {}))
     .save())


def read_jdbc(spark, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return (spark.read.format("jdbc").option("url", url).option("dbtable", table)
            .options(**(properties or {})).load())
