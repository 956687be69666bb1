"""Staged per-model tables: Parquet tables named after the model, or delimited files loaded as text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import strip_ws
from .splits import file_pieces, joined_records


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """A staged table; naming the columns lets the Parquet scan read only those."""
    df = spark.read.parquet(f"{tables_dir}/{name}.parquet")
    return df.select(*columns) if columns else df


# A value in double quotes, in which a doubled quote stands for one, or any text up to the next separator. A record is
# such values between ';'. Both patterns begin with the character before, so that empty ones are found too.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_RECORD = rf"\n((?:{_QUOTED}|[^;\n])[^;\n]*(?:;(?:{_QUOTED})?[^;\n]*)*|(?:;(?:{_QUOTED})?[^;\n]*)+)"
_VALUE = rf"(?s);((?:{_QUOTED})?[^;]*)"


def _values(record: Column) -> Column:
    """The values of one record, without their quotes."""
    raw = F.regexp_extract_all(F.concat(F.lit(";"), record), F.lit(_VALUE), F.lit(1))
    return F.transform(raw, lambda v: F.when(v.rlike(rf"\A{_QUOTED}\z"), F.replace(v.substr(F.lit(2), F.char_length(v) - 2), F.lit('""'), F.lit('"')))
                       .otherwise(v))


def _chosen(columns: dict[str, str]) -> list[Column]:
    """The chosen columns of a record's ``_values``, which its file's ``_names`` locate."""

    def value(name: str, dtype: str) -> Column:
        text = F.nullif(F.get("_values", (F.array_position("_names", name) - 1).cast("int")), F.lit(""))
        if dtype != "string":
            text = F.when(text.rlike(r"\A\s*-?[0-9]+\s*\z"), strip_ws(text).try_cast(dtype))
        return text.alias(name)

    return [value(name, dtype) for name, dtype in columns.items()]


def scan_staged_files(files: DataFrame, model: str, columns: dict[str, str]) -> DataFrame:
    """One row per record of every file of ``model``, from a table holding whole files in ``content``.

    ``columns`` names the chosen columns and their types. Each file's first record says where they stand; those that a
    file lacks are NULL, as are empty values. Whole numbers may have white space around them; what isn't one is NULL. Values
    may span lines within quotes. A file is one value of the table here, so one task reads it; ``read_staged_files`` splits large files.
    """
    records = F.regexp_extract_all(F.concat(F.lit("\n"), F.col("content")), F.lit(_RECORD), F.lit(1))
    cut = files.where(F.col("model") == model).select(records.alias("_records"))
    rows = (cut.select(_values(F.get("_records", F.lit(0))).alias("_names"), F.posexplode("_records").alias("_at", "_record"))
            .where("_at > 0").select("_names", F.explode(F.array(_values(F.col("_record")))).alias("_values")))
    # The values come out of a one-element generator, so that filters on them don't cut each record again.
    return rows.select(_chosen(columns))


def read_staged_files(spark: SparkSession, path: str | list[str], columns: dict[str, str]) -> DataFrame:
    """The same rows as ``scan_staged_files``, from files at ``path``, each read by as many tasks as it has splits.

    A line begins a record if an even number of quotes stands before it in the file. Quotes must stand in pairs then, as they do where all values
    with quotes are quoted; a file that ends within quotes ends the job with an error. The first line holds the names.
    """
    lines = file_pieces(spark.read.option("lineSep", "\n").text(path)).withColumn("line", F.monotonically_increasing_id())
    quotes = F.char_length("value") - F.char_length(F.replace("value", F.lit('"'), F.lit("")))
    pieces = lines.select("file", "block", "value", F.lit(True).alias("opens"), (quotes % 2).alias("step"))
    heads = lines.where("block = 0").groupBy("file").agg(F.min_by("value", "line").alias("head")).select("file", _values(F.ltrim("head", F.lit("\ufeff"))).alias("_names"))
    records = joined_records(pieces, "\n", "it ends within quotes", modulo=2).where("position > file_start AND text <> ''")
    # One row for each file.
    return records.join(F.broadcast(heads), "file").select("_names", _values(F.col("text")).alias("_values")).select(_chosen(columns))
