"""Targets that users define by mapping rows, without code."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.mapping import map_table
from ..operators.validation import WARNING
from ..session import run_folder
from ..sources.sinks import write_issues, write_table
from ..sources.staged import read_table
from .quality_jobs import LINKS

PATIENT_MAPPING = [
    ("IdImport", "id", "integer"),
    ("Nazwisko", "surname", "text(50)"),
    ("DataUrodzenia", "birthdate|date_of_birth", "timestamp"),
    ("Plec", "sex", "code"),
    ("Uchodzca", "is_refugee", "flag"),
    ("PeselOpiekuna", "supervisor.pesel", "text(11)"),
]


def mapped_target_job(spark: SparkSession, tables_dir: str, table: str = "patient",
                      mapping: DataFrame | Iterable[tuple[str, str, str]] = PATIENT_MAPPING) -> DataFrame:
    """Build a target from a staged table by mapping rows; each value that fails is reported with its row and column."""
    links = {(source, column): target for source, column, target in LINKS}
    rows = map_table(table, lambda name: read_table(spark, tables_dir, name), links, read_table(spark, tables_dir, "code_table"), mapping)
    back = spark.read.parquet(write_table(rows, f"{run_folder(spark, 'mapped-target')}/{table}"))
    issues = back.select(F.inline("failures")).select("*", F.lit("not_convertible").alias("rule"), F.lit(WARNING).alias("severity"))
    write_issues(issues, "mapped_target")
    return back.drop("failures")
