"""Filling target-system ids into migrated rows once the target system has assigned them.

After a first import the target system reports which id it gave each imported row. Migrated rows carry the
source ids in their ``...IdImport`` columns; the matching ``...Id`` columns are filled from that crosswalk on a
later run. Rows without an entry keep their previous value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.lookups import apply_crosswalk
from . import targets as tg
from .migration import staged_sources
from .visit_jobs import run_timestamp

# The staged tables hold no procedure links, so the visits carry diagnosis lists only.
VISIT_SOURCES = ["visit", "patient", "person", "recognition", "icd10"]


def fill_ids(rows: DataFrame, crosswalk: DataFrame, import_col: str, id_col: str) -> DataFrame:
    """Fill ``id_col`` from a crosswalk of (source_id, target_id) keyed by ``import_col``; column order is kept."""
    return apply_crosswalk(rows, crosswalk, import_col, id_col).select(*rows.columns)


def fill_all_ids(rows: DataFrame, crosswalks: dict[str, DataFrame]) -> DataFrame:
    """Fill the ids of patients, staff and units: ``crosswalks`` has one for each of ``Pacjent``, ``Pracownik`` and ``Jednostka`` that is known."""
    for name, crosswalk in crosswalks.items():
        rows = fill_ids(rows, crosswalk, f"{name}IdImport", f"{name}Id")
    return rows


def fill_visit_ids(spark: SparkSession, tables_dir: str, crosswalks: dict[str, DataFrame], run_ts: str | None = None) -> DataFrame:
    """The visits target built from the staged tables, with the ids that crosswalks know."""
    src = staged_sources(spark, tables_dir, VISIT_SOURCES)
    return fill_all_ids(tg.build_visits(src, run_timestamp(run_ts)).accepted, crosswalks)
