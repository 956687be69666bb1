"""One chronological record per patient from visits, diagnoses, notes and vaccinations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import strip_ws
from ..functions.timestamps import parse_date
from ..operators.lookups import lookup
from ..operators.versions import latest_per_key
from ..sources.staged import read_table


def _event(kind: str, text: Column | str) -> list[Column]:
    text = F.col(text) if isinstance(text, str) else text
    return [F.lit(kind).alias("kind"), F.col("id").alias("row_id"), text.alias("text")]


def patient_history(visit: DataFrame, recognition: DataFrame, icd10: DataFrame, notes: DataFrame,
                    vaccination: DataFrame) -> DataFrame:
    """Events of every patient, numbered by day; undated ones come last.

    Visits count in their latest version, which also gives diagnoses and notes their patient and day. Diagnoses and
    notes of unknown visits, and events without a patient, have no place in any record.
    """
    def day(stamp: str) -> Column:
        return parse_date(F.substring(stamp, 1, 10)).alias("day")

    visits = latest_per_key(visit.select("id", "patient", "date", "last_revision", "interview"))
    # Diagnoses and notes need no text of their visit, so none is carried through this aggregation.
    dates = latest_per_key(visit.select("id", "patient", "date", "last_revision"))
    links = recognition.dropDuplicates(["id"]).where(F.col("visit").isNotNull())
    codes = lookup(links, icd10.select("id", strip_ws("code").alias("code")), "icd10", {"code": "code"})
    details = (codes.select("visit", *_event("diagnosis", "code"))
               .unionByName(notes.dropDuplicates(["id"]).select("visit", *_event("note", "note"))))
    events = (visits.select("patient", day("date"), *_event("visit", "interview"))
              .unionByName(details.join(dates.select(F.col("id").alias("visit"), "patient", day("date")), "visit").drop("visit"))
              .unionByName(vaccination.select("patient", day("datetime"), *_event("vaccination", "drug"))))
    order = Window.partitionBy("patient").orderBy(F.col("day").asc_nulls_last(), "kind", "row_id")
    return (events.where(F.col("patient").isNotNull())
            .select("patient", F.row_number().over(order).alias("position"), "kind", "row_id", "day", "text"))


def patient_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patient_history(*[read_table(spark, tables_dir, name)
                             for name in ("visit", "recognition", "icd10", "visitnotes", "vaccination")])
