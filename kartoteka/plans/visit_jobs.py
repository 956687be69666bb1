"""Visit jobs over the staged ``visit`` table and its children.

The visit table holds exact repeats and re-exported versions: rows equal in (id, last_revision) are copies.
Per-version jobs project the few columns they need and deduplicate those, so the shuffle carries narrow
rows; the one doctor who holds a tenth of all visits never meets a grouping by doctor.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.csvtext import csv_line
from ..functions.identifiers import licence_ok
from ..functions.text import is_blank, not_blank, strip_ws
from ..functions.timestamps import (combine_date_time, parse_date, parse_timestamp_text, render_timestamp_text,
                                    timestamp_failed)
from ..operators.codes import contains_flag, recode, unmapped_values, value_census
from ..operators.lists import head_tail, ordered_list
from ..operators.lookups import lookup
from ..operators.validation import ERROR, WARNING, Rule, issue_log, route, rule_counts
from ..operators.versions import VERSION_KEY, distinct_versions, latest_per_key
from ..session import run_folder
from ..sources.sinks import write_issues, write_table, write_text
from ..sources.staged import read_table

# Visit states and their target status codes; 'Archiwalna' (archived) counts as done.
STATUS_CODES = {
    "Zaplanowana": "1",
    "W trakcie": "2",
    "Zakończona": "3",
    "Rozliczana": "4",
    "Anulowana": "9",
    "Archiwalna": "3",
}
# Admission modes the target accepts; a blank mode means 5.
RECEPTION_MODES = ("2", "4", "5", "7", "13", "14")
DEFAULT_RECEPTION_MODE = "5"
CENSUS_COLUMNS = ["state", "visit_kind", "reception_mode_choice", "visittype"]
CSV_COLUMNS = ["id", "patient", "doctor", "office", "created", "date", "state", "interview", "note"]


# Run time used when a job is given none, so that reruns give identical output; pass the real run time.
DEFAULT_RUN_TS = "2025-01-01 00:00:00"


def run_timestamp(run_ts: datetime | str | None = None) -> str:
    """The run time as 'yyyy-MM-dd HH:mm:ss', fixed once on the driver so that all rows of a run agree."""
    if run_ts is None:
        return DEFAULT_RUN_TS
    if isinstance(run_ts, str):
        return run_ts
    return run_ts.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def now_timestamp() -> str:
    """The current time in UTC, for runs that stamp rows with the moment they ran."""
    return run_timestamp(datetime.now(timezone.utc))


def visits(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, tables_dir, "visit", columns)


# ---- single-column derivations -------------------------------------------------------------------------


def reception_mode(c: str | Column = "reception_mode_choice") -> Column:
    return F.coalesce(F.when(not_blank(c), strip_ws(c)), F.lit(DEFAULT_RECEPTION_MODE))


def status_code(c: str | Column = "state", table: dict[str, str] = STATUS_CODES) -> Column:
    return recode(strip_ws(c), table)


def nfz_flag(df: DataFrame) -> DataFrame:
    return distinct_versions(df.select(*VERSION_KEY, contains_flag("visit_kind", "NFZ").alias("nfz")))


def visit_nfz_flag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nfz_flag(visits(spark, tables_dir, [*VERSION_KEY, "visit_kind"]))


def created_conversion(df: DataFrame, run_ts: str) -> DataFrame:
    rendered = render_timestamp_text("created")
    fallback = render_timestamp_text(F.lit(run_ts))
    return distinct_versions(df.select(
        *VERSION_KEY, F.coalesce(rendered, fallback).alias("created_ts"),
        rendered.isNull().alias("from_run_ts"), timestamp_failed("created").alias("failed")))


def visit_created_conversion_job(spark: SparkSession, tables_dir: str, run_ts: str | None = None) -> DataFrame:
    """Creation stamps of all visit versions; those that can't be read are reported as warnings."""
    rows = visits(spark, tables_dir, [*VERSION_KEY, "created"])
    failed = Rule("created_unreadable", WARNING, timestamp_failed("created"), F.col("created"))
    write_issues(issue_log(rows, VERSION_KEY, [failed]).distinct(), "visit_created_conversion")
    return created_conversion(rows, run_timestamp(run_ts))


def doctor_lookup(visit: DataFrame, person: DataFrame) -> DataFrame:
    versions = distinct_versions(visit.select(*VERSION_KEY, "doctor"))
    joined = lookup(versions, person, "doctor", {"pwz": "pwz", "pesel": "pesel"}, found="doctor_found")
    return joined.select(*VERSION_KEY, "doctor", "doctor_found", "pwz", "pesel",
                         licence_ok("pwz").alias("pwz_valid"))


def visit_doctor_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return doctor_lookup(visits(spark, tables_dir, [*VERSION_KEY, "doctor"]),
                         read_table(spark, tables_dir, "person", ["id", "pwz", "pesel"]))


def timestamps(df: DataFrame) -> DataFrame:
    return distinct_versions(df.select(
        *VERSION_KEY, parse_timestamp_text("created").alias("created_ts"),
        parse_timestamp_text("last_revision").alias("revision_ts"), parse_timestamp_text("date").alias("date_ts")))


def visit_timestamps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timestamps(visits(spark, tables_dir, [*VERSION_KEY, "created", "date"]))


# Visits entered more than this many days after they took place are reported as late entries.
LATE_ENTRY_DAYS = 30


def late_entries(df: DataFrame, min_days: int = LATE_ENTRY_DAYS) -> DataFrame:
    """Visit versions created more than ``min_days`` calendar days after the visit date.

    Such entries are typed in from paper or added long after the fact; their creation stamp is no good as the
    target's creation time and they deserve a look before migration. Versions whose date or creation stamp does
    not parse are left out.
    """
    days = F.datediff(F.to_date("created_ts"), F.to_date("date_ts"))
    return (timestamps(df).select(*VERSION_KEY, "date_ts", "created_ts", days.alias("days_late"))
            .where(F.col("days_late") > F.lit(min_days)))


def visit_late_entries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_entries(visits(spark, tables_dir, [*VERSION_KEY, "created", "date"]))


def period(df: DataFrame) -> DataFrame:
    start = combine_date_time("date", "timeFrom", "00:00:00")
    end = combine_date_time("date", "timeTo", None)
    return distinct_versions(df.select(*VERSION_KEY, start.alias("start"), end.alias("end"),
                                       end.isNull().alias("end_missing")))


def visit_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start and end of all visit versions; those without an end are reported as warnings."""
    rows = visits(spark, tables_dir, [*VERSION_KEY, "date", "timeFrom", "timeTo"])
    missing = period(rows).where("end_missing").select(*VERSION_KEY, F.lit("end_missing").alias("rule"), F.lit(WARNING).alias("severity"))
    write_issues(missing, "visit_period")
    return period(rows)


def status_recode(df: DataFrame, table: dict[str, str] = STATUS_CODES) -> DataFrame:
    status = status_code("state", table)
    return distinct_versions(df.select(*VERSION_KEY, "state", status.alias("status"),
                                       status.isNotNull().alias("mapped")))


def unmapped_states(df: DataFrame, table: dict[str, str] = STATUS_CODES) -> DataFrame:
    """Every state value no code covers (blank included), with the number of versions holding it."""
    return (status_recode(df, table).where(~F.col("mapped"))
            .groupBy("state").agg(F.count(F.lit(1)).alias("versions")))


def visit_status_recode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status codes of all visit versions; states without a code are reported with their counts."""
    rows = visits(spark, tables_dir, [*VERSION_KEY, "state"])
    write_issues(unmapped_states(rows), "visit_status_recode")
    return status_recode(rows)


def reception_modes(df: DataFrame) -> DataFrame:
    mode = reception_mode()
    return distinct_versions(df.select(*VERSION_KEY, mode.alias("reception_mode"),
                                       mode.isin(*RECEPTION_MODES).alias("valid")))


def visit_reception_mode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reception_modes(visits(spark, tables_dir, [*VERSION_KEY, "reception_mode_choice"]))


# ---- validation ------------------------------------------------------------------------------------------


def visit_rules() -> list[Rule]:
    """Errors skip a visit; warnings keep it."""
    state = strip_ws("state")
    return [
        Rule("date_invalid", ERROR, parse_date("date").isNull(), F.col("date")),
        Rule("status_unmapped", ERROR, ~F.coalesce(state.isin(*STATUS_CODES), F.lit(False)), F.col("state")),
        Rule("reception_mode_invalid", ERROR, ~reception_mode().isin(*RECEPTION_MODES),
             F.col("reception_mode_choice")),
        Rule("patient_missing", ERROR, F.col("patient").isNull()),
        Rule("staff_missing", ERROR, F.col("doctor").isNull()),
        Rule("unit_missing", ERROR, F.col("office").isNull()),
        Rule("end_time_missing", WARNING, is_blank("timeTo"), F.col("timeTo")),
    ]


RULE_INPUTS = [*VERSION_KEY, "date", "state", "reception_mode_choice", "patient", "doctor", "office", "timeTo"]


def routed_versions(df: DataFrame) -> DataFrame:
    return route(distinct_versions(df), visit_rules())


def visit_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route visit versions. Whole accepted visits and rejected ones, with the rules that they break, are written apart."""
    routed = routed_versions(visits(spark, tables_dir))
    path = write_table(routed, f"{run_folder(spark, 'visit_quarantine')}/visits", partition_by=["accepted"])
    return spark.read.schema(routed.schema).parquet(path).select(*VERSION_KEY, "accepted", "errors", "warnings")


def route_metrics(df: DataFrame) -> DataFrame:
    return rule_counts(routed_versions(df), visit_rules())


def visit_route_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_metrics(visits(spark, tables_dir, RULE_INPUTS))


# ---- children: diagnoses, notes ---------------------------------------------------------------------------


def resolved_links(recognition: DataFrame, icd10: DataFrame) -> DataFrame:
    """Distinct diagnosis links with their trimmed code (NULL when unresolved)."""
    links = recognition.dropDuplicates(["id"]).where(F.col("visit").isNotNull())
    codes = icd10.select("id", strip_ws("code").alias("code")).where(F.col("code") != "")
    return lookup(links, codes, "icd10", {"code": "code"})


def unresolved_diagnoses(recognition: DataFrame, icd10: DataFrame) -> DataFrame:
    return (resolved_links(recognition, icd10).where(F.col("code").isNull())
            .select("id", "visit", F.lit("diagnosis_unresolved").alias("rule"), F.lit(WARNING).alias("severity"),
                    F.col("icd10").cast("string").alias("value")))


def diagnosis_codes(recognition: DataFrame, icd10: DataFrame) -> DataFrame:
    links = resolved_links(recognition, icd10)
    resolved = F.col("code").isNotNull()
    per_visit = (links.groupBy("visit")
                 .agg(F.array_sort(F.collect_list(F.when(resolved, F.struct("id", "code")))).alias("_l"),
                      F.count_if(~resolved).cast("int").alias("unresolved")))
    return (per_visit.where(F.size("_l") > 0)
            .select("visit", F.array_join(F.transform("_l", lambda e: e["code"]), ",").alias("codes"),
                    F.size("_l").cast("int").alias("n_codes"), "unresolved"))


def visit_diagnosis_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code lists of all visits; links without a code are reported as warnings."""
    recognition, icd10 = read_table(spark, tables_dir, "recognition"), read_table(spark, tables_dir, "icd10")
    write_issues(unresolved_diagnoses(recognition, icd10), "visit_diagnosis_codes")
    return diagnosis_codes(recognition, icd10)


def primary_diagnosis(recognition: DataFrame, icd10: DataFrame) -> DataFrame:
    links = resolved_links(recognition, icd10).where(F.col("code").isNotNull())
    lists = ordered_list(links, "visit", ["id"], "code", "codes")
    first, rest = head_tail(F.col("codes"))
    return lists.select("visit", first.alias("primary_code"), rest.alias("other_codes"))


def visit_primary_diagnosis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primary_diagnosis(read_table(spark, tables_dir, "recognition"), read_table(spark, tables_dir, "icd10"))


def notes_rollup(visitnotes: DataFrame) -> DataFrame:
    notes = visitnotes.dropDuplicates(["id"]).where(not_blank("note"))
    return (ordered_list(notes, "visit", ["id"], "note", "_n")
            .select("visit", F.array_join("_n", "\n").alias("text"), F.size("_n").cast("int").alias("n_notes")))


def visit_notes_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notes_rollup(read_table(spark, tables_dir, "visitnotes"))


# ---- census, CSV, current versions -----------------------------------------------------------------------


def visit_value_census_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value_census(visits(spark, tables_dir, ["id", *CENSUS_COLUMNS]), CENSUS_COLUMNS)


def csv_lines(df: DataFrame) -> DataFrame:
    return df.select("id", csv_line(CSV_COLUMNS).alias("line"))


def visit_csv_export_job(spark: SparkSession, tables_dir: str,
                         single_file: bool = False) -> DataFrame:
    """Render visit rows as CSV records and write them as CSV files with a header line.

    The records are written as a table first. The CSV file is then written from it as parallel
    part files, each a CSV file with its own header line, or as one file if ``single_file`` asks for it.
    """
    lines = csv_lines(visits(spark, tables_dir, CSV_COLUMNS))
    folder = run_folder(spark, "visit_csv")
    write_table(lines, f"{folder}/lines")
    back = spark.read.parquet(f"{folder}/lines")
    header = ";".join(CSV_COLUMNS)
    if back.isEmpty():
        out = spark.range(1).select(F.lit(header).alias("line"))
    else:
        parts = back.coalesce(1) if single_file else back
        # Row numbers restart at partition_index << 33 in every partition, so this marks each part's first row
        # without a shuffle; that row carries the header line in front of it.
        first = F.pmod(F.monotonically_increasing_id(), F.lit(1 << 33)) == 0
        out = parts.select(F.when(first, F.concat(F.lit(header + "\n"), F.col("line")))
                           .otherwise(F.col("line")).alias("line"))
    write_text(out, "line", f"{folder}/visits.csv")
    return back


def current_visits(df: DataFrame) -> DataFrame:
    return latest_per_key(df, "id")


def visit_current_upsert_job(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Merge visit versions into the current visit table: one row per id, the latest revision winning.

    ``table`` is the path of the current table that an earlier run wrote; without it, the table starts afresh. The merged
    table is written to a new folder, so readers of the earlier one aren't disturbed.
    """
    arrived = visits(spark, tables_dir)
    current = current_visits(arrived.unionByName(spark.read.parquet(table)) if table else arrived)
    folder = run_folder(spark, "visit_current")
    write_table(current, f"{folder}/current")
    return spark.read.parquet(f"{folder}/current")


def unmapped_code_values(visit: DataFrame, patient: DataFrame) -> DataFrame:
    return (unmapped_values(visit, "visit", "state", tuple(STATUS_CODES))
            .unionByName(unmapped_values(visit, "visit", "reception_mode_choice", RECEPTION_MODES))
            .unionByName(unmapped_values(patient, "patient", "sex", ("Kobieta", "Mężczyzna"))))


def unmapped_code_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmapped_code_values(visits(spark, tables_dir, ["id", "state", "reception_mode_choice"]),
                                read_table(spark, tables_dir, "patient", ["id", "sex"]))
