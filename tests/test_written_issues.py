"""Jobs write what they find wrong, whole quarantined visits and the merged visit table; all input is made up."""

from __future__ import annotations

import os

import pytest

from kartoteka.plans import patient_jobs, quality_jobs, visit_jobs
from kartoteka.session import work_root

VISITS = """id bigint, patient bigint, doctor bigint, office bigint, created string, date string, timeFrom string, timeTo string,
    state string, visit_kind string, reception_mode_choice string, interview string, last_revision string"""
TABLES = {
    "visit": (VISITS, [
        (1, 1, 1, 1, "2024-01-02", "2024-01-02", "8:00", "9:00", "Zakończona", None, "5", "text", "2024-01-02T10:00:00"),
        (2, 9, None, 2, "no stamp", "2024-01-03", None, " ", "Nieznany", None, None, None, "2024-01-03T10:00:00"),
        (2, 9, None, 2, "no stamp", "2024-01-03", None, " ", "Nieznany", None, None, None, "2024-01-03T10:00:00")]),
    "recognition": ("id bigint, visit bigint, icd10 bigint", [(1, 1, 1), (2, 2, 7), (2, 2, 7)]),
    "icd10": ("id bigint, code string", [(1, "A00")]),
    "office": ("id bigint, department bigint, name string", [(1, 10, "Ward"), (2, 20, " "), (3, 20, "Desk")]),
    "patient": ("id bigint, pesel string, supervisor bigint, is_active string, deceased_date string, telephone string, second_telephone string",
                [(1, "1", 5, "False", None, "12", None), (2, "1", None, "True", None, None, None)]),
    "person": ("id bigint, pesel string, pwz string, telephone string", [(1, None, "1234567", None)]),
    "custodian": ("id bigint, name string, surname string, sex string, birthdate string, pesel string, phone string, relation string", []),
    "address": ("id bigint, postal_code string", [(1, "00-001")]),
}
WARNED = "warning"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("clinic")
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job, expected", [
    (visit_jobs.visit_created_conversion_job, {(2, "2024-01-03T10:00:00", "created_unreadable", WARNED, "no stamp")}),
    (visit_jobs.visit_period_job, {(2, "2024-01-03T10:00:00", "end_missing", WARNED)}),
    (visit_jobs.visit_status_recode_job, {("Nieznany", 1)}),
    (visit_jobs.visit_diagnosis_codes_job, {(2, 2, "diagnosis_unresolved", WARNED, "7")}),
    (patient_jobs.patient_death_flags_job, {(1, "death_date_missing", WARNED)}),
    (patient_jobs.patient_guardians_job, {(1, "guardian_missing", WARNED, "5")}),
    (quality_jobs.contact_format_check_job, {("patient", "telephone", 1, "12", "format_invalid", WARNED)}),
    (quality_jobs.duplicate_identifiers_job, {("patient", "pesel", "1", (1, 2), 2, "identifier_shared", "error")}),
    (quality_jobs.visit_link_warnings_job, {(2, "2024-01-03T10:00:00", "patient_unknown", WARNED, "9"),
                                            (2, "2024-01-03T10:00:00", "unit_unknown", WARNED, "2")}),
], ids=lambda x: getattr(x, "__name__", ""))
def test_job_writes_its_issues(spark, tables, job, expected):
    folder = f"{work_root(spark)}/issues/{job.__name__.removesuffix('_job')}"
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    job(spark, tables)
    (run,) = set(os.listdir(folder)) - before
    rows = spark.read.parquet(f"{folder}/{run}").collect()
    assert {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows} == expected
    assert len(rows) == len(expected)


def test_quarantine_keeps_whole_visits(spark, tables):
    folder = f"{work_root(spark)}/visit_quarantine"
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    assert {(r["id"], r["accepted"]) for r in visit_jobs.visit_quarantine_job(spark, tables).collect()} == {(1, True), (2, False)}
    (run,) = set(os.listdir(folder)) - before
    accepted = spark.read.parquet(f"{folder}/{run}/visits/accepted=true").first()
    rejected = spark.read.parquet(f"{folder}/{run}/visits/accepted=false").first()
    assert (accepted["id"], accepted["interview"], rejected["id"]) == (1, "text", 2)
    assert rejected["errors"] == ["staff_missing", "status_unmapped"]


def test_upsert_merges_into_an_earlier_table(spark, tables, tmp_path):
    # The earlier table has a newer version of visit 1, an older one of visit 2 and a visit that no longer arrives.
    earlier = [(i, None, None, None, None, None, None, None, "earlier", None, None, None, stamp)
               for i, stamp in ((1, "2025-01-01T00:00:00"), (2, "2023-01-01T00:00:00"), (3, None))]
    spark.createDataFrame(earlier, VISITS).write.parquet(f"{tmp_path}/current")
    merged = visit_jobs.visit_current_upsert_job(spark, tables, f"{tmp_path}/current")
    assert {(r["id"], r["state"]) for r in merged.collect()} == {(1, "earlier"), (2, "Nieznany"), (3, "earlier")}
