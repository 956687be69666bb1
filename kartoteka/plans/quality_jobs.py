"""Data-quality audits across the staged tables: broken links, formats, national IDs and duplicates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.identifiers import licence_ok, pesel_birth_date, pesel_problem, pesel_sex, pesel_valid, phone_ok, postcode_ok
from ..functions.text import not_blank, strip_ws, stripped_or_null
from ..functions.timestamps import parse_date, parse_dmy_date
from ..operators.codes import recode
from ..operators.groups import linked_groups, shared_key_links
from ..operators.lookups import exists_flag, link_orphans, lookup
from ..operators.validation import ERROR, WARNING, Rule, with_issues
from ..operators.versions import VERSION_KEY, distinct_versions
from ..session import run_folder
from ..sources.sinks import write_issues, write_table
from ..sources.staged import read_table
from .patient_jobs import SEX_CODES

# (source table, foreign key column, target table) of every link checked in the staged tables.
LINKS = [
    ("visit", "patient", "patient"),
    ("vaccination", "patient", "patient"),
    ("patientpermanentdrug", "patient", "patient"),
    ("visit", "doctor", "person"),
    ("vaccination", "vaccinator", "person"),
    ("vaccination", "person", "person"),
    ("visit", "office", "office"),
    ("recognition", "visit", "visit"),
    ("visitnotes", "visit", "visit"),
    ("recognition", "icd10", "icd10"),
    ("patient", "registration_address", "address"),
    ("patient", "residence_address", "address"),
    ("patient", "supervisor", "custodian"),
    ("patientpermanentdrug", "drug", "ver"),
]


def reference_orphans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-NULL foreign key that points at no existing row."""
    return link_orphans([(src, read_table(spark, tables_dir, src, ["id", fk]), fk, dst,
                          read_table(spark, tables_dir, dst, ["id"])) for src, fk, dst in LINKS])


def _failures(df: DataFrame, source: str, column: str, ok) -> DataFrame:
    return (df.where(not_blank(column) & ~ok(F.col(column)))
            .select(F.lit(source).alias("source"), F.lit(column).alias("column"),
                    F.col("id").alias("row_id"), F.col(column).alias("value")))


def contact_format_check(patient: DataFrame, address: DataFrame, person: DataFrame,
                         custodian: DataFrame) -> DataFrame:
    """Phones, postcodes and licence numbers that fail their format, reported as warnings."""
    parts = [
        _failures(patient, "patient", "telephone", phone_ok),
        _failures(patient, "patient", "second_telephone", phone_ok),
        _failures(custodian, "custodian", "phone", phone_ok),
        _failures(person, "person", "telephone", phone_ok),
        _failures(address, "address", "postal_code", postcode_ok),
        _failures(person, "person", "pwz", licence_ok),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


def contact_format_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contact value that fails its format, also reported as a warning."""
    failures = contact_format_check(read_table(spark, tables_dir, "patient", ["id", "telephone", "second_telephone"]),
                                    read_table(spark, tables_dir, "address", ["id", "postal_code"]),
                                    read_table(spark, tables_dir, "person", ["id", "telephone", "pwz"]),
                                    read_table(spark, tables_dir, "custodian", ["id", "phone"]))
    write_issues(failures.select("*", F.lit("format_invalid").alias("rule"), F.lit(WARNING).alias("severity")), "contact_format_check")
    return failures


def national_id_audit(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.where(not_blank("pesel"))
             .select(F.lit(src).alias("source"), F.col("id").alias("row_id"), "pesel",
                     pesel_problem("pesel").alias("problem"))
             .where(F.col("problem").isNotNull())
             for src, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def national_id_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return national_id_audit({t: read_table(spark, tables_dir, t, ["id", "pesel"])
                              for t in ("patient", "person", "custodian")})


def identity_consistency(patient: DataFrame) -> DataFrame:
    """Patients whose recorded birth date or sex disagrees with the valid PESEL they hold."""
    born = F.coalesce(parse_date("birthdate"), parse_date("date_of_birth"), parse_dmy_date("date_of_birth"))
    rows = patient.select("id", "pesel", pesel_birth_date("pesel").alias("pesel_birth_date"),
                          pesel_sex("pesel").alias("pesel_sex"), born.alias("birth_date"),
                          recode("sex", SEX_CODES).alias("sex"))
    birth_mismatch = F.coalesce(F.col("birth_date") != F.col("pesel_birth_date"), F.lit(False))
    sex_mismatch = F.coalesce(F.col("sex") != F.col("pesel_sex"), F.lit(False))
    return (rows.where(F.col("pesel_birth_date").isNotNull())
            .select("*", birth_mismatch.alias("birth_mismatch"), sex_mismatch.alias("sex_mismatch"))
            .where(F.col("birth_mismatch") | F.col("sex_mismatch")))


def identity_consistency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity_consistency(read_table(spark, tables_dir, "patient",
                                           ["id", "pesel", "birthdate", "date_of_birth", "sex"]))


def duplicate_values(df: DataFrame, source: str, column: str) -> DataFrame:
    """Trimmed non-blank values held by two or more distinct row ids, with those ids ascending.

    (value, id) pairs are deduplicated first, so the per-value list holds each id once.
    """
    pairs = df.where(not_blank(column)).select(strip_ws(column).alias("value"), "id").distinct()
    return (pairs.groupBy("value").agg(F.sort_array(F.collect_list("id")).alias("ids"))
            .where(F.size("ids") >= 2)
            .select(F.lit(source).alias("source"), F.lit(column).alias("column"), "value", "ids",
                    F.size("ids").cast("int").alias("n")))


def duplicate_identifiers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifiers that several rows share, also reported as errors."""
    patient = read_table(spark, tables_dir, "patient", ["id", "pesel"])
    person = read_table(spark, tables_dir, "person", ["id", "pesel", "pwz"])
    shared = (duplicate_values(patient, "patient", "pesel")
              .unionByName(duplicate_values(person, "person", "pesel"))
              .unionByName(duplicate_values(person, "person", "pwz")))
    write_issues(shared.select("*", F.lit("identifier_shared").alias("rule"), F.lit(ERROR).alias("severity")), "duplicate_identifiers")
    return shared


def visit_links(visit: DataFrame, patient: DataFrame, person: DataFrame, office: DataFrame) -> DataFrame:
    """Each visit version with its unit's department and an issue for each link to a missing patient, staff member or unit.

    A unit is a department, named by its first office; a department whose first office has no name isn't one.
    """
    units = office.groupBy("department").agg(F.min_by("name", "id").alias("_unit"))
    offices = (office.join(units, "department")
               .select("id", "department", not_blank("_unit").alias("_has_unit")))
    df = distinct_versions(visit.select(*VERSION_KEY, "patient", "doctor", "office"))
    df = exists_flag(df, "patient", patient, "id", "_patient_known")
    df = exists_flag(df, "doctor", person, "id", "_staff_known")
    df = lookup(df, offices, "office", {"department": "department", "_has_unit": "_has_unit"})

    def broken(name: str, link: str, known: str) -> Rule:
        return Rule(name, WARNING, F.col(link).isNotNull() & ~F.coalesce(F.col(known), F.lit(False)), F.col(link))

    rules = [broken("patient_unknown", "patient", "_patient_known"), broken("staff_unknown", "doctor", "_staff_known"),
             broken("unit_unknown", "office", "_has_unit")]
    return with_issues(df, rules).select(*VERSION_KEY, "office", "department", "issues")


def visit_link_warnings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The names of each visit version's broken links; the issue table written beside it has the missing ids."""
    folder = run_folder(spark, "visit_links")
    links = visit_links(read_table(spark, tables_dir, "visit"), read_table(spark, tables_dir, "patient", ["id"]),
                        read_table(spark, tables_dir, "person", ["id"]), read_table(spark, tables_dir, "office"))
    back = spark.read.parquet(write_table(links, f"{folder}/links"))
    write_issues(back.select(*VERSION_KEY, F.inline("issues")), "visit_link_warnings")
    return back.select(*VERSION_KEY, "office", "department", F.array_sort("issues.rule").alias("warnings"))


def duplicate_patients(patient: DataFrame) -> DataFrame:
    """Groups of patient records that describe one person: equal valid national IDs, or equal names and birth dates.

    Records belong together through any chain of such matches. A group is named by its least patient id.
    """
    born = F.coalesce(parse_date("birthdate"), parse_date("date_of_birth"), parse_dmy_date("date_of_birth"))
    names = [F.lower(stripped_or_null(c)) for c in ("name", "surname")]
    by_id = F.when(pesel_valid("pesel"), F.array("pesel"))
    by_name = F.when(names[0].isNotNull() & names[1].isNotNull() & born.isNotNull(), F.array(*names, born.cast("string")))
    keys = patient.select("id", F.explode(F.array_compact(F.array(by_id, by_name))).alias("key"))
    groups = linked_groups(shared_key_links(keys))
    return groups.join(groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("size")), "group_id").select("id", "group_id", "size")


def patient_duplicate_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ["id", "pesel", "name", "surname", "birthdate", "date_of_birth"]
    return duplicate_patients(read_table(spark, tables_dir, "patient", columns))
