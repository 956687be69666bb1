"""Patient jobs: entitlement codes, death flags, addresses, guardians and the patient issue log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.identifiers import email_ok, pesel_valid, phone_ok
from ..functions.text import is_blank, not_blank, strip_ws
from ..functions.timestamps import render_timestamp_text
from ..operators.lookups import lookup
from ..operators.validation import ERROR, WARNING, Rule, issue_log
from ..session import run_folder
from ..sources.sinks import write_issues, write_table
from ..sources.staged import read_table

NO_RIGHTS = "X"
SEX_CODES = {"Kobieta": "k", "Mężczyzna": "m"}
# Default maximum lengths of patient text fields in the target (our choice; no lengths are published).
FIELD_LIMITS = {"name": 50, "surname": 100, "second_name": 50, "maiden_name": 100, "email": 100, "telephone": 20}
ADDRESS_PARTS = {
    "Kraj": "country",
    "Wojewodztwo": "province",
    "Miejscowosc": "city",
    "KodPocztowy": "postal_code",
    "Ulica": "street",
    "NrDomu": "street_number",
    "NrMieszkania": "flat_number",
}
DEFAULT_COUNTRY = "Polska"
SECOND_GUARDIAN_COLUMNS = ["name", "surname", "pesel"]
GUARDIAN_COLUMNS = ["name", "surname", "sex", "birthdate", "pesel", "phone", "relation"]


def patients(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, tables_dir, "patient", columns)


def rights_codes(patient: DataFrame) -> DataFrame:
    trimmed = strip_ws("rights")
    none = F.coalesce(trimmed == F.lit(NO_RIGHTS), F.lit(False))
    code = F.when(none, F.lit("")).when(not_blank("rights"), trimmed)
    return patient.select("id", "rights", code.alias("code"), none.alias("none"))


def patient_rights_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rights_codes(patients(spark, tables_dir, ["id", "rights"]))


def death_flags(patient: DataFrame) -> DataFrame:
    active = F.lower(strip_ws("is_active"))
    deceased = F.when(active == "false", F.lit("1")).otherwise(F.lit("0"))
    date = F.when(deceased == "1", render_timestamp_text("deceased_date"))
    return patient.select("id", deceased.alias("deceased"), date.alias("death_date"),
                          ((deceased == "1") & date.isNull()).alias("missing_date"))


def patient_death_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Death flags of all patients; deceased ones without a date are reported as warnings."""
    flags = death_flags(patients(spark, tables_dir, ["id", "is_active", "deceased_date"]))
    missing = flags.where("missing_date").select("id", F.lit("death_date_missing").alias("rule"), F.lit(WARNING).alias("severity"))
    write_issues(missing, "patient_death_flags")
    return flags


def _address_group(prefix: str, suffix: str) -> list[Column]:
    cols = []
    for target, source in ADDRESS_PARTS.items():
        c = F.col(f"{prefix}{source}")
        if source == "country":
            c = F.when(not_blank(c), c).otherwise(F.lit(DEFAULT_COUNTRY))
        cols.append(c.alias(f"{target}{suffix}"))
    return cols


def addresses(patient: DataFrame, address: DataFrame) -> DataFrame:
    """Registration and residence address groups; a missing residence takes the whole registration address."""
    parts = list(ADDRESS_PARTS.values())
    addr = address.select("id", F.struct(*parts).alias("a"))
    reg = lookup(patient.select("id", "registration_address", "residence_address"), addr,
                 "registration_address", {"_reg": "a"})
    both = lookup(reg, addr, "residence_address", {"_res": "a"}, found="_res_found")
    fallback = ~F.col("_res_found")
    chosen = F.when(fallback, F.col("_reg")).otherwise(F.col("_res"))
    flat = both.select("id", *[F.col("_reg")[p].alias(f"r_{p}") for p in parts],
                       *[chosen[p].alias(f"s_{p}") for p in parts], fallback.alias("residence_fallback"))
    return flat.select("id", *_address_group("r_", "Zameldowanie"), *_address_group("s_", "Zamieszkanie"),
                       "residence_fallback")


def patient_addresses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return addresses(patients(spark, tables_dir, ["id", "registration_address", "residence_address"]),
                     read_table(spark, tables_dir, "address"))


def guardians(patient: DataFrame, custodian: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """The first and second guardian of each patient with a supervisor.

    The supervisor is the first one. The staged tables link no other guardian; ``links`` (``id``, ``patient``, ``custodian``) can name more, of which the
    first known one by id that isn't the supervisor becomes the second.
    """
    linked = patient.where(F.col("supervisor").isNotNull()).select("id", "supervisor")
    joined = lookup(linked, custodian, "supervisor", {f"_g_{c}": c for c in GUARDIAN_COLUMNS}, found="found")
    if links is None:
        second = {c: F.lit(None).cast("string") for c in SECOND_GUARDIAN_COLUMNS}
    else:
        people = custodian.select(F.col("id").alias("_custodian"), F.struct(*SECOND_GUARDIAN_COLUMNS).alias("_person"))
        others = (links.select("patient", F.col("custodian").alias("_custodian"), F.col("id").alias("_order")).join(people, "_custodian")
                  .join(linked.select(F.col("id").alias("patient"), "supervisor"), "patient").where("_custodian <> supervisor")
                  .groupBy("patient").agg(F.min_by("_person", "_order").alias("_person")))
        joined = lookup(joined, others, "id", {"_second": "_person"}, dim_key="patient")
        second = {c: F.col("_second")[c] for c in SECOND_GUARDIAN_COLUMNS}
    return joined.select("id", "supervisor", "found", *[F.col(f"_g_{c}").alias(c) for c in GUARDIAN_COLUMNS], *[value.alias(f"second_{c}") for c, value in second.items()])


def patient_guardians_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Guardians of all patients; links to missing ones are reported as warnings."""
    rows = guardians(patients(spark, tables_dir, ["id", "supervisor"]), read_table(spark, tables_dir, "custodian"))
    write_issues(dangling_guardians(rows), "patient_guardians")
    return rows


def dangling_guardians(guardian_rows: DataFrame) -> DataFrame:
    """Warnings for guardian links that point at no custodian."""
    return guardian_rows.where(~F.col("found")).select(
        "id", F.lit("guardian_missing").alias("rule"), F.lit(WARNING).alias("severity"),
        F.col("supervisor").cast("string").alias("value"))


def required_rules() -> list[Rule]:
    return [
        Rule("identity_missing", ERROR, is_blank("name") & is_blank("surname") & is_blank("pesel")),
        Rule("document_number_missing", ERROR, not_blank("identity_type") & is_blank("identity_num"),
             F.col("identity_type")),
    ]


def patient_rules() -> list[Rule]:
    sex = strip_ws("sex")
    return required_rules() + [
        Rule("pesel_invalid", WARNING, not_blank("pesel") & ~pesel_valid("pesel"), F.col("pesel")),
        Rule("sex_unmapped", WARNING, not_blank("sex") & ~sex.isin(*SEX_CODES), F.col("sex")),
        Rule("phone_invalid", WARNING, not_blank("telephone") & ~phone_ok("telephone"), F.col("telephone")),
        Rule("email_invalid", WARNING, not_blank("email") & ~email_ok("email"), F.col("email")),
    ]


PATIENT_RULE_INPUTS = ["id", "name", "surname", "pesel", "identity_type", "identity_num", "sex", "telephone",
                       "email"]


def required_check(patient: DataFrame) -> DataFrame:
    return issue_log(patient, ["id"], required_rules()).select("id", "rule", "severity")


def patient_required_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return required_check(patients(spark, tables_dir, PATIENT_RULE_INPUTS))


def patient_issues(patient: DataFrame) -> DataFrame:
    """Every error and warning of patient rows; identity_missing carries no value."""
    log = issue_log(patient, ["id"], patient_rules())
    return log.select("id", "rule", "severity",
                      F.when(F.col("rule") != "identity_missing", F.col("value")).alias("value"))


def patient_issue_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the patient issue table and its counts per rule; the result is the issue table as written."""
    issues = patient_issues(patients(spark, tables_dir, PATIENT_RULE_INPUTS))
    folder = run_folder(spark, "patient_issues")
    write_table(issues, f"{folder}/issues")
    back = spark.read.parquet(f"{folder}/issues")
    write_table(back.groupBy("rule", "severity").count(), f"{folder}/counts")
    return back


def field_lengths(patient: DataFrame, limits: dict[str, int] = FIELD_LIMITS) -> DataFrame:
    """(id, column) pairs whose value has more code points than the column's limit."""
    checks = F.array(*[F.struct(F.lit(c).alias("column"), F.char_length(c).cast("int").alias("length"),
                                F.lit(n).alias("limit")) for c, n in limits.items()])
    return (patient.select("id", F.inline(checks))
            .where(F.col("length") > F.col("limit"))
            .select("id", "column", "length", "limit", F.lit(ERROR).alias("severity")))


def patient_field_lengths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return field_lengths(patients(spark, tables_dir, ["id", *FIELD_LIMITS]))
