"""Migration jobs: per-model source tables from the export or the staged tables, the nine targets, the whole run.

From the export, objects are first staged once (latest copy per model and key, field values as a map) and
written partitioned by model; each model's source table then reads only its own partition.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dosage import dosage_quantity, dosage_unit_code
from ..functions.text import not_blank
from ..operators.validation import observed
from ..session import run_folder
from ..sources import export as ex
from ..sources.sinks import read_jdbc, write_jdbc, write_table, write_target_csv
from ..sources.staged import read_table
from . import targets as tg
from .export_jobs import staged_records
from .visit_jobs import run_timestamp

# Model name in the export, source table name, and its columns: relation keys as bigint, lists of keys as
# array<bigint>, all other values as text.
SOURCE_MODELS = {
    "visit": ("gabinet.visit", {
        "patient": "bigint", "doctor": "bigint", "office": "bigint", "created": "string", "date": "string",
        "timeFrom": "string", "timeTo": "string", "state": "string", "visit_kind": "string",
        "reception_mode_choice": "string", "interview": "string", "examination": "string",
        "recommendation": "string", "note": "string", "visittype": "string", "last_revision": "string",
        "recognition_description": "string"}),
    "patient": ("gabinet.patient", {
        "insurance": "bigint", "registration_address": "bigint", "residence_address": "bigint",
        "supervisor": "bigint", "user": "bigint", "name": "string", "surname": "string", "pesel": "string",
        "rights": "string", "birthdate": "string", "date_of_birth": "string", "is_active": "string",
        "second_name": "string", "maiden_name": "string", "sex": "string", "email": "string",
        "telephone": "string", "identity_num": "string", "identity_type": "string", "place_of_birth": "string",
        "is_refugee": "string", "deceased_date": "string", "father_name": "string", "employer_nip": "string",
        "second_telephone": "string", "country": "string", "vip": "string"}),
    "person": ("gabinet.person", {
        "user": "bigint", "profile": "bigint", "pesel": "string", "pwz": "string", "telephone": "string",
        "academic_degree": "string", "erased": "string", "profession_code": "string"}),
    "user": ("auth.user", {"first_name": "string", "last_name": "string", "email": "string", "username": "string"}),
    "profile": ("gabinet.profile", {"role": "string", "specialties": "array<bigint>"}),
    "specialty": ("gabinet.specialty", {"name": "string"}),
    "department": ("gabinet.department", {"name": "string"}),
    "address": ("gabinet.address", {
        "country": "string", "province": "string", "city": "string", "postal_code": "string", "street": "string",
        "street_number": "string", "flat_number": "string"}),
    "custodian": ("gabinet.custodian", {
        "name": "string", "surname": "string", "sex": "string", "birthdate": "string", "pesel": "string",
        "phone": "string", "relation": "string"}),
    "office": ("gabinet.office", {"department": "string", "name": "string", "active": "string"}),
    "recognition": ("gabinet.recognition", {"visit": "bigint", "icd10": "bigint"}),
    "icd10": ("gabinet.icd10", {"code": "string"}),
    "medicalprocedure": ("gabinet.medicalprocedure", {"visit": "bigint", "icd9": "bigint"}),
    "icd9": ("gabinet.icd9", {"code": "string"}),
    "visitnotes": ("gabinet.visitnotes", {"visit": "bigint", "note": "string"}),
    "sickleave": ("gabinet.sickleave", {"visit": "bigint", "date_from": "string", "date_to": "string"}),
    "recipe": ("gabinet.recipe", {"visit": "bigint", "created": "string"}),
    "recipedrug": ("gabinet.recipedrug", {"recipe": "bigint", "drug": "bigint", "dosage": "string"}),
    "ver": ("gabinet.ver", {"name_text": "string", "name": "string", "ean13": "string"}),
    "patientpermanentdrug": ("gabinet.patientpermanentdrug", {
        "patient": "bigint", "drug": "bigint", "composition": "string", "recommendation": "string",
        "dosation": "string", "payment": "string"}),
    "nfzdeclaration": ("gabinet.nfzdeclaration", {
        "patient": "bigint", "personnel": "bigint", "department": "string", "type": "string",
        "creation_date": "string", "deletion_date": "string", "note": "string"}),
    "insurance": ("gabinet.insurance", {
        "patient": "bigint", "code": "string", "permissions_title": "string", "id_nfz": "string"}),
    "insurancedocuments": ("gabinet.insurancedocuments", {
        "insurance": "bigint", "document_name": "string", "nip": "string", "valid_from": "string",
        "valid_to": "string", "set_date": "string", "receive_date": "string", "competent_institution": "string",
        "issuing_authority": "string", "issuer": "string", "document_number": "string",
        "permission_basis": "string", "permission_type": "string"}),
    "vaccination": ("gabinet.vaccination", {
        "patient": "bigint", "vaccinator": "bigint", "person": "bigint", "drug": "string",
        "vaccination_site": "string", "vaccine_series": "string", "datetime": "string",
        "expiration_date": "string", "vaccination_area": "string", "vaccination_kind": "string", "dose": "string",
        "number_of_dose": "string"}),
}


def _typed_sql(name: str, dtype: str) -> str:
    """SQL for one source column read from the staged ``values`` map."""
    value = f"try_element_at(`values`, '{name}')"
    if dtype == "string":
        typed = value
    elif dtype == "array<bigint>":
        typed = f"transform(filter(split({value}, ','), k -> k != ''), k -> try_cast(k AS bigint))"
    else:
        typed = rf"try_cast(regexp_replace({value}, r'\A\s+|\s+\z', '') AS {dtype})"
    return f"{typed} AS `{name}`"


def source_table(staged: DataFrame, table: str) -> DataFrame:
    """One model's source table from staged records: ``id`` from pk, the named fields, NULL when absent.

    Relation keys are trimmed and read with ``try_cast``, so a blank or non-numeric key becomes NULL.
    """
    model, columns = SOURCE_MODELS[table]
    return (staged.where(F.col("model") == model)
            .selectExpr("try_cast(pk AS bigint) AS id", *[_typed_sql(n, t) for n, t in columns.items()]))


class ExportSources(dict):
    """Source tables of the staged export, each built when a target first asks for it.

    With ``tables`` only those tables are available; asking for another one is an error.
    """

    def __init__(self, staged: DataFrame, tables: list[str] | None = None):
        super().__init__()
        self._staged = staged
        self._tables = list(SOURCE_MODELS) if tables is None else list(tables)

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def build_all(self) -> None:
        """Build every source table now, before several threads share this mapping."""
        for name in self._tables:
            self[name]

    def __missing__(self, name: str) -> DataFrame:
        if name not in self._tables:
            raise KeyError(name)
        table = source_table(self._staged, name)
        self[name] = table
        return table


def stage_export(spark: SparkSession, objects: DataFrame, folder: str, tables: list[str] | None = None) -> DataFrame:
    """Write the staged records of an export partitioned by model and return them read back.

    ``tables`` names the source tables wanted; only their models are staged, so a job that builds one target
    does not shuffle and write the rest of the export.
    """
    models = None if tables is None else [SOURCE_MODELS[t][0] for t in tables]
    if models is not None:
        objects = objects.where(ex.may_hold_models(models))
    staged = staged_records(ex.parse_objects(objects), models)
    write_table(staged, f"{folder}/staged", partition_by=["model"])
    # The schema is given, so an export holding none of the models reads back as an empty table.
    return spark.read.schema(staged.schema).parquet(f"{folder}/staged")


def export_sources(staged: DataFrame) -> ExportSources:
    return ExportSources(staged)


def staged_sources(spark: SparkSession, tables_dir: str, names: list[str]) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in names}


# The source tables each target reads.
TARGET_SOURCES = {
    "visits": ["visit", "patient", "person", "office", "recognition", "icd10", "medicalprocedure", "icd9"],
    "visit_cards": ["visit", "person", "sickleave", "visitnotes", "recognition", "icd10", "medicalprocedure", "icd9",
                    "recipe", "recipedrug", "ver"],
    "patients": ["patient", "address", "custodian", "insurance"],
    "staff": ["person", "profile", "specialty", "user"],
    "permanent_drugs": ["patientpermanentdrug", "patient", "ver"],
    "care_declarations": ["nfzdeclaration", "patient", "person", "office", "custodian"],
    "units": ["office"],
    "entitlement_documents": ["insurancedocuments", "insurance", "patient"],
    "vaccinations": ["vaccination", "patient", "person"],
}

# Targets built and written at the same time by one migration run.
TARGET_WORKERS = 4

BUILDERS = {
    "visits": lambda src, run_ts: tg.build_visits(src, run_ts),
    "visit_cards": lambda src, run_ts: tg.build_visit_cards(src, run_ts),
    "patients": lambda src, run_ts: tg.build_patients(src),
    "staff": lambda src, run_ts: tg.build_staff(src),
    "permanent_drugs": lambda src, run_ts: tg.build_permanent_drugs(src, run_ts),
    "care_declarations": lambda src, run_ts: tg.build_care_declarations(src),
    "units": lambda src, run_ts: tg.build_units(src),
    "entitlement_documents": lambda src, run_ts: tg.build_entitlement_documents(src),
    "vaccinations": lambda src, run_ts: tg.build_vaccinations(src),
}


def write_counted(spark: SparkSession, result: tg.TargetResult, folder: str) -> tuple[DataFrame, dict[str, int]]:
    """Build the target once as a routed table, then write from it the target CSV (accepted rows), the
    rejected rows and the issues; return the accepted rows, read from the routed table, and how many rows were routed which way.

    The rows are counted while the routed table is written, so the counts cost no other pass.
    """
    base = f"{folder}/{result.name}"
    routed, metrics = observed(result.routed, result.name)
    write_table(routed, f"{base}/routed")
    written = result.over(spark.read.schema(result.routed.schema).parquet(f"{base}/routed"))
    accepted = written.accepted
    write_target_csv(accepted, f"{folder}/csv/{tg.FILES[result.name]}")
    write_table(written.rejected, f"{base}/rejected")
    write_table(written.issues, f"{base}/issues")
    return accepted, metrics.get


def write_target(spark: SparkSession, result: tg.TargetResult, folder: str) -> DataFrame:
    """Write a target with its rejected rows and issues, and return the accepted rows."""
    return write_counted(spark, result, folder)[0]


def export_target_job(spark: SparkSession, tables_dir: str, target: str, run_ts: str | None = None) -> DataFrame:
    """Stage the export, build one target, write its CSV file and quarantine; return the accepted rows."""
    folder = run_folder(spark, f"export_to_{target}")
    tables = TARGET_SOURCES[target]
    staged = stage_export(spark, ex.read_export_objects(spark, tables_dir), folder, tables)
    result = BUILDERS[target](ExportSources(staged, tables), run_timestamp(run_ts))
    return write_target(spark, result, folder)


def export_to_visits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_target_job(spark, tables_dir, "visits")


def export_to_visit_cards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_target_job(spark, tables_dir, "visit_cards")


def export_to_patients_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_target_job(spark, tables_dir, "patients")


def export_to_staff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_target_job(spark, tables_dir, "staff")


def export_to_permanent_drugs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_target_job(spark, tables_dir, "permanent_drugs")


def export_to_care_declarations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_target_job(spark, tables_dir, "care_declarations")


def export_to_entitlement_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_target_job(spark, tables_dir, "entitlement_documents")


def export_to_vaccinations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_target_job(spark, tables_dir, "vaccinations")


def export_to_units_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_target_job(spark, tables_dir, "units")


def written_code_lists(spark: SparkSession, src: dict[str, DataFrame], folder: str) -> tuple[DataFrame, DataFrame]:
    """The code lists of all visits as tables, as visits and cards both read them."""
    return tuple(spark.read.parquet(write_table(codes, f"{folder}/code_lists/{k}")) for k, codes in enumerate(tg.code_lists(src)))


def write_targets(spark: SparkSession, builders: dict[str, Callable[[], tg.TargetResult]], folder: str) -> dict[str, dict[str, int]]:
    """Build and write all targets and one log of their issues; return the row counts of each.

    The targets are independent Spark jobs; submitting them together lets the small ones share the cluster
    with the large ones instead of running one after another.
    """
    with ThreadPoolExecutor(max_workers=TARGET_WORKERS) as pool:
        counts = dict(zip(builders, pool.map(lambda build: write_counted(spark, build(), folder)[1], builders.values()), strict=True))
    issues = reduce(DataFrame.unionByName, [spark.read.parquet(f"{folder}/{name}/issues") for name in builders])
    write_table(issues, f"{folder}/issue_log")
    return counts


def migrate_export(spark: SparkSession, objects: DataFrame, folder: str, run_ts: str) -> DataFrame:
    """The whole migration of one export into ``folder``; returns the run summary.

    Records (corrupt ones included) are written first, then the staged models, then every target with its
    CSV file, rejected rows and issues. The summary has one row per target with rows read, accepted and
    rejected, plus one row for the export itself.
    """
    parsed, metrics = observed(ex.parse_objects(objects).withColumn("accepted", F.col("corrupt").isNull()), "export")
    write_table(parsed.drop("accepted"), f"{folder}/records")
    records = spark.read.parquet(f"{folder}/records")
    staged = staged_records(records)
    write_table(staged, f"{folder}/staged", partition_by=["model"])
    src = export_sources(spark.read.schema(staged.schema).parquet(f"{folder}/staged"))
    src.build_all()
    lists = written_code_lists(spark, src, folder)
    builders = {name: lambda build=build: build(src, run_ts) for name, build in BUILDERS.items()}
    builders |= {"visits": lambda: tg.build_visits(src, run_ts, lists=lists), "visit_cards": lambda: tg.build_visit_cards(src, run_ts, lists=lists)}
    counts = {"export": metrics.get} | write_targets(spark, builders, folder)
    rows = [(step, c["rows"], c["accepted"], c["rejected"]) for step, c in counts.items()]
    summary = spark.createDataFrame(rows, "step string, read bigint, accepted bigint, rejected bigint")
    write_table(summary, f"{folder}/summary")
    return spark.read.parquet(f"{folder}/summary")


def migrate_export_run_job(spark: SparkSession, tables_dir: str, run_ts: str | None = None) -> DataFrame:
    folder = run_folder(spark, "migration")
    return migrate_export(spark, ex.read_export_objects(spark, tables_dir), folder, run_timestamp(run_ts))


# ---- targets from the staged tables ------------------------------------------------------------------------


def units_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units from the staged office table: write jednostki.csv and report rejected departments as errors."""
    result = tg.build_units({"office": read_table(spark, tables_dir, "office")})
    return write_target(spark, result, run_folder(spark, "units"))


def permanent_drugs_job(spark: SparkSession, tables_dir: str, run_ts: str | None = None) -> DataFrame:
    src = staged_sources(spark, tables_dir, ["patientpermanentdrug", "patient", "ver"])
    result = tg.build_permanent_drugs(src, run_timestamp(run_ts))
    return write_target(spark, result, run_folder(spark, "permanent_drugs"))


def vaccinations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = tg.build_vaccinations(staged_sources(spark, tables_dir, ["vaccination", "patient", "person"]))
    return write_target(spark, result, run_folder(spark, "vaccinations"))


def drug_dosage(drugs: DataFrame) -> DataFrame:
    return drugs.select("id", "dosation", dosage_quantity("dosation").alias("quantity"),
                        dosage_unit_code("dosation").alias("unit_code"))


def drug_dosage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drug_dosage(read_table(spark, tables_dir, "patientpermanentdrug", ["id", "dosation"]))


def load_units_jdbc(spark: SparkSession, tables_dir: str, url: str, table: str,
                    properties: dict | None = None) -> DataFrame:
    """Create or replace a database table with the units target; return the table's content after the load."""
    result = tg.build_units({"office": read_table(spark, tables_dir, "office")})
    write_jdbc(result.accepted, url, table, properties=properties)
    return read_jdbc(spark, url, table, properties)


# ---- prescriptions from the export -------------------------------------------------------------------------


def prescription_summary(staged: DataFrame, name_fields: tuple[str, ...] = ("name_text",)) -> DataFrame:
    """Drug names prescribed at each visit, keys matched as exact text, in recipe-line key order.

    A drug's name is the first non-blank one of ``name_fields``; drugs without a name are left out. Dictionaries that carry
    their names in another field need that field named.
    """
    def model(m: str) -> DataFrame:
        return staged.where(F.col("model") == m)

    def value(name: str):
        return F.try_element_at(F.col("values"), F.lit(name))

    recipes = model("gabinet.recipe").select(F.col("pk").alias("_recipe"), value("visit").alias("visit")) \
        .where(F.col("visit").isNotNull())
    names = F.coalesce(*[F.when(not_blank(value(name)), value(name)) for name in name_fields])
    drugs = model("gabinet.ver").select(F.col("pk").alias("_drug"), names.alias("drug_name")) \
        .where(F.col("drug_name").isNotNull())
    lines = (model("gabinet.recipedrug")
             .select(F.col("pk"), value("recipe").alias("recipe"), value("drug").alias("drug"))
             .join(recipes, F.col("recipe") == F.col("_recipe"))
             .join(drugs, F.col("drug") == F.col("_drug")))
    order = F.struct(F.col("pk").try_cast("bigint").alias("k"), F.col("pk").alias("t"))
    per_visit = (lines.groupBy("visit")
                 .agg(F.array_sort(F.collect_list(F.struct(order.alias("o"), F.col("drug_name").alias("n"))))
                      .alias("_l")))
    return per_visit.select("visit", F.transform("_l", lambda e: e["n"]).alias("drugs"),
                            F.size("_l").cast("int").alias("n_drugs"))


def prescription_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    wanted = ["gabinet.recipe", "gabinet.recipedrug", "gabinet.ver"]
    records = ex.parse_objects(ex.read_export_objects(spark, tables_dir).where(ex.may_hold_models(wanted)))
    latest = ex.latest_objects(records, wanted)
    staged = latest.select("model", "pk", ex.last_field_map(F.col("fields")).alias("values"))
    # The three models are read from a written table, so the export is parsed once.
    folder = run_folder(spark, "prescriptions")
    write_table(staged, f"{folder}/staged", partition_by=["model"])
    return prescription_summary(spark.read.schema(staged.schema).parquet(f"{folder}/staged"))


# ---- the visits target from the staged tables ---------------------------------------------------------------

STAGED_VISIT_SOURCES = ["visit", "patient", "person", "recognition", "icd10"]


def staged_visits_target_job(spark: SparkSession, tables_dir: str, run_ts: str | None = None) -> DataFrame:
    """The accepted rows of the visits target built from the staged tables (no procedure links are staged)."""
    src = staged_sources(spark, tables_dir, STAGED_VISIT_SOURCES)
    return tg.build_visits(src, run_timestamp(run_ts)).accepted
