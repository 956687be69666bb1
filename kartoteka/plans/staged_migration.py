"""The whole migration from staged tables and staged model files into the nine target files."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import not_blank, strip_ws
from ..operators.validation import WARNING
from ..session import run_folder
from ..sources.sinks import write_issues, write_table
from ..sources.staged import read_table, scan_staged_files
from . import targets as tg
from .migration import BUILDERS, SOURCE_MODELS, TARGET_WORKERS, staged_sources, write_targets, written_code_lists
from .visit_jobs import run_timestamp

TABLES = ["visit", "patient", "person", "address", "custodian", "office", "recognition", "icd10", "visitnotes", "vaccination", "patientpermanentdrug", "ver"]
# Models that come as delimited files. Each record of the first two is a target row of its own, so repeats stay.
RECORDS = ["nfzdeclaration", "insurancedocuments"]
LINKED = ["insurance", "medicalprocedure", "icd9", "sickleave", "recipe", "recipedrug", "user", "profile"]

Codes = dict[tuple[str, str], dict[str, str]]


def file_source(files: DataFrame, name: str) -> DataFrame:
    """One source table from the delimited files of its model."""
    model, columns = SOURCE_MODELS[name]
    rows = scan_staged_files(files, model, {"id": "bigint"} | {c: "string" if dtype == "array<bigint>" else dtype for c, dtype in columns.items()})
    for column in (c for c, dtype in columns.items() if dtype == "array<bigint>"):
        rows = rows.withColumn(column, F.expr(f"transform(filter(split({column}, ','), k -> trim(k) != ''), k -> try_cast(trim(k) AS bigint))"))
    # Rows that others point at, or that are gathered by parent, must not come twice.
    return rows.where("id IS NOT NULL").dropDuplicates(["id"]) if name in LINKED else rows


def file_sources(spark: SparkSession, files: DataFrame, folder: str) -> dict[str, DataFrame]:
    """The source tables that delimited files hold, each parsed once and written as a table, several at a time."""

    def written(name: str) -> DataFrame:
        rows = file_source(files, name)
        return spark.read.schema(rows.schema).parquet(write_table(rows, f"{folder}/sources/{name}"))

    names = [*RECORDS, *LINKED]
    with ThreadPoolExecutor(max_workers=TARGET_WORKERS) as pool:
        return dict(zip(names, pool.map(written, names), strict=True))


def code_dictionaries(table: DataFrame) -> Codes:
    """Target codes by model and field. A code table has a row for each value of a coded field, so it fits into memory."""
    rows = table.where("source_value IS NOT NULL").select("model", "field", strip_ws("source_value").alias("value"), "id", "target_code").orderBy(F.desc("id")).collect()
    codes: Codes = {}
    for r in rows:
        codes.setdefault((r["model"], r["field"]), {})[r["value"]] = r["target_code"]
    return codes


def values_without_code(src: dict[str, DataFrame], codes: Codes) -> DataFrame:
    """Each value of a coded field that the code table lacks, with its number of rows, as a warning."""
    names = {model: name for name, (model, _) in SOURCE_MODELS.items()}
    found = []
    for (model, field), known in codes.items():
        if names.get(model) in src and field in src[names[model]].columns:
            value = strip_ws(field)
            rows = src[names[model]].where(not_blank(field) & ~value.isin(*known)).groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("rows"))
            found.append(rows.select(F.lit(model).alias("model"), F.lit(field).alias("field"), "value", "rows", F.lit("code_unknown").alias("rule"), F.lit(WARNING).alias("severity")))
    empty = next(iter(src.values())).sparkSession.createDataFrame([], "model string, field string, value string, rows bigint, rule string, severity string")
    return reduce(DataFrame.unionByName, found, empty)


def migrate_staged(spark: SparkSession, src: dict[str, DataFrame], codes: Codes, folder: str, run_ts: str) -> DataFrame:
    """Build all targets from ``src`` into ``folder``; returns the number of records read, written and rejected for each target file."""

    def table(model: str, field: str, case=str) -> dict[str, str]:
        return {case(value): code for value, code in codes.get((model, field), {}).items() if code is not None}

    lists = written_code_lists(spark, src, folder)
    builders = {name: lambda build=build: build(src, run_ts) for name, build in BUILDERS.items()}
    builders |= {
        # The units file is keyed by department, so visits name their unit by it too.
        "visits": lambda: tg.build_visits(src, run_ts, table("gabinet.visit", "visittype"), lists, units_by_department=True),
        "visit_cards": lambda: tg.build_visit_cards(src, run_ts, lists=lists),
        "patients": lambda: tg.build_patients(src, table("gabinet.patient", "rights"), table("gabinet.patient", "identity_type", str.lower) or tg.IDENTITY_TYPES,
                                              table("gabinet.custodian", "relation", str.lower) or tg.RELATIONS),
        "staff": lambda: tg.build_staff(src, table("gabinet.profile", "role", str.upper)),
    }
    counts = write_targets(spark, builders, folder)
    rows = [(tg.FILES[name].removesuffix(".csv"), c["rows"], c["accepted"], c["rejected"]) for name, c in counts.items()]
    summary = spark.createDataFrame(rows, "target string, read bigint, written bigint, rejected bigint")
    return spark.read.parquet(write_table(summary, f"{folder}/summary"))


def migrate_staged_run_job(spark: SparkSession, tables_dir: str, run_ts: str | None = None) -> DataFrame:
    """Convert all staged tables and files into the nine target files; coded values without a code are logged as warnings."""
    folder = run_folder(spark, "staged-migration")
    src = staged_sources(spark, tables_dir, TABLES) | file_sources(spark, read_table(spark, tables_dir, "staged_file"), folder)
    codes = code_dictionaries(read_table(spark, tables_dir, "code_table"))
    write_issues(values_without_code(src, codes), "migrate_staged_run")
    return migrate_staged(spark, src, codes, folder, run_timestamp(run_ts))
