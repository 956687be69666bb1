"""Jobs over the raw export: ingest, cells, corrupt and repeated objects, filtering, JSON lines, staging.

Each ``*_job`` function takes the session and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import not_blank, strip_ws
from ..operators.validation import WARNING
from ..session import run_folder
from ..sources import export as ex
from ..sources.export_files import read_export_files
from ..sources.sinks import write_issues, write_json_lines, write_table
from ..sources.staged import read_table, scan_staged_files

RECORD_COLUMNS = ["object_id", "source_file", "model", "pk", "fields", "corrupt"]
DEFAULT_MODELS = ("gabinet.visit", "gabinet.patient")
# Per-model tables written at the same time when staging.
MODEL_WRITERS = 4


def ingest(objects: DataFrame) -> DataFrame:
    """Records of every export row; corrupt rows keep their text in ``corrupt``."""
    return ex.parse_objects(objects).select(*RECORD_COLUMNS)


def parsed_once(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Parse the export once into a records table below ``folder`` and return it read back.

    Jobs that use the records in several branches read the written table, so each branch scans only the
    columns it needs instead of parsing the XML again, and a lost executor re-reads the table instead of
    re-parsing.
    """
    write_table(ex.read_records(spark, tables_dir), f"{folder}/records")
    return spark.read.parquet(f"{folder}/records")


def export_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the export and write the records table; the result is the table as written."""
    path = write_table(ingest(ex.read_export_objects(spark, tables_dir)), f"{run_folder(spark, 'records')}/records")
    return spark.read.parquet(path)


def export_file_records(spark: SparkSession, path: str) -> DataFrame:
    """Read one large export file, or several, into records: parsed in parallel, written as a table and returned from it."""
    records = ingest(read_export_files(spark, path))
    back = spark.read.parquet(write_table(records, f"{run_folder(spark, 'file-records')}/records"))
    return ex.well_formed(back).select("model", "pk", "fields")


def field_cells(records: DataFrame) -> DataFrame:
    return ex.cells(records)


def export_field_cells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return field_cells(ex.read_records(spark, tables_dir))


def corrupt_objects(records: DataFrame) -> DataFrame:
    return (records.where(F.col("corrupt").isNotNull())
            .select("object_id", "source_file", F.col("corrupt").alias("xml"),
                    F.char_length("corrupt").cast("int").alias("length")))


def export_corrupt_objects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that are not one well-formed object, written to a quarantine table."""
    bad = corrupt_objects(ex.read_records(spark, tables_dir))
    path = write_table(bad, f"{run_folder(spark, 'quarantine')}/corrupt_objects")
    return spark.read.parquet(path)


def duplicate_objects(records: DataFrame) -> DataFrame:
    """(model, pk) keys held by two or more well-formed rows, and whether all copies have the same fields.

    Copies agree when the smallest and the largest field list are equal, which compares names, attributes,
    values, NULL markers and nested keys in order.
    """
    return (ex.well_formed(records).groupBy("model", "pk")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("fields").alias("_lo"), F.max("fields").alias("_hi"),
                 F.min("object_id").alias("first_object_id"), F.max("object_id").alias("last_object_id"))
            .where(F.col("copies") >= 2)
            .select("model", "pk", "copies", (F.col("_lo") == F.col("_hi")).alias("identical"),
                    "first_object_id", "last_object_id"))


def export_duplicate_objects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_objects(ex.read_records(spark, tables_dir))


def filter_models(records: DataFrame, models: tuple[str, ...] | list[str] = DEFAULT_MODELS) -> DataFrame:
    return (ex.well_formed(records).where(F.col("model").isin(*models))
            .select("object_id", "source_file", "model", "pk", "fields"))


def export_filter_models_job(spark: SparkSession, tables_dir: str,
                             models: tuple[str, ...] | list[str] = DEFAULT_MODELS) -> DataFrame:
    objects = ex.read_export_objects(spark, tables_dir).where(ex.may_hold_models(models))
    return filter_models(ex.parse_objects(objects), models)


def json_lines(records: DataFrame) -> DataFrame:
    """One JSON document per well-formed object: model, pk and a fields object.

    Values are strings, null for ``<None></None>`` and arrays of key strings for many-to-many fields; a name
    repeated in one object keeps its last value.
    """
    last = ex.last_named_fields(F.col("fields"))
    as_variant = F.transform(last, lambda f: F.when(f["refs"].isNotNull(), f["refs"].cast("variant"))
                             .otherwise(f["value"].cast("variant")))
    doc = F.struct("model", "pk", F.map_from_arrays(F.transform(last, lambda f: f["name"]), as_variant)
                   .alias("fields"))
    return ex.well_formed(records).select(
        "object_id", F.to_json(doc, {"ignoreNullFields": "false"}).alias("json"))


def export_to_json_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render the export as JSON lines, write the files and return what was written."""
    docs = json_lines(ex.read_records(spark, tables_dir))
    folder = run_folder(spark, "json_lines")
    write_table(docs, f"{folder}/documents")
    written = spark.read.parquet(f"{folder}/documents")
    write_json_lines(written, "json", f"{folder}/jsonl")
    return written


def staged_records(records: DataFrame, models: list[str] | None = None) -> DataFrame:
    """One row per (model, pk), the row with the highest object_id winning, with its field values as a map.

    ``models`` keeps only those models, before the shuffle that picks the latest copies.
    """
    latest = ex.latest_objects(records, models)
    return latest.select("model", "pk", "object_id", ex.last_field_map(F.col("fields")).alias("values"))


def column_names(fields: list[str]) -> dict[str, str]:
    """The columns of a model's fields in its table.

    Fields named like the table's own key columns get a prefix. Of names that differ in case only, which a table can't hold together, all but
    the first get a number.
    """
    columns, taken = {}, {"pk", "object_id"}
    for field in fields:
        name = base = f"field_{field}" if field.lower() in ("pk", "object_id") else field
        number = 1
        while name.lower() in taken:
            number += 1
            name = f"{base}_{number}"
        taken.add(name.lower())
        columns[field] = name
    return columns


def write_model_tables(spark: SparkSession, staged: DataFrame, path: str) -> dict[str, str]:
    """Write the staged records partitioned by model, then one wide table per model.

    A model's table has ``pk``, ``object_id`` and one string column per field name seen in that model, NULL
    where an object lacks the field; ``column_names`` says how it is named. Each per-model write reads only its own partition.
    """
    records_path = write_table(staged, f"{path}/records", partition_by=["model"])
    # Without the schema, models with numbers for names would come back as numbers.
    staged_back = spark.read.schema(staged.schema).parquet(records_path)
    names = (staged_back.select("model", F.explode(F.map_keys("values")).alias("name")).distinct()
             .groupBy("model").agg(F.sort_array(F.collect_list("name")).alias("names")))

    def write_model(row) -> tuple[str, str]:
        model_rows = staged_back.where(F.col("model") == row["model"])
        cols = [F.col("pk"), F.col("object_id")] + [F.col("values")[n].alias(c) for n, c in column_names(row["names"]).items()]
        return row["model"], write_table(model_rows.select(*cols), f"{path}/tables/{row['model']}")

    # One small job per model, bounded by the number of models; they are submitted together so that the
    # many small models share the cluster instead of queueing behind each other.
    with ThreadPoolExecutor(max_workers=MODEL_WRITERS) as pool:
        return dict(pool.map(write_model, names.collect()))


def export_stage_models_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage every model as its own table; the result is the staged records as written."""
    folder = run_folder(spark, "staged")
    staged = staged_records(ex.read_records(spark, tables_dir))
    write_model_tables(spark, staged, folder)
    return spark.read.schema(staged.schema).parquet(f"{folder}/records").select("model", "pk", "object_id", "values")


def dangling_references(records: DataFrame) -> DataFrame:
    """References between export objects that point at no object of the target model.

    A reference is a field with both a relation kind and a target model: its value for a key field, or each
    nested key of a many-to-many field; a NULL or blank value refers to nothing. Keys are compared as exact text
    with the target objects' pk. One row per distinct (model, pk, field, target model, key), with
    ``target_exported`` telling whether the export holds any object of the target model at all, so that a
    model left out of the export can be told apart from single missing rows.
    """
    refs = (ex.cells(records).where(F.col("rel").isNotNull() & F.col("to").isNotNull())
            .select("model", "pk", "name", "to",
                    F.explode(F.when(F.col("refs").isNotNull(), F.col("refs"))
                              .otherwise(F.array(F.col("value")))).alias("key"))
            .where(not_blank("key"))
            .distinct())
    objects = ex.well_formed(records)
    keys = objects.select(F.col("model").alias("_to"), F.col("pk").alias("_key")).distinct()
    exported = objects.select(F.col("model").alias("_model")).distinct().withColumn("_exported", F.lit(True))
    dangling = refs.join(keys, (F.col("to") == F.col("_to")) & (F.col("key") == F.col("_key")), "left_anti")
    return (dangling.join(exported, F.col("to") == F.col("_model"), "left")
            .select("model", "pk", "name", "to", "key",
                    F.coalesce(F.col("_exported"), F.lit(False)).alias("target_exported")))


def export_reference_orphans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the export once and list every reference that points at no exported object."""
    return dangling_references(parsed_once(spark, tables_dir, run_folder(spark, "export_orphans")))


def translated_codes(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Every coded value of the latest objects with its target code; ``known`` tells a value without a code from an unknown one.

    A field is coded when ``codes`` names it with its model. Of several rows for one source value the one with the lowest id
    counts.
    """
    coded = codes.groupBy("model").agg(F.collect_set("field").alias("_coded"))
    # Only the coded fields' values go through the search for the latest objects.
    values = F.transform(F.filter("fields", lambda f: F.array_contains("_coded", f["name"])),
                         lambda f: F.struct(f["name"].alias("field"), strip_ws(f["value"]).alias("value")))
    last = F.filter("_values", lambda f, i: ~F.exists(F.slice("_values", i + 2, F.size("_values")), lambda g: g["field"] == f["field"]))
    latest = (ex.well_formed(records).join(coded, "model").select("model", "pk", "object_id", values.alias("_values"))
              .groupBy("model", "pk").agg(F.max_by("_values", "object_id").alias("_values")))
    targets = (codes.select("model", "field", strip_ws("source_value").alias("value"), "id", "target_code")
               .where(F.col("value").isNotNull()).groupBy("model", "field", "value")
               .agg(F.min_by(F.struct("target_code"), "id").alias("_target")))
    return (latest.select("model", "pk", F.inline(last)).where(not_blank("value"))
            .join(targets, ["model", "field", "value"], "left")
            .select("model", "pk", "field", "value", F.col("_target.target_code").alias("code"), F.col("_target").isNotNull().alias("known")))


def export_code_translation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Translate the export's coded fields; each unknown value is logged once, as a warning with its number of objects."""
    folder = run_folder(spark, "code_translation")
    codes = translated_codes(ex.read_records(spark, tables_dir), read_table(spark, tables_dir, "code_table"))
    back = spark.read.parquet(write_table(codes, f"{folder}/codes"))
    unknown = back.where("not known").groupBy("model", "field", "value").agg(F.count(F.lit(1)).alias("objects"))
    write_issues(unknown.select("*", F.lit("code_unknown").alias("rule"), F.lit(WARNING).alias("severity")), "export_code_translation")
    return back


# Columns read from the staged declarations files.
DECLARATION_COLUMNS = {"id": "bigint", "patient": "bigint", "personnel": "bigint", "department": "bigint", "type": "string",
                       "creation_date": "string", "deletion_date": "string", "note": "string"}


def staged_text_scan_job(spark: SparkSession, tables_dir: str, model: str = "gabinet.nfzdeclaration",
                         columns: dict[str, str] = DECLARATION_COLUMNS) -> DataFrame:
    return scan_staged_files(read_table(spark, tables_dir, "staged_file"), model, columns)
