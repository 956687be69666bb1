"""Checks before an import: objects that something they need keeps out, and finished target files against their definitions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.identifiers import pesel_valid
from ..functions.text import is_blank, not_blank
from ..operators.lookups import exists_flag
from ..session import run_folder
from ..sources import export as ex
from ..sources.sinks import write_issues, write_table
from ..sources.staged import read_staged_files
from .visit_jobs import RECEPTION_MODES

# The links without which an object can't be imported, by model.
NEEDED_LINKS = {
    "gabinet.visit": ["patient", "doctor", "office"],
    **dict.fromkeys(["gabinet.recognition", "gabinet.medicalprocedure", "gabinet.visitnotes", "gabinet.sickleave", "gabinet.recipe"], ["visit"]),
    "gabinet.recipedrug": ["recipe"],
    "gabinet.nfzdeclaration": ["patient", "department"],
    **dict.fromkeys(["gabinet.insurance", "gabinet.vaccination", "gabinet.patientpermanentdrug"], ["patient"]),
    "gabinet.insurancedocuments": ["insurance"],
}


def needed_links(objects: DataFrame, needed: Mapping[str, list[str]]) -> DataFrame:
    """One row for each link that an object needs: ``model``, ``pk``, ``link`` and the ``to`` and ``key`` that it names, NULL where it names nothing."""
    names = F.create_map(*chain.from_iterable((F.lit(model), F.array(*map(F.lit, links))) for model, links in needed.items()))
    rows = objects.where(F.col("model").isin(*needed)).select("model", "pk", ex.last_named_fields(F.col("fields")).alias("fields"), F.explode(names[F.col("model")]).alias("link"))
    own = F.get(F.filter("fields", lambda f: f["name"] == F.col("link")), F.lit(0))
    key = ex.field_value_text(own)
    return rows.select("model", "pk", "link", own["to"].alias("to"), F.when(not_blank(key), key).alias("key"))


def lost_objects(objects: DataFrame, needed: Mapping[str, list[str]] = NEEDED_LINKS) -> DataFrame:
    """Objects that can't be imported, with the ``links`` that keep them out and the number of ``hops`` to the nearest broken one.

    ``objects`` has one row for each model and key. A link is broken when it names nothing or no object. An object is lost when a link that it needs is
    broken or names a lost object. Each round finds those that name an object lost in the round before, so there are as many rounds as links in a
    chain.
    """
    spark, folder = objects.sparkSession, run_folder(objects.sparkSession, "lost-objects")
    links = spark.read.parquet(write_table(needed_links(objects, needed), f"{folder}/links"))
    found = objects.select(F.col("model").alias("to"), F.col("pk").alias("key"))
    broken = links.join(found, ["to", "key"], "left_anti").select("model", "pk", "link")
    newest = spark.read.parquet(write_table(broken.withColumn("hops", F.lit(1)), f"{folder}/lost/1"))
    causes, lost, hops = newest, newest.select("model", "pk").distinct(), 1
    while not newest.isEmpty():
        hops += 1
        named = newest.select(F.col("model").alias("to"), F.col("pk").alias("key")).distinct()
        # All links to lost objects count as causes, also those of objects that were lost before.
        more = links.join(named, ["to", "key"], "left_semi").select("model", "pk", "link", F.lit(hops).alias("hops"))
        more = spark.read.parquet(write_table(more, f"{folder}/causes/{hops}"))
        newest = spark.read.parquet(write_table(more.join(lost, ["model", "pk"], "left_anti"), f"{folder}/lost/{hops}"))
        causes, lost = causes.unionByName(more), lost.unionByName(newest.select("model", "pk").distinct())
    return causes.groupBy("model", "pk").agg(F.min("hops").cast("int").alias("hops"), F.array_sort(F.collect_set("link")).alias("links"))


def export_lost_objects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The objects of an export that can't be imported, as something that they need is missing."""
    return lost_objects(ex.latest_objects(ex.read_records(spark, tables_dir)).select("model", "pk", "fields"))


@dataclass(frozen=True)
class FileDefinition:
    """What the records of one target file must hold: columns with their formats and codes, and references as column, file and column there."""

    columns: list[str]
    key: str = "IdImport"
    required: tuple[str, ...] = ()
    stamps: tuple[str, ...] = ()
    pesels: tuple[str, ...] = ()
    codes: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    references: tuple[tuple[str, str, str], ...] = ()


TARGET_FILES = {
    "pacjenci": FileDefinition(["IdImport", "Pesel"], required=("IdImport",), pesels=("Pesel",)),
    "wizyty": FileDefinition(["IdImport", "PacjentIdImport", "DataUtworzenia", "DataOd", "TrybPrzyjecia", "Wywiad"], required=("IdImport", "DataOd", "TrybPrzyjecia"), stamps=("DataUtworzenia", "DataOd"),
                             codes={"TrybPrzyjecia": RECEPTION_MODES}, references=(("PacjentIdImport", "pacjenci", "IdImport"),)),
}
STAMP = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _is_stamp(value: Column) -> Column:
    return value.rlike(STAMP) & value.try_cast("timestamp_ntz").isNotNull()


def file_issues(files: Mapping[str, DataFrame], definitions: Mapping[str, FileDefinition] = TARGET_FILES) -> DataFrame:
    """Each value that breaks a rule of its file, with the number of ``records`` that hold it under one key.

    Values are compared exactly as written. Blank ones break only the rule that requires them. ``duplicate`` means that several records of a file have one key,
    ``reference`` that no record of another file has the value.
    """
    found = []
    for name, definition in definitions.items():
        rows = files[name]
        checks = [("required", c, is_blank(c)) for c in definition.required]
        checks += [("format", c, not_blank(c) & ~_is_stamp(F.col(c))) for c in definition.stamps]
        checks += [("format", c, not_blank(c) & ~pesel_valid(c)) for c in definition.pesels]
        checks += [("code", c, not_blank(c) & ~F.col(c).isin(*codes)) for c, codes in definition.codes.items()]
        for column, other, target in definition.references:
            rows = exists_flag(rows, column, files[other], target, f"{column} exists")
            checks.append(("reference", column, not_blank(column) & ~F.col(f"{column} exists")))
        broken = [F.when(F.coalesce(test, F.lit(False)), F.struct(F.lit(c).alias("column"), F.lit(rule).alias("rule"), (F.lit(None).cast("string") if rule == "required" else F.col(c)).alias("value"))) for rule, c, test in checks]
        key = F.col(definition.key).alias("IdImport")
        found.append(rows.select(key, F.inline(F.array_compact(F.array(*broken)))).groupBy("IdImport", "column", "rule", "value").agg(F.count(F.lit(1)).alias("records")).select(F.lit(name).alias("file"), "*"))
        repeated = rows.where(not_blank(definition.key)).groupBy(key).agg(F.count(F.lit(1)).alias("records")).where("records > 1")
        found.append(repeated.select(F.lit(name).alias("file"), "IdImport", F.lit(definition.key).alias("column"), F.lit("duplicate").alias("rule"), F.col("IdImport").alias("value"), "records"))
    return reduce(DataFrame.unionByName, found)


def validate_target_files(spark: SparkSession, paths: Mapping[str, str], definitions: Mapping[str, FileDefinition] = TARGET_FILES) -> DataFrame:
    """Check target files before they are imported; the issues are also written to the job's log."""
    files = {name: read_staged_files(spark, paths[name], dict.fromkeys(definition.columns, "string")) for name, definition in definitions.items()}
    return spark.read.parquet(write_issues(file_issues(files, definitions), "target_file_validation"))
