"""Reading the raw XML export: one ``<object model=.. pk=..>`` element per row.

Each object is parsed with Spark's built-in ``from_xml`` against an all-string schema, so identifiers such as
``02270803624`` keep their leading zeros and nothing is inferred. A row is *well-formed* when it is exactly one
well-formed element named ``object`` carrying ``model`` and ``pk`` attributes, with only white space and comments around it.

The parse yields the canonical *records* frame::

    object_id, source_file, model, pk,
    fields array<struct<name, type, rel, to, value, is_null, refs array<string>>>,
    corrupt   (the raw text of a row that is not well-formed, else NULL)

``value`` is the element text with entities decoded, '' for an empty element, NULL for ``<None></None>`` and
for many-to-many fields, whose nested ``<object pk=..>`` keys go to ``refs`` instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A row's text is parsed inside an element of its own, so that whatever stands beside the object shows: more objects in
# ``object``, text in ``_VALUE`` and other elements in ``xs_any``.
ROW_START, ROW_END = "<export-row>", "</export-row>"
XML_SCHEMA = (
    "object array<struct<_model: string, _pk: string, "
    "field: array<struct<_name: string, _type: string, _rel: string, _to: string, _VALUE: string, "
    "None: string, object: array<struct<_pk: string>>>>>>, _VALUE string, xs_any array<string>, "
    # The corrupt-record column must come last: placed earlier, valid records lose their fields.
    "_corrupt_record string"
)
XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
}
MANY_TO_MANY = "ManyToManyRel"
FIELD_TYPE = ("struct<name:string,type:string,rel:string,to:string,value:string,is_null:boolean,"
              "refs:array<string>>")

# Raw text of each field element, in document order, to recover white-space-only values.
_FIELD_INNER = r"(?s)<field\b(?:[^<>]*?/>|[^<>]*>(.*?)</field>)"


def _well_formed(row: Column, parsed: Column) -> Column:
    """True when the row holds one ``object`` element with its keys, and nothing but white space and comments beside it."""
    alone = F.coalesce(F.size(row["object"]) == 1, F.lit(False)) & row["_VALUE"].isNull() & row["xs_any"].isNull()
    return row["_corrupt_record"].isNull() & alone & parsed["_model"].isNotNull() & parsed["_pk"].isNotNull()


# White space written as character references: tab, line feed, carriage return and space.
_SPACES = {r"\t": "(?:0*9|[xX]0*9)", r"\n": "(?:0*10|[xX]0*[aA])", r"\r": "(?:0*13|[xX]0*[dD])", " ": "(?:0*32|[xX]0*20)"}
_SPACE_REFERENCE = f"&#(?:{'|'.join(_SPACES.values())});"


def _decoded_spaces(text: str) -> str:
    for space, number in _SPACES.items():
        text = f"regexp_replace({text}, r'&#{number};', '{space}')"
    return text


# The canonical field list from the parsed ``field`` array of ``_p`` and the raw field texts ``_inner``, as one
# SQL higher-order function. The raw texts are extracted only for a field that from_xml reports as empty, which
# is rare, instead of for every row. A many-to-many field (rel ManyToManyRel, or nested objects) has no value and lists
# the nested keys in ``refs``. from_xml turns a white-space-only text into NULL, like an empty element; the raw
# text of the same field tells them apart.
_FIELDS_SQL = rf"""
coalesce(transform(_p.field, (f, i) -> named_struct(
    'name', f._name, 'type', f._type, 'rel', f._rel, 'to', f._to,
    'value', CASE WHEN coalesce(f._rel = '{MANY_TO_MANY}' OR f.object IS NOT NULL, false) OR f.None IS NOT NULL
                  THEN CAST(NULL AS STRING)
                  ELSE coalesce(f._VALUE,
                                CASE WHEN f._VALUE IS NULL AND f.None IS NULL AND f.object IS NULL
                                          AND get(regexp_extract_all(_xml, r'{_FIELD_INNER}', 1), i)
                                              RLIKE r'\A(?:\s|{_SPACE_REFERENCE})+\z'
                                     THEN {_decoded_spaces(f"get(regexp_extract_all(_xml, r'{_FIELD_INNER}', 1), i)")} END,
                                '') END,
    'is_null', f.None IS NOT NULL AND NOT coalesce(f._rel = '{MANY_TO_MANY}' OR f.object IS NOT NULL, false),
    'refs', CASE WHEN coalesce(f._rel = '{MANY_TO_MANY}' OR f.object IS NOT NULL, false)
                 THEN coalesce(transform(f.object, o -> o._pk), CAST(array() AS array<string>)) END)),
    CAST(array() AS array<{FIELD_TYPE}>))
"""


def parse_objects(objects: DataFrame, xml_col: str = "xml") -> DataFrame:
    """Parse raw export rows into records; every other column of ``objects`` is kept."""
    xml = F.col(xml_col)
    parsed = F.from_xml(F.concat(F.lit(ROW_START), xml, F.lit(ROW_END)), XML_SCHEMA, XML_OPTIONS)
    others = [c for c in objects.columns if c != xml_col]
    # The costly per-row steps come out of a one-element generator: Catalyst keeps filters on generated columns
    # above it, so a later filter such as "well-formed only" cannot copy the parse into itself and run it again.
    staged = objects.select(*others, xml.alias("_xml"), F.explode(F.array(parsed)).alias("_row"))
    staged = staged.select(*others, "_xml", "_row", F.get("_row.object", F.lit(0)).alias("_p"))
    staged = staged.select(*others, "_xml", "_p", F.coalesce(_well_formed(F.col("_row"), F.col("_p")), F.lit(False)).alias("_ok"))
    ok = F.col("_ok")
    return staged.select(
        *others,
        F.when(ok, F.col("_p._model")).alias("model"),
        F.when(ok, F.col("_p._pk")).alias("pk"),
        F.when(ok, F.expr(_FIELDS_SQL)).alias("fields"),
        F.when(~ok, F.col("_xml")).alias("corrupt"),
    )


def may_hold_models(models: list[str] | tuple[str, ...], xml_col: str = "xml") -> Column:
    """A cheap text test that is true for every export row whose object belongs to one of ``models``.

    The model name must appear in the text, unless the text holds an entity reference, which could spell the
    name differently. Filtering raw rows by it before parsing skips the parse of most other models' rows
    without ever losing a wanted one; the exact model test still follows the parse.
    """
    text = F.col(xml_col)
    test = text.contains("&")
    for model in models:
        test = test | text.contains(model)
    return test


def read_export_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export staged as a table of (object_id, source_file, xml)."""
    return spark.read.parquet(f"{tables_dir}/export_objects.parquet")


def read_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every row of the export table, corrupt ones included."""
    return parse_objects(read_export_objects(spark, tables_dir))


def well_formed(records: DataFrame) -> DataFrame:
    return records.where(F.col("corrupt").isNull())


def field_value_text(field: Column) -> Column:
    """A field's value as one text: its value, or for many-to-many fields the nested keys joined by ','."""
    return F.when(field["refs"].isNotNull(), F.array_join(field["refs"], ",")).otherwise(field["value"])


def cells(records: DataFrame) -> DataFrame:
    """One row per field of every well-formed record, with its 1-based position."""
    return (well_formed(records)
            .select("object_id", "model", "pk", F.posexplode("fields").alias("pos", "f"))
            .select("object_id", "model", "pk", (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("f.name").alias("name"), F.col("f.type").alias("type"), F.col("f.rel").alias("rel"),
                    F.col("f.to").alias("to"), F.col("f.value").alias("value"),
                    F.col("f.is_null").alias("is_null"), F.col("f.refs").alias("refs")))


def last_named_fields(fields: Column) -> Column:
    """The fields that have a name, the last one of each name."""
    named = F.filter(fields, lambda f: f["name"].isNotNull())
    return F.filter(named, lambda f, i: ~F.exists(F.slice(named, i + 2, F.size(named) + 1), lambda g: g["name"] == f["name"]))


def last_field_map(fields: Column) -> Column:
    """Map of field name to value text; a name repeated in one object keeps its last occurrence."""
    named = last_named_fields(fields)
    return F.map_from_arrays(F.transform(named, lambda f: f["name"]), F.transform(named, field_value_text))


def latest_objects(records: DataFrame, models: list[str] | None = None) -> DataFrame:
    """Well-formed records, one per (model, pk): of several rows the one with the highest object_id wins."""
    rows = well_formed(records)
    if models is not None:
        rows = rows.where(F.col("model").isin(*models))
    best = F.max_by(F.struct(*[c for c in rows.columns if c not in ("model", "pk")]), F.col("object_id"))
    return rows.groupBy("model", "pk").agg(best.alias("_w")).select("model", "pk", "_w.*")
