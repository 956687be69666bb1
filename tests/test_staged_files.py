"""Whole delimited files in a table, code translation and duplicate patients on small made-up input."""

from __future__ import annotations

import csv
import io

from kartoteka.operators.groups import linked_groups
from kartoteka.plans.export_jobs import DECLARATION_COLUMNS, staged_text_scan_job, translated_codes
from kartoteka.sources.export import parse_objects
from kartoteka.sources.staged import scan_staged_files

from .helpers import norm, spark_rows


def test_scan_reads_quotes_line_feeds_and_missing_columns(spark):
    # Made-up files: quoted separators, quotes and line feeds, empty lines, short records and keys that aren't numbers.
    files = [("m", 'id;note;old\n 1 ;"a;""b""\nc";x\n\n2;""\nz7;in "the" middle;\n;;\n'), ("m", '\n"note";"id"\n"""";-3'),
             ("m", "id;note\n"), ("m", ""), ("m", None), ("other", "id;note\n9;no\n")]
    df = scan_staged_files(spark.createDataFrame(files, "model string, content string"), "m", {"id": "bigint", "note": "string", "later": "string"})
    assert sorted(map(repr, map(tuple, df.collect()))) == sorted(map(repr, [
        (1, 'a;"b"\nc', None), (2, None, None), (None, 'in "the" middle', None), (None, None, None), (-3, '"', None)]))


def test_scan_agrees_with_a_csv_reader(spark, data_root):
    tables = f"{data_root}/sf0.01"
    expected = []
    for row in spark.read.parquet(f"{tables}/staged_file.parquet").where("model = 'gabinet.nfzdeclaration'").collect():
        for record in csv.DictReader(io.StringIO(row["content"], newline=""), delimiter=";"):
            values = [record.get(name) or None for name in DECLARATION_COLUMNS]
            numbers = [int(v) if v and v.strip().lstrip("-").isdigit() else None for v in values[:4]]
            expected.append(tuple(norm(v) for v in numbers + values[4:]))
    got = spark_rows(staged_text_scan_job(spark, tables))
    assert sorted(map(repr, got.elements())) == sorted(map(repr, expected))


def test_codes_come_from_the_latest_object_and_the_first_row_of_a_value(spark):
    # Made-up objects: an older copy, a repeated field, an unknown value, a NULL and a field without codes.
    field = '<field name="{}" type="CharField">{}</field>'.format
    objects = [(1, "1", field("rights", "old")), (2, "1", field("rights", "x") + field("rights", " X ") + field("name", "X")),
               (3, "2", field("rights", "x") + field("sex", "K")), (4, "3", field("rights", "<None></None>"))]
    rows = [(i, f'<object model="p" pk="{pk}">{fields}</object>') for i, pk, fields in objects]
    records = parse_objects(spark.createDataFrame(rows, "object_id bigint, xml string"))
    codes = spark.createDataFrame([(2, "p", "sex", "K", "2"), (1, "p", "sex", "K ", "1"), (3, "p", "rights", "X", None), (4, "p", "rights", None, "9")],
                                  "id bigint, model string, field string, source_value string, target_code string")
    assert {tuple(r) for r in translated_codes(records, codes).collect()} == {
        ("p", "1", "rights", "X", None, True), ("p", "2", "rights", "x", None, False), ("p", "2", "sex", "K", "1", True)}


def test_linked_groups_follow_long_chains(spark):
    chain = [(i, i + 1) for i in range(1, 60)] + [(101, 100), (102, 101), (5, 5), (101, 100)]
    groups = linked_groups(spark.createDataFrame(chain, "a bigint, b bigint"))
    assert {tuple(r) for r in groups.collect()} == {(i, 1) for i in range(1, 61)} | {(i, 100) for i in (100, 101, 102)}


def test_a_filter_on_values_does_not_cut_records_again(spark):
    files = spark.createDataFrame([("m", "id;name\n1;a\n;b\n")], "model string, content string")
    rows = scan_staged_files(files, "m", {"id": "bigint", "name": "string"})
    chosen = rows.where("id IS NOT NULL")
    plans = [df._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") for df in (rows, chosen)]
    assert plans[0] == plans[1]
    assert [tuple(r) for r in chosen.collect()] == [(1, "a")]
