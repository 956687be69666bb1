"""Sources and sinks: raw export files split across tasks, staged text files, JSON lines."""

from __future__ import annotations

import csv
import glob
import json
import os

import pyarrow.parquet as pq
import pytest

from kartoteka.plans import export_jobs as ej
from kartoteka.sources import export as ex
from kartoteka.sources.export_files import read_export_files
from kartoteka.sources.staged import read_staged_files, scan_staged_files


@pytest.fixture(scope="module")
def export_file(data_root, tmp_path_factory):
    """The sf0.01 export rendered as one XML file, as the source system writes it."""
    rows = pq.read_table(f"{data_root}/sf0.01/export_objects.parquet").to_pylist()
    rows.sort(key=lambda r: r["object_id"])
    folder = tmp_path_factory.mktemp("export")
    path = os.path.join(folder, "dump.xml")
    with open(path, "w", encoding="utf-8") as out:
        out.write('<?xml version="1.0" encoding="utf-8"?>\n<django-objects version="1.0">\n')
        for r in rows:
            out.write("  " + r["xml"] + "\n")
        out.write("</django-objects>\n")
    return path, rows


@pytest.mark.parametrize("split_bytes", [700, 65536, 1 << 27])
def test_export_file_splits_give_every_object_once(spark, export_file, split_bytes):
    path, rows = export_file
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        objects = read_export_files(spark, path)
        got = objects.orderBy("object_id").select("xml").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r["xml"].strip() for r in got] == [r["xml"].strip() for r in rows]


# Made-up exports: keys in any order, quoted signs, nested and self-closed objects, elements that only begin alike, and objects that are longer
# than a split.
ODD_EXPORT = """\ufeff<?xml version="1.0"?>
<objects><object pk='1' model="a.b"><field name="n">x</field></object>
  <object
     model="a.b" pk="/>"/><objective kind="none"/>
  <!-- </object> --><object extra="<object>" pk="3" model="a.b"><field name="m" rel="ManyToManyRel"><object pk="7"/><object pk="8"></object></field></object >
  <object model="a.b" pk="4"><field name="m" rel="ManyToManyRel">{keys}</field><field name="n">{text}</field></object><object pk="5" model="c"></object></objects>
""".replace('extra="<object>"', 'extra="&lt;object>"').format(keys="".join(f'<object pk="{k}"></object>' for k in range(60)), text="word " * 100)


@pytest.mark.parametrize("split_bytes", [40, 101, 300, 1 << 20])
def test_objects_of_odd_files_are_cut_alike_in_all_splits(spark, tmp_path, split_bytes):
    for name in ("a.xml", "b.xml"):
        (tmp_path / name).write_text(ODD_EXPORT, encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        got = ex.parse_objects(read_export_files(spark, str(tmp_path))).orderBy("object_id").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [(r["source_file"], r["model"], r["pk"]) for r in got] == [
        (f, m, k) for f in ("a.xml", "b.xml") for m, k in (("a.b", "1"), ("a.b", "/>"), ("a.b", "3"), ("a.b", "4"), ("c", "5"))]
    assert got[2]["fields"][0]["refs"] == ["7", "8"]
    assert got[3]["fields"][0]["refs"] == [str(k) for k in range(60)] and got[3]["fields"][1]["value"] == "word " * 100


def test_a_file_that_is_cut_short_is_named(spark, tmp_path):
    (tmp_path / "short.xml").write_text('<objects><object model="a.b" pk="1"><field name="n">x</field>')
    with pytest.raises(Exception, match="short.xml is not well-formed"):
        read_export_files(spark, str(tmp_path / "short.xml")).collect()


def test_export_file_records_equal_table_records(spark, export_file, data_root):
    path, _ = export_file
    from_file = ej.ingest(read_export_files(spark, path)).where("corrupt IS NULL")
    from_table = ej.ingest(ex.read_export_objects(spark, f"{data_root}/sf0.01")).where("corrupt IS NULL")
    key = ["model", "pk", "fields"]
    assert sorted(map(str, from_file.select(*key).collect())) == sorted(map(str, from_table.select(*key).collect()))


@pytest.mark.parametrize("split_bytes", [30, 333, 1 << 20])
def test_large_staged_files_are_read_in_splits(spark, tmp_path, split_bytes):
    # Made-up staged rows: values with line feeds, separators and quotes, empty lines, another column order and a missing column.
    rows = [(k, k % 7 or None, [f"note {k}", f"two\nlines; {k}", 'a "quoted"\n\n;word\n', None][k % 4]) for k in range(200)]

    def written(value):
        text = "" if value is None else str(value)
        return '"' + text.replace('"', '""') + '"' if set(text) & set('";\n') else text

    (tmp_path / "a.txt").write_text("\ufeffid;patient;note\n" + "\n".join(";".join(map(written, r)) for r in rows) + "\n\n", encoding="utf-8")
    (tmp_path / "b.txt").write_text("note;other;id\n" + "\n".join(f"{written(r[2])};x; {r[0]} " for r in rows), encoding="utf-8")
    columns = {"id": "bigint", "patient": "bigint", "note": "string"}
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        got = read_staged_files(spark, str(tmp_path), columns)
        found = sorted(map(tuple, got.collect()), key=str)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found == sorted([*rows, *((r[0], None, r[2]) for r in rows)], key=str)
    whole = spark.createDataFrame([("m", (tmp_path / name).read_text(encoding="utf-8-sig")) for name in ("a.txt", "b.txt")], "model string, content string")
    assert sorted(map(tuple, scan_staged_files(whole, "m", columns).collect()), key=str) == found


def test_large_staged_files_equal_a_csv_reader(spark, tmp_path, data_root):
    file = next(r for r in pq.read_table(f"{data_root}/sf0.01/staged_file.parquet").to_pylist() if r["model"] == "gabinet.nfzdeclaration")
    (tmp_path / "d.txt").write_text(file["content"], encoding="utf-8")
    names = ("id", "type", "note")
    with open(tmp_path / "d.txt", encoding="utf-8", newline="") as text:
        expected = sorted(tuple(r[c] or None for c in names) for r in csv.DictReader(text, delimiter=";"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_staged_files(spark, str(tmp_path / "d.txt"), dict.fromkeys(names, "string"))
        assert got.rdd.getNumPartitions() > 1
        assert sorted(map(tuple, got.collect())) == expected
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_json_lines_files_hold_one_document_per_object(spark, data_root):
    df = ej.export_to_json_lines_job(spark, f"{data_root}/sf0.001")
    docs = [json.loads(r["json"]) for r in df.collect()]
    assert docs and all(set(d) == {"model", "pk", "fields"} for d in docs)


@pytest.mark.parametrize("single_file", [False, True])
def test_visit_csv_files_have_header_and_every_record(spark, data_root, single_file):
    from urllib.parse import urlparse

    from kartoteka.plans import visit_jobs

    lines = visit_jobs.visit_csv_export_job(spark, f"{data_root}/sf0.01", single_file=single_file)
    records = [r["line"] for r in lines.collect()]
    job_folder = urlparse(lines.inputFiles()[0]).path.rsplit("/lines/", 1)[0]
    parts = sorted(p for p in glob.glob(f"{job_folder}/visits.csv/part-*") if os.path.getsize(p) > 0)
    assert len(parts) == 1 if single_file else len(parts) >= 1
    header = "id;patient;doctor;office;created;date;state;interview;note"
    bodies = []
    for path in parts:
        with open(path, encoding="utf-8") as f:
            text = f.read()
        assert text.startswith(header + "\n")
        bodies.append(text[len(header) + 1:])
    # Records may hold line breaks inside quotes, so compare physical lines as multisets.
    assert sorted("".join(bodies).split("\n")) == sorted("".join(r + "\n" for r in records).split("\n"))


def test_one_object_may_hold_comments_quoted_signs_and_other_elements(spark):
    # Made-up rows: each is one object, or one with something beside it.
    field = '<field name="a" type="T">{}</field>'.format
    good = {"comment": '<!-- <x> --><object model="m" pk="1"><!-- > -->' + field("v") + "</object>",
            "other": '<object model="m" pk="1">' + field("v") + "<note>x</note></object>",
            "sign": '<object label="a>b" pk="1" model="m">' + field("v") + "</object>",
            "cdata": '<object model="m" pk="1">' + field("<![CDATA[v]]>") + "</object>"}
    bad = {"two": good["other"] * 2, "text": good["other"] + "x", "sibling": good["other"] + "<x/>", "cut": good["other"][:-3],
           "keyless": '<object model="m"/>', "name": '<item model="m" pk="1"/>', "empty": "", "null": None}
    df = ex.parse_objects(spark.createDataFrame(list((good | bad).items()), "case string, xml string"))
    got = {r["case"]: r["fields"] and [f["value"] for f in r["fields"]] for r in df.collect()}
    assert got == dict.fromkeys(good, ["v"]) | dict.fromkeys(bad)
