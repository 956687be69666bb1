"""Export jobs against a brute-force reading of the same rows: the real export and small odd rows."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest
from kartoteka.plans import export_jobs as ej
from kartoteka.plans import migration
from kartoteka.sources import export as ex

from . import export_oracle as oracle
from .helpers import diff, spark_rows

# Rows made up for the test: entities, Polish letters, white-space values, many-to-many lists, repeated
# names and keys, and rows that are not one well-formed object.
ODD_ROWS = [
    (1, "a.xml", '<object model="gabinet.patient" pk="1"><field name="surname" type="CharField">Żółć &amp; syn</field>'
                 '<field name="pesel" type="CharField">02270803624</field><field name="email" type="CharField"></field>'
                 '<field name="supervisor" rel="ManyToOneRel" to="gabinet.custodian"><None></None></field></object>'),
    (2, "a.xml", '<object model="gabinet.profile" pk="7"><field name="specialties" rel="ManyToManyRel" '
                 'to="gabinet.specialty"><object pk="1"></object><object pk="2"></object></field>'
                 '<field name="other" rel="ManyToManyRel" to="gabinet.specialty"></field></object>'),
    (3, "a.xml", '<object model="gabinet.visitnotes" pk="9">\n  <field name="note" type="TextField">   </field>\n'
                 '  <field name="padded" type="TextField">  x  </field>\n  <field name="ml" type="TextField">a\nb;c"d</field>\n</object>'),
    (4, "a.xml", '<object model="gabinet.visitnotes" pk="10"><field name="note" type="TextField">first</field>'
                 '<field name="note" type="TextField">second</field></object>'),
    (5, "a.xml", '<object model="gabinet.visit" pk="11">\n    <field name="patient" rel="ManyToOneRel" '),
    (6, "a.xml", '<obj model="gabinet.visit" pk="12"></obj>'),
    (7, "a.xml", '<object model="gabinet.visit" pk="13"></object><object model="gabinet.visit" pk="14"></object>'),
    (8, "a.xml", '<object model="gabinet.visit"><field name="x" type="CharField">1</field></object>'),
    (9, "b.xml", '<object model="gabinet.patient" pk="1"><field name="surname" type="CharField">Żółć &amp; syn</field>'
                 '<field name="pesel" type="CharField">02270803624</field><field name="email" type="CharField"></field>'
                 '<field name="supervisor" rel="ManyToOneRel" to="gabinet.custodian"><None></None></field></object>'),
    (10, "b.xml", '<object model="gabinet.patient" pk="1"><field name="surname" type="CharField">Inna</field></object>'),
    (11, "b.xml", '<object model="gabinet.patient" pk="abc"><field name="surname" type="CharField">Zz</field></object>'),
    (12, "b.xml", '<object model="gabinet.patient" pk="-5"><field name="surname" type="CharField">Żółć</field></object>'),
    (13, "b.xml", '  <object model="gabinet.patient" pk="9"><field name="surname" type="CharField">Ab</field></object>\n'),
    (14, "b.xml", '<object model="gabinet.empty" pk="3"></object>'),
    (15, "b.xml", '<object model="gabinet.patient" pk="10"><field name="surname" type="CharField">' + "w" * 130
                  + '</field></object>'),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD_ROWS, "object_id bigint, source_file string, xml string")


@pytest.fixture(scope="module")
def real_rows(data_root):
    table = pq.read_table(f"{data_root}/sf0.1/export_objects.parquet").to_pylist()
    return [(r["object_id"], r["source_file"], r["xml"]) for r in table]


@pytest.fixture(scope="module")
def real(spark, data_root):
    return ex.read_export_objects(spark, f"{data_root}/sf0.1")


@pytest.fixture(params=["odd", "real"])
def both(request, spark):
    if request.param == "odd":
        return request.getfixturevalue("odd"), ODD_ROWS
    return request.getfixturevalue("real"), request.getfixturevalue("real_rows")


def test_records_match_brute_force(both):
    df, rows = both
    got = {r["object_id"]: r for r in ej.ingest(df).collect()}
    for oid, src, parsed, xml in oracle.records(rows):
        row = got[oid]
        if parsed is None:
            assert row["corrupt"] == xml and row["model"] is None and row["fields"] is None, oid
        else:
            assert row["corrupt"] is None, oid
            assert (row["model"], row["pk"]) == parsed[:2]
            assert [f.asDict() for f in row["fields"]] == parsed[2], oid
    assert len(got) == len(rows)


def test_field_cells_positions(both):
    df, rows = both
    cells = ej.field_cells(ex.parse_objects(df))
    expected = Counter()
    for oid, _, parsed, _ in oracle.records(rows):
        if parsed:
            for i, f in enumerate(parsed[2], start=1):
                expected[(oid, parsed[0], parsed[1], i, f["name"], f["type"], f["rel"], f["to"], f["value"],
                          f["is_null"], tuple(f["refs"]) if f["refs"] is not None else None)] += 1
    got = spark_rows(cells)
    assert got == expected, diff(got, expected)


def test_duplicate_objects(both):
    df, rows = both
    got = spark_rows(ej.duplicate_objects(ex.parse_objects(df)))
    expected = oracle.duplicates(oracle.records(rows))
    assert got == expected, diff(got, expected)


def test_json_lines_parse_back(both):
    df, rows = both
    docs = {r["object_id"]: json.loads(r["json"]) for r in ej.json_lines(ex.parse_objects(df)).collect()}
    assert docs == oracle.json_docs(oracle.records(rows))


def test_staged_records(both):
    df, rows = both
    got = spark_rows(ej.staged_records(ex.parse_objects(df)))
    expected = oracle.staged(oracle.records(rows))
    assert got == expected, diff(got, expected)


def test_filter_models_keeps_repeats(odd):
    got = ej.filter_models(ex.parse_objects(odd), ["gabinet.patient"]).select("object_id").collect()
    assert sorted(r[0] for r in got) == [1, 9, 10, 11, 12, 13, 15]


def test_prescriptions_follow_recipe_lines(spark):
    # Made-up recipes, lines and drugs: visit 5 has two lines, one pointing at a drug without a name.
    rows = [
        (1, "f", '<object model="gabinet.recipe" pk="1"><field name="visit" rel="ManyToOneRel" to="gabinet.visit">5</field></object>'),
        (2, "f", '<object model="gabinet.recipedrug" pk="10"><field name="recipe" rel="ManyToOneRel" to="gabinet.recipe">1</field>'
                 '<field name="drug" rel="ManyToOneRel" to="gabinet.ver">100</field></object>'),
        (3, "f", '<object model="gabinet.recipedrug" pk="9"><field name="recipe" rel="ManyToOneRel" to="gabinet.recipe">1</field>'
                 '<field name="drug" rel="ManyToOneRel" to="gabinet.ver">101</field></object>'),
        (4, "f", '<object model="gabinet.recipedrug" pk="8"><field name="recipe" rel="ManyToOneRel" to="gabinet.recipe">1</field>'
                 '<field name="drug" rel="ManyToOneRel" to="gabinet.ver">102</field></object>'),
        (5, "f", '<object model="gabinet.ver" pk="100"><field name="name_text" type="CharField">Apap</field></object>'),
        (6, "f", '<object model="gabinet.ver" pk="101"><field name="name" type="CharField">Ibuprom</field></object>'),
        (7, "f", '<object model="gabinet.ver" pk="102"><field name="name_text" type="CharField"> </field></object>'),
    ]
    df = spark.createDataFrame(rows, "object_id bigint, source_file string, xml string")
    latest = ex.latest_objects(ex.parse_objects(df))
    staged = latest.select("model", "pk", ex.last_field_map("fields").alias("values"))
    got = migration.prescription_summary(staged).collect()
    assert [(r["visit"], r["drugs"], r["n_drugs"]) for r in got] == [("5", ["Apap"], 1)]
    either = migration.prescription_summary(staged, ("name_text", "name")).collect()
    assert [(r["visit"], r["drugs"], r["n_drugs"]) for r in either] == [("5", ["Ibuprom", "Apap"], 2)]


def test_fields_named_like_key_columns_are_kept(spark, tmp_path):
    df = spark.createDataFrame([(7, "f", '<object model="a.b" pk="1"><field name="pk">5</field><field name="object_id">77</field></object>')],
                               "object_id bigint, source_file string, xml string")
    tables = ej.write_model_tables(spark, ej.staged_records(ex.parse_objects(df)), str(tmp_path / "out"))
    row = spark.read.parquet(tables["a.b"]).first()
    assert (row["pk"], row["object_id"], row["field_pk"], row["field_object_id"]) == ("1", 7, "5", "77")


# Made-up objects: fields without a name before, between and after others, names that differ in case only, a model with a number for a name, and
# values that are white space written as references.
ODD_FIELDS = [
    (1, "f", '<object model="a.b" pk="1"><field>none</field><field name="x">1</field><field name="a">low</field><field name="A">up</field><field>two</field><field name="x">2</field></object>'),
    (2, "f", '<object model="12" pk="2"><field name="s">&#10;</field><field name="t">&#x0A;&#32;&#9;</field><field name="u"> &#13;</field><field name="v"></field></object>'),
]


def test_no_field_is_lost_in_staged_tables_and_json(spark, tmp_path):
    records = ex.parse_objects(spark.createDataFrame(ODD_FIELDS, "object_id bigint, source_file string, xml string"))
    expected = [{"x": "2", "a": "low", "A": "up"}, {"s": "\n", "t": "\n \t", "u": " \r", "v": ""}]
    staged = ej.staged_records(records)
    assert [r["values"] for r in staged.orderBy("object_id").collect()] == expected
    assert [json.loads(r["json"])["fields"] for r in ej.json_lines(records).orderBy("object_id").collect()] == expected
    tables = ej.write_model_tables(spark, staged, str(tmp_path / "out"))
    assert set(tables) == {"a.b", "12"}
    assert spark.read.parquet(tables["a.b"]).first().asDict() == {"pk": "1", "object_id": 1, "A": "up", "a_2": "low", "x": "2"}


def test_dangling_references(both):
    df, rows = both
    got = spark_rows(ej.dangling_references(ex.parse_objects(df)))
    expected = oracle.dangling(oracle.records(rows))
    assert got == expected, diff(got, expected)


def test_dangling_references_cases(spark):
    # Made-up objects: one key found, one missing, one blank, a nested list with one missing key, and a
    # reference into a model that the export does not hold at all.
    rows = [
        (1, "a.xml", '<object model="gabinet.visit" pk="1"><field name="patient" rel="ManyToOneRel" '
                     'to="gabinet.patient">7</field><field name="doctor" rel="ManyToOneRel" to="gabinet.person">'
                     '9</field><field name="office" rel="ManyToOneRel" to="gabinet.office"> </field></object>'),
        (2, "a.xml", '<object model="gabinet.patient" pk="7"><field name="user" rel="ManyToOneRel" '
                     'to="auth.user">3</field></object>'),
        (3, "a.xml", '<object model="gabinet.profile" pk="5"><field name="specialties" rel="ManyToManyRel" '
                     'to="gabinet.patient"><object pk="7"></object><object pk="8"></object></field></object>'),
    ]
    df = spark.createDataFrame(rows, "object_id bigint, source_file string, xml string")
    got = sorted(tuple(r) for r in ej.dangling_references(ex.parse_objects(df)).collect())
    assert got == [("gabinet.patient", "7", "user", "auth.user", "3", False),
                   ("gabinet.profile", "5", "specialties", "gabinet.patient", "8", True),
                   ("gabinet.visit", "1", "doctor", "gabinet.person", "9", False)]


@pytest.mark.parametrize("target", sorted(migration.TARGET_SOURCES))
def test_targets_read_only_their_declared_sources(spark, target):
    staged = spark.createDataFrame([], "model string, pk string, object_id bigint, values map<string,string>")
    sources = migration.ExportSources(staged, migration.TARGET_SOURCES[target])
    result = migration.BUILDERS[target](sources, "2025-01-01 00:00:00")
    assert result.accepted.columns


def test_target_job_on_an_export_without_its_models(spark, tmp_path):
    # Made-up export holding only a patient, so the units target has no office to stage.
    rows = [(1, "a.xml", '<object model="gabinet.patient" pk="1"><field name="name" type="CharField">A</field>'
                         '</object>')]
    objects = spark.createDataFrame(rows, "object_id bigint, source_file string, xml string")
    staged = migration.stage_export(spark, objects, str(tmp_path), ["office"])
    assert staged.count() == 0
    result = migration.BUILDERS["units"](migration.ExportSources(staged, ["office"]), "2025-01-01 00:00:00")
    assert result.accepted.count() == 0


@pytest.mark.parametrize("models", [["gabinet.visit", "gabinet.patient"], ["gabinet.office"], ["auth.user"],
                                    ["gabinet.recipe", "gabinet.recipedrug", "gabinet.ver"]])
def test_text_prefilter_keeps_every_wanted_object(spark, real, models):
    # Made-up row whose model name is written with a character reference, which only the parse resolves.
    extra = spark.createDataFrame(
        [(10**9, "x.xml", f'<object model="{models[0].replace(".", "&#46;")}" pk="1"><field name="a" '
                          f'type="CharField">b</field></object>')],
        "object_id bigint, source_file string, xml string")
    objects = real.unionByName(extra)
    direct = spark_rows(ej.filter_models(ex.parse_objects(objects), models))
    prefiltered = spark_rows(ej.filter_models(ex.parse_objects(objects.where(ex.may_hold_models(models))), models))
    assert prefiltered == direct
    assert any(r[0] == 10**9 for r in direct)


@pytest.mark.parametrize("target", ["units", "vaccinations", "entitlement_documents"])
def test_staging_only_a_targets_models_gives_the_same_sources(spark, real, tmp_path, target):
    tables = migration.TARGET_SOURCES[target]
    whole = migration.ExportSources(migration.stage_export(spark, real, str(tmp_path / "all")))
    only = migration.ExportSources(migration.stage_export(spark, real, str(tmp_path / "some"), tables), tables)
    for name in tables:
        assert spark_rows(only[name]) == spark_rows(whole[name]), name
