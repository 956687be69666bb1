"""Targets from mapping rows: every type with good and bad values, and mappings that can't be used."""

from __future__ import annotations

import pytest

from kartoteka.operators.mapping import MappingError, map_table
from kartoteka.plans import migration, mapping_jobs

LINKS = {("thing", "owner"): "person"}
MAPPING = [("Id", "id", "integer"), ("N", "n", "integer"), ("At", "at", "timestamp"), ("Kind", "kind|other", "code"), ("Yes", "yes", "flag"), ("Name", "owner.name", "text(3)"), ("Role", "owner.role", "code")]


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up rows: one that converts, one that fails everywhere, a blank one, and edges of each type.
    things = [(1, " 12\t", "2024-02-29", " a ", None, "True", 7), (2, "1.5", "2023-02-29", "x", "a", "true", 8), (3, None, " ", "", None, "\n", None), (4, "9" * 30, "2024-01-01T10:11:12.1234567", " ", "b", "False", 9),
              (5, "-3", "2024-01-01 25:00:00", "none", None, "False ", 7)]
    people = [(7, "Łoś", "r"), (8, "long", "s"), (8, "long", "s")]
    codes = [(3, "gabinet.thing", "kind", "a", "wrong"), (1, "gabinet.thing", "kind", "a ", "A"), (2, "gabinet.thing", "other", "b", "B"), (4, "gabinet.thing", "kind", "none", None), (5, "gabinet.person", "role", "r", "R"), (6, "gabinet.thing", "kind", None, "N")]
    frames = {"thing": spark.createDataFrame(things, "id long, n string, at string, kind string, other string, yes string, owner long"), "person": spark.createDataFrame(people, "id long, name string, role string"),
              "codes": spark.createDataFrame(codes, "id long, model string, field string, source_value string, target_code string")}
    return frames.__getitem__


def test_values_convert_or_are_listed_as_failed(tables):
    got = map_table("thing", tables, LINKS, tables("codes"), MAPPING).orderBy("Id").collect()
    assert [tuple(r)[:-1] for r in got] == [
        (1, 12, "2024-02-29 00:00:00", "A", "1", "Łoś", "R", []),
        (2, None, None, None, None, None, None, ["At", "Kind", "N", "Name", "Role", "Yes"]),
        (3, None, None, None, None, None, None, []),
        (4, None, "2024-01-01 10:11:12", "B", "0", None, None, ["N"]),
        (5, -3, None, None, None, "Łoś", "R", ["At", "Yes"])]
    assert [tuple(f) for f in got[4]["failures"]] == [(5, "At", "2024-01-01 25:00:00", "timestamp"), (5, "Yes", "False ", "flag")]


@pytest.mark.parametrize(("row", "fault"), [
    (("X", "missing", "integer"), "row 8 .X.: unknown source 'missing'"), (("X", "n|owner.age", "integer"), "unknown source 'owner.age'"), (("X", "n.name", "code"), "unknown source 'n.name'"),
    (("X", "n", "number"), "row 8 .X.: unknown type 'number'"), (("X", "n", "text()"), "unknown type"), (("kind", "n", "integer"), "row 8 .kind.: repeated target column")])
def test_a_mapping_at_fault_is_refused_with_its_row(tables, row, fault):
    with pytest.raises(MappingError, match=fault):
        map_table("thing", tables, LINKS, tables("codes"), [*MAPPING, row])


def test_mapping_rows_can_state_columns_of_a_built_in_target(spark, data_root):
    tables = f"{data_root}/sf0.01"
    # The columns of the vaccinations target that need no rule of their own.
    rows = [("IdImport", "id", "integer"), ("PacjentIdImport", "patient", "integer"), ("PacjentPesel", "patient.pesel", "text(99)"), ("PracownikIdImport", "vaccinator|person", "integer"), ("Nazwa", "drug", "text(999)"),
            ("NrSerii", "vaccine_series", "text(99)"), ("DataPodania", "datetime", "timestamp"), ("DataWaznosci", "expiration_date", "timestamp"), ("Dawka", "dose|number_of_dose", "text(99)")]
    mapping = spark.createDataFrame(rows, "target string, source string, type string")
    names = [r[0] for r in rows]
    built = migration.vaccinations_job(spark, tables).select(names)
    mapped = mapping_jobs.mapped_target_job(spark, tables, "vaccination", mapping)
    accepted = built.select("IdImport")
    found = mapped.join(accepted, mapped["IdImport"] == accepted["IdImport"], "left_semi").select([mapped[c].cast("string") for c in names])
    # Blank texts are NULL in mapped targets, and kept as they are in this one.
    assert {tuple(v or None for v in r) for r in found.collect()} == {tuple(v if v and v.strip() else None for v in r) for r in built.collect()}
