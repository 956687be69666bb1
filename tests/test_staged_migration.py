"""The migration of staged tables: every record is written or rejected, and units, codes and children reach their files."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest

from kartoteka.plans import staged_migration as sm
from kartoteka.plans import targets as tg
from kartoteka.sources.sinks import read_target_csv
from kartoteka.sources.staged import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_record_is_written_or_rejected(spark, data_root, tmp_path, folder):
    tables, out = f"{data_root}/{folder}", str(tmp_path)
    src = sm.staged_sources(spark, tables, sm.TABLES) | sm.file_sources(spark, read_table(spark, tables, "staged_file"), out)
    codes = sm.code_dictionaries(read_table(spark, tables, "code_table"))
    summary = {r["target"]: r for r in sm.migrate_staged(spark, src, codes, out, "2024-05-06 07:08:09").collect()}
    assert len(summary) == 9 and all(r["read"] == r["written"] + r["rejected"] for r in summary.values())

    def rows(name):
        return pq.read_table(f"{tables}/{name}.parquet").to_pylist()

    visits, departments = len({r["id"] for r in rows("visit")}), {str(r["department"]) for r in rows("office") if r["department"] is not None}
    expected = {"wizyty": visits, "karty_wizyt": visits, "pacjenci": len(rows("patient")), "pracownicy": len(rows("person")), "stale_leki_pacjenta": len(rows("patientpermanentdrug")),
                "szczepienia": len(rows("vaccination")), "jednostki": len(departments), "deklaracje_poz": src["nfzdeclaration"].count(), "dokumenty_uprawniajace": src["insurancedocuments"].count()}
    assert {t: r["read"] for t, r in summary.items()} == expected
    files = {name: read_target_csv(spark, f"{out}/csv/{file}") for name, file in tg.FILES.items() if glob.glob(f"{out}/csv/{file}/*.csv")}
    assert {name: files[name].count() for name in files} == {name: summary[tg.FILES[name][:-4]]["written"] for name in files}
    written = files["visits"].collect()
    assert {r["JednostkaIdImport"] for r in written} <= departments | {None}
    assert any(r["ProceduryICD9"] for r in written) and {r["TypWizyty"] for r in written} <= {"1", "2", "3", "6", None}
    cards = files["visit_cards"].collect()
    assert any(r["PrzebiegLeczenia"] for r in cards) and any(r["NiezdolnoscOd"] for r in cards)


def test_codes_take_the_first_row_of_a_value(spark):
    rows = [(3, "m", "f", "b", "late"), (1, "m", "f", " b", "early"), (2, "m", "f", "none", None), (4, "m", "f", None, "x")]
    assert sm.code_dictionaries(spark.createDataFrame(rows, "id long, model string, field string, source_value string, target_code string")) == {("m", "f"): {"b": "early", "none": None}}


def test_values_without_a_code_are_warnings(spark):
    visits = spark.createDataFrame([(1, "Porada"), (2, " Inna"), (3, "Inna"), (4, None), (5, " ")], "id long, visittype string")
    found = sm.values_without_code({"visit": visits}, {("gabinet.visit", "visittype"): {"Porada": "1"}, ("gabinet.patient", "sex"): {"a": "b"}}).collect()
    assert [tuple(r) for r in found] == [("gabinet.visit", "visittype", "Inna", 2, "code_unknown", "warning")]
