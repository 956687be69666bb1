"""Values, rejected rows and issues of the visits and visit cards targets, from made-up source rows."""

import pytest

from kartoteka.plans import targets

RUN_TS = "2025-03-01 10:00:00"
VISIT = ("id long, patient long, doctor long, office long, created string, date string, timeFrom string, timeTo string, state string, "
         "visit_kind string, reception_mode_choice string, visittype string, last_revision string, interview string, examination string, "
         "recommendation string, note string, recognition_description string")


def visit(id, patient=1, doctor=7, office=3, date="2024-05-06", state="Zakończona", visittype=None, revision="2024-05-07T08:00:00"):
    return (id, patient, doctor, office, "2024-05-01T09:30:00", date, "10:00", "10:20", state, "Wizyta NFZ", None, visittype, revision,
            "Kaszel", "Bez zmian", "Odpoczynek", None, "Przeziębienie")


@pytest.fixture(scope="module")
def src(spark):
    visits = [visit(1, state="Anulowana", revision="2024-05-06T08:00:00"), visit(1), visit(2, date="2024-02-30"),
              visit(3, patient=99, doctor=98, office=4, visittype="Nieznany"), visit(4, state="Inny")]
    frame = spark.createDataFrame
    return {
        "visit": frame(visits, VISIT),
        "patient": frame([(1, "02270803624", "X")], "id long, pesel string, rights string"),
        "person": frame([(7, "1234567", "80010112345")], "id long, pwz string, pesel string"),
        "office": frame([(3, "1001", "A", "True"), (4, "3", "B", "True")], "id long, department string, name string, active string"),
        "recognition": frame([(2, 1, 11), (1, 1, 10)], "id long, visit long, icd10 long"),
        "icd10": frame([(10, "J00"), (11, "R05")], "id long, code string"),
        "visitnotes": frame([(1, 1, "Druga wizyta")], "id long, visit long, note string"),
        "sickleave": frame([(1, 1, "2024-05-06", "2024-05-10")], "id long, visit long, date_from string, date_to string"),
        "recipe": frame([(1, 1)], "id long, visit long"),
        "recipedrug": frame([(1, 1, 5)], "id long, recipe long, drug long"),
        "ver": frame([(5, "Apap")], "id long, name_text string"),
    }


def test_visit_values(src):
    result = targets.build_visits(src, RUN_TS)
    rows = {r["IdImport"]: r for r in result.accepted.collect()}
    assert sorted(rows) == ["1", "3"]
    row = rows["1"]
    expected = {"JednostkaIdImport": "3", "PacjentIdImport": "1", "PacjentPesel": "02270803624", "PracownikIdImport": "7", "NFZ": "1",
                "DataUtworzenia": "2024-05-01 09:30:00", "DataOd": "2024-05-06 10:00:00", "DataDo": "2024-05-06 10:20:00",
                "TrybPrzyjecia": "5", "KodUprawnieniaPacjenta": "", "RozpoznaniaICD10": "J00,R05"}
    assert {name: row[name] for name in expected} == expected


def test_visit_issues_carry_the_source_value(src):
    result = targets.build_visits(src, RUN_TS, visit_types={"Kontrolna": "1"})
    found = {(r["row_key"], r["rule"], r["severity"], r["value"]) for r in result.issues.collect()}
    assert found == {
        ("2", "date_invalid", "error", "2024-02-30"), ("2", "end_time_missing", "warning", "10:20"), ("4", "status_unmapped", "error", "Inny"),
        ("3", "patient_not_found", "warning", "99"), ("3", "staff_not_found", "warning", "98"), ("3", "unit_not_found", "warning", "4"),
        ("3", "visit_type_unmapped", "warning", "Nieznany")}


def test_visits_name_units_by_department(src):
    result = targets.build_visits(src, RUN_TS, units_by_department=True)
    assert {r["IdImport"]: r["JednostkaIdImport"] for r in result.accepted.collect()} == {"1": "1001", "3": "3"}
    assert "unit_not_found" not in {r["rule"] for r in result.issues.collect()}
    with pytest.raises(ValueError, match="offices"):
        targets.build_visits({k: v for k, v in src.items() if k != "office"}, RUN_TS, units_by_department=True)


def test_visit_card_values(src):
    result = targets.build_visit_cards(src, RUN_TS)
    cards = {r["WizytaIdImport"]: r for r in result.accepted.collect()}
    visits = {r["IdImport"] for r in targets.build_visits(src, RUN_TS).accepted.collect()}
    assert set(cards) == visits
    expected = {"IdImportPrefix": "VISITCARD", "Wywiad": "Kaszel", "BadaniePrzedmiotowe": "Bez zmian", "PrzebiegLeczenia": "Apap",
                "Inne": "Druga wizyta", "RozpoznaniaICD10": "J00,R05", "RozpoznanieOpisowe": "Przeziębienie",
                "DataAutoryzacji": "2024-05-07 08:00:00", "PracownikWystawiajacyNpwz": "1234567"}
    assert {name: cards["1"][name] for name in expected} == expected
    assert {r["row_key"]: list(r["errors"]) for r in result.rejected.collect()} == {"2": ["visit_rejected"], "4": ["visit_rejected"]}
