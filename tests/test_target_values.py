"""Every column of the patients, staff, declarations and entitlement documents targets, from made-up source rows."""

from __future__ import annotations

import pytest

from kartoteka.plans import patient_jobs, targets
from kartoteka.plans.crosswalk_jobs import fill_all_ids
from kartoteka.plans.migration import SOURCE_MODELS
from kartoteka.sources.sinks import read_target_csv, write_target_csv


@pytest.fixture(scope="module")
def source(spark):
    def table(name: str, *rows: dict):
        """Rows of a source table; columns that a row leaves out are NULL."""
        columns = {"id": "bigint"} | SOURCE_MODELS[name][1]
        return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], ", ".join(f"`{c}` {t}" for c, t in columns.items()))

    return table


def accepted(result) -> dict[str, dict]:
    return {r["IdImport"]: r.asDict() for r in result.accepted.collect()}


def filled(name: str, values: dict) -> dict:
    """All columns of a target, NULL unless given."""
    assert set(values) <= set(targets.COLUMNS[name])
    return dict.fromkeys(targets.COLUMNS[name]) | values


def test_patient_values(source):
    src = {
        "patient": source("patient", dict(id=1, insurance=5, registration_address=2, residence_address=3, supervisor=4, user=77, name="Jan", surname="Nowak", pesel="44051401359", rights="IB", birthdate=" ", date_of_birth="14.05.1944",
                                          is_active="False", second_name="Adam", maiden_name="Kos", sex="Mężczyzna", email="j@n.pl", telephone="600100200", identity_num="ABC1", identity_type="Passport", place_of_birth="Łódź",
                                          is_refugee="True", deceased_date="2024-03-02", father_name="Piotr", employer_nip="123", second_telephone="5", country=" ", vip="False"),
                          dict(id=2, name="Ewa", residence_address=99, registration_address=2, rights="X", sex="inna", supervisor=98), dict(id=3, identity_type="id_card")),
        "address": source("address", dict(id=2, province="łódzkie", city="Łódź", postal_code="90-001", street="Długa", street_number="1", flat_number="2"), dict(id=3, country="Czechy", city="Praga")),
        "custodian": source("custodian", dict(id=4, name="Anna", surname="Nowak", sex="Kobieta", birthdate="1920-01-02", pesel="20210200000", phone="7", relation=" Matka")),
        "insurance": source("insurance", dict(id=5, code="05")),
    }
    result = targets.build_patients(src, rights_ids={"IB": "4"})
    rows = accepted(result)
    address = {"KrajZameldowanie": "Polska", "WojewodztwoZameldowanie": "łódzkie", "MiejscowoscZameldowanie": "Łódź", "KodPocztowyZameldowanie": "90-001", "UlicaZameldowanie": "Długa", "NrDomuZameldowanie": "1", "NrMieszkaniaZameldowanie": "2"}
    fixed = {"RodzajPacjenta": "1", "NrIdentyfikacyjnyUe": "", "Uwagi": "", "SprawdzUnikalnoscIdImportu": "1", "SprawdzUnikalnoscPesel": "0", "AktualizujPoPesel": "0", "KrajDokumentuTozsamosciKod": "PL"}
    assert rows["1"] == filled("patients", fixed | address | {
        "IdImport": "1", "UprawnieniePacjentaId": "4", "Imie": "Jan", "Nazwisko": "Nowak", "Pesel": "44051401359", "DataUrodzenia": "1944-05-14", "CzyUmarl": "1", "DataZgonu": "2024-03-02 00:00:00", "DrugieImie": "Adam", "NazwiskoRodowe": "Kos",
        "ImieOjca": "Piotr", "NIP": "123", "Plec": "m", "Email": "j@n.pl", "Telefon": "600100200", "TelefonDodatkowy": "5", "NumerDokumentuTozsamosci": "ABC1", "TypDokumentuTozsamosci": "P", "MiejsceUrodzenia": "Łódź", "KodOddzialuNFZ": "05",
        "KrajZamieszkanie": "Czechy", "MiejscowoscZamieszkanie": "Praga", "Uchodzca": "1", "VIP": "0", "UprawnieniePacjenta": "IB", "ImieOpiekuna": "Anna", "NazwiskoOpiekuna": "Nowak", "PlecOpiekuna": "k", "DataUrodzeniaOpiekuna": "1920-01-02",
        "PeselOpiekuna": "20210200000", "TelefonOpiekuna": "7", "StopienPokrewienstwaOpiekuna": "1", "NumerPacjenta": "77"})
    # Without a residence of their own, patients live where they are registered.
    assert rows["2"] == filled("patients", fixed | address | {c.replace("Zameldowanie", "Zamieszkanie"): v for c, v in address.items()} | {"IdImport": "2", "Imie": "Ewa", "CzyUmarl": "0", "Uchodzca": "0", "VIP": "0", "UprawnieniePacjenta": ""})
    assert {r["row_key"]: r["errors"] for r in result.rejected.collect()} == {"3": ["document_number_missing", "identity_missing"]}
    assert {(r["row_key"], r["rule"], r["value"]) for r in result.issues.where("row_key = '2'").collect()} == {("2", "sex_unmapped", "inna"), ("2", "guardian_missing", "98")}


def test_staff_values(source):
    src = {
        "person": source("person", dict(id=1, user=2, profile=3, pesel="80010112345", pwz="1234567", telephone="5", academic_degree="dr", erased="True"), dict(id=2, user=9, profession_code="rej"), dict(id=3, user=4)),
        "user": source("user", dict(id=2, first_name="Ola", last_name="Lis", email="o@l.pl", username="ola"), dict(id=4, username=" ")),
        "profile": source("profile", dict(id=3, role=" lek", specialties=[12, 11, 99])),
        "specialty": source("specialty", dict(id=11), dict(id=12)),
    }
    result = targets.build_staff(src, staff_types={"LEK": "1", "REJ": "37"})
    fixed = {"NieWymagajZmianyHasla": "1", "SprawdzUnikalnoscPesel": "1", "SprawdzUnikalnoscNpwz": "1", "SprawdzUnikalnoscLoginu": "1", "ZachowajIdentyfikator": "0"}
    assert accepted(result) == {
        "1": filled("staff", fixed | {"IdImport": "1", "Imie": "Ola", "Nazwisko": "Lis", "Pesel": "80010112345", "Email": "o@l.pl", "Telefon": "5", "NPWZ": "1234567", "TytulNaukowyNazwa": "dr", "TypPersoneluNFZ": "1", "SpecjalizacjeIds": "12,11",
                                      "PersonelKierujacy": "1", "Konto": "1", "KontoLogin": "ola", "PracownikNiemedyczny": "0", "Usunieto": "1"}),
        "2": filled("staff", fixed | {"IdImport": "2", "TypPersoneluNFZ": "37", "PersonelKierujacy": "0", "Konto": "0", "PracownikNiemedyczny": "1", "Usunieto": "0"})}
    assert [(r["row_key"], r["errors"]) for r in result.rejected.collect()] == [("3", ["login_missing"])]
    assert accepted(targets.build_staff({k: v for k, v in src.items() if k != "specialty"}))["1"]["SpecjalizacjeIds"] == "12,11,99"


def test_care_declaration_values(source):
    src = {
        "nfzdeclaration": source("nfzdeclaration", dict(id=1, patient=1, personnel=2, department=" 30 ", type=" L ", creation_date="2024-01-02", deletion_date="2024-02-03T04:05:06", note="n" * 300), dict(id=2, patient=8, department="31", type="P")),
        "patient": source("patient", dict(id=1, pesel="44051401359", supervisor=4)), "person": source("person", dict(id=2, pwz="1234567")), "office": source("office", dict(id=5, department="30"), dict(id=6, department="30")),
        "custodian": source("custodian", dict(id=4, pesel="20210200000")),
    }
    result = targets.build_care_declarations(src)
    assert accepted(result) == {"1": filled("care_declarations", {
        "IdImport": "1", "TypDeklaracjiPOZ": "L", "DataZlozenia": "2024-01-02 00:00:00", "DataWygasniecia": "2024-02-03 04:05:06", "JednostkaIdImport": "30", "PacjentIdImport": "1", "PacjentPesel": "44051401359", "TypPacjentaId": "1",
        "PracownikIdImport": "2", "PracownikNPWZ": "1234567", "PeselOpiekuna": "20210200000", "ProfilaktykaFluorkowa": "0", "Komentarz": "n" * 255})}
    assert {(r["row_key"], r["rule"], r["value"]) for r in result.issues.collect()} == {("1", "comment_truncated", None), ("2", "unit_missing", "31")}


def test_entitlement_document_values(source):
    src = {
        "insurancedocuments": source("insurancedocuments", dict(id=1, insurance=5, document_name="RMUA", nip="9", valid_from="2024-01-01", valid_to="2024-12-31", set_date=" ", receive_date="2024-01-05", issuer="ZUS", issuing_authority="Urząd",
                                                                document_number="N1", permission_basis="b", permission_type="t"), dict(id=2, insurance=6, document_name="RMUA")),
        "insurance": source("insurance", dict(id=5, patient=1, permissions_title="IB", id_nfz="05")), "patient": source("patient", dict(id=1, pesel="44051401359")),
    }
    result = targets.build_entitlement_documents(src)
    assert accepted(result) == {"1": filled("entitlement_documents", {
        "IdImport": "1", "KodDokumentu": "RMUA", "KodUprawnienia": "IB", "NazwaDokumentu": "RMUA", "PacjentIdImport": "1", "PacjentPesel": "44051401359", "KodOddzialuNFZ": "05", "NIP": "9", "DataOd": "2024-01-01 00:00:00",
        "DataDo": "2024-12-31 00:00:00", "DataWystawienia": "2024-01-05 00:00:00", "KodInstytucjiWystawiajacej": "ZUS", "NazwaInstytucjiWystawiajacej": "Urząd", "Numer": "N1", "TypOswiadczenia": "", "PodstawaOswiadczenia": "b", "PeselOpiekuna": "",
        "RodzajZezwoleniaLubOchrony": "t", "EwusId": ""})}
    assert [(r["row_key"], r["errors"]) for r in result.rejected.collect()] == [("2", ["entitlement_missing", "patient_missing"])]


def test_a_link_table_fills_the_second_guardian(spark, source):
    patients = source("patient", dict(id=1, supervisor=4), dict(id=2, supervisor=5), dict(id=3))
    custodians = source("custodian", dict(id=4, name="A"), dict(id=5, name="B", surname="S", pesel="1"), dict(id=6, name="C"))
    links = spark.createDataFrame([(3, 1, 6), (2, 1, 5), (1, 1, 4), (0, 1, 99), (4, 2, 5), (5, 3, 6)], "id long, patient long, custodian long")
    rows = {r["id"]: (r["name"], r["second_name"], r["second_surname"], r["second_pesel"]) for r in patient_jobs.guardians(patients, custodians, links).collect()}
    assert rows == {1: ("A", "B", "S", "1"), 2: ("B", None, None, None)}
    assert {r["second_name"] for r in patient_jobs.guardians(patients, custodians).collect()} == {None}


def test_crosswalks_fill_the_ids_that_they_know(spark):
    columns = ["PacjentId", "PacjentIdImport", "PracownikId", "PracownikIdImport", "JednostkaId", "JednostkaIdImport"]
    rows = spark.createDataFrame([("", "1", "", "1", "", "1"), ("", "2", "", None, "", "3")], ", ".join(f"{c} string" for c in columns))
    crosswalks = {name: spark.createDataFrame([(1, base + 1), (3, base + 3)], "source_id long, target_id long") for name, base in (("Pacjent", 10), ("Pracownik", 20), ("Jednostka", 30))}
    assert sorted(map(tuple, fill_all_ids(rows, crosswalks).collect())) == [("", "2", "", None, "33", "3"), ("11", "1", "21", "1", "31", "1")]


def test_target_files_can_keep_records_on_one_line(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a\r\nb\nc;\"d\"")], "id long, note string")
    path = write_target_csv(rows.coalesce(1), str(tmp_path / "flat"), one_line=True)
    assert read_target_csv(spark, path).first()["note"] == 'a b c;"d"'
    assert [r["value"] for r in spark.read.text(path).collect()] == ["id;note", '1;"a b c;""d"""']
