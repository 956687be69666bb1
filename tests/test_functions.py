"""Golden cases of the column functions and small operators, on rows built by the test."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kartoteka.functions.csvtext import csv_line
from kartoteka.functions.identifiers import licence_ok, pesel_birth_date, pesel_problem, pesel_sex, phone_ok, postcode_ok
from kartoteka.functions.text import merge_text, truncate
from kartoteka.functions.timestamps import combine_date_time, render_timestamp_text, revision_rank
from kartoteka.operators.codes import flag
from kartoteka.operators.lists import code_list, head_tail
from kartoteka.operators.validation import ERROR, WARNING, Rule, quarantine, rule_counts, route
from kartoteka.plans import patient_jobs, targets
from kartoteka.sources.sinks import read_target_csv, write_target_csv


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("2024-03-31T02:30:00.123456", "2024-03-31 02:30:00"),
    ("2024-03-31", "2024-03-31 00:00:00"),
    ("2024-02-30", None),
    ("2024-03-31 24:00:00", None),
    ("2024", None),
    (" 2024-03-31", None),
    ("2024-03-31T02:30:00+02:00", None),
    (None, None),
])
def test_timestamps(spark, text, expected):
    assert one(spark, render_timestamp_text, text) == expected


@pytest.mark.parametrize("date,time,blank,expected", [
    ("2024-05-01", "7:05", "00:00:00", "2024-05-01 07:05:00"),
    ("2024-05-01", " 13:20:10 ", None, "2024-05-01 13:20:10"),
    ("2024-05-01", "", "00:00:00", "2024-05-01 00:00:00"),
    ("2024-05-01", "", None, None),
    ("2024-05-01", "25:00", "00:00:00", None),
    ("2024-02-30", "10:00", "00:00:00", None),
])
def test_combine_date_time(spark, date, time, blank, expected):
    df = spark.createDataFrame([(date, time)], "d string, t string")
    assert df.select(combine_date_time("d", "t", blank).alias("r")).first()["r"] == expected


@pytest.mark.parametrize("pesel,problem,born,sex", [
    ("02270803624", None, dt.date(2002, 7, 8), "k"),
    ("44051401359", None, dt.date(1944, 5, 14), "m"),
    ("02270803625", "checksum", None, None),
    ("0227080362", "format", None, None),
    ("0227080362a", "format", None, None),
])
def test_pesel(spark, pesel, problem, born, sex):
    assert one(spark, pesel_problem, pesel) == problem
    assert one(spark, pesel_birth_date, pesel) == born
    assert one(spark, pesel_sex, pesel) == sex


def test_formats(spark):
    assert one(spark, licence_ok, "1234567") and one(spark, licence_ok, "1234567A")
    assert not one(spark, licence_ok, "123456") and not one(spark, licence_ok, None)
    assert one(spark, postcode_ok, "00-950") and not one(spark, postcode_ok, "00950")
    assert one(spark, phone_ok, "+48 661 902 596") and one(spark, phone_ok, "575-278-331")
    assert not one(spark, phone_ok, "(22) 253 098") and not one(spark, phone_ok, "brak")


def test_csv_quoting(spark):
    df = spark.createDataFrame([("x;y", 'say "hi"', None, "", " a ")], "a string, b string, c string, d string, e string")
    assert df.select(csv_line(df.columns).alias("l")).first()["l"] == '"x;y";"say ""hi""";;; a '


def test_merge_and_truncate(spark):
    df = spark.createDataFrame([("a", "b"), ("", "b"), (None, None)], "x string, y string")
    assert [r[0] for r in df.select(merge_text("x", "y")).collect()] == ["a\nb", "b", None]
    assert one(spark, lambda c: F.char_length(truncate(c, 255)), "ż" * 300, "string") == 255


def test_flags(spark):
    df = spark.createDataFrame([("True",), ("False",), (None,)], "v string")
    assert [r[0] for r in df.select(flag("v", invert=True)).collect()] == ["0", "1", "0"]


def test_code_list_main_first(spark):
    links = spark.createDataFrame([(10, 1, "A00"), (9, 1, "J06")], "id long, visit long, code string")
    row = code_list(links, "visit", ["id"], "code").first()
    assert (row["codes"], row["n_codes"]) == ("J06,A00", 2)
    df = spark.createDataFrame([(["A", "B", "C"],), (["A"],)], "l array<string>")
    first, rest = head_tail(F.col("l"))
    assert [tuple(r) for r in df.select(first, rest).collect()] == [("A", "B,C"), ("A", None)]


def test_revision_rank_orders_valid_above_invalid(spark):
    rows = [("2024-01-01T00:00:00",), ("2024-01-01T00:00:00.5",), ("zzz",), (None,), ("2023-12-31T23:59:59.999999",)]
    df = spark.createDataFrame(rows, "r string")
    ordered = [r[0] for r in df.orderBy(revision_rank("r").desc()).collect()]
    assert ordered == ["2024-01-01T00:00:00.5", "2024-01-01T00:00:00", "2023-12-31T23:59:59.999999", "zzz", None]


def test_rights_placeholder(spark):
    df = spark.createDataFrame([(1, "X"), (2, " 24A "), (3, "  "), (4, "x")], "id long, rights string")
    got = [tuple(r) for r in patient_jobs.rights_codes(df).orderBy("id").collect()]
    assert got == [(1, "X", "", True), (2, " 24A ", "24A", False), (3, "  ", None, False), (4, "x", "x", False)]


def test_address_fallback_takes_whole_registration(spark):
    patient = spark.createDataFrame([(1, 10, None), (2, 10, 11), (3, 99, 98)],
                                    "id long, registration_address long, residence_address long")
    address = spark.createDataFrame([(10, None, "mazowieckie", "Warszawa", "00-950", "Długa", "1", None),
                                     (11, "Niemcy", None, "Berlin", None, None, None, None)],
                                    "id long, country string, province string, city string, postal_code string, "
                                    "street string, street_number string, flat_number string")
    rows = {r["id"]: r for r in patient_jobs.addresses(patient, address).collect()}
    assert rows[1]["KrajZamieszkanie"] == "Polska" and rows[1]["MiejscowoscZamieszkanie"] == "Warszawa"
    assert rows[1]["residence_fallback"] and not rows[2]["residence_fallback"]
    assert rows[2]["KrajZamieszkanie"] == "Niemcy" and rows[2]["KrajZameldowanie"] == "Polska"
    assert rows[3]["KrajZameldowanie"] == "Polska" and rows[3]["MiejscowoscZameldowanie"] is None


def test_barcode_rule(spark):
    src = {
        "patientpermanentdrug": spark.createDataFrame(
            [(1, 5, None, "5901234123457", None, "2 op.", "100%"), (2, 5, 77, "ignored", None, "1 op.", None),
             (3, 5, 1, None, None, None, None)],
            "id long, patient long, drug long, composition string, recommendation string, dosation string, payment string"),
        "patient": spark.createDataFrame([(5, "02270803624")], "id long, pesel string"),
        "ver": spark.createDataFrame([(1, "Apap", "5909990733828")], "id long, name_text string, ean13 string"),
    }
    result = targets.build_permanent_drugs(src, "2025-01-01 00:00:00")
    accepted = sorted((r["KodKreskowy"], r["Ilosc"]) for r in result.accepted.collect())
    assert accepted == [("5901234123457", "2"), ("5909990733828", None)]
    issues = {(r["row_key"], r["rule"]) for r in result.issues.collect()}
    assert ("2", "barcode_missing") in issues and ("2", "drug_dangling") in issues


def test_units_one_per_department(spark):
    office = spark.createDataFrame([(2, 1001, "B", "False"), (1, 1001, "A", "True"), (3, 1002, " ", None)],
                                   "id long, department long, name string, active string")
    result = targets.build_units({"office": office})
    assert [tuple(r) for r in result.accepted.collect()] == [("1001", "A", "1", "1")]
    assert [(r["row_key"], r["rule"]) for r in result.issues.collect()] == [("1002", "name_missing")]


def test_route_splits_and_counts(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, "x", None), (3, "x", "a")], "id long, k string, w string")
    rules = [Rule("k_missing", ERROR, F.col("k").isNull()), Rule("w_missing", WARNING, F.col("w").isNull())]
    accepted, rejected = quarantine(df, rules)
    assert sorted(r["id"] for r in accepted.collect()) == [2, 3]
    assert [r["id"] for r in rejected.collect()] == [1]
    metrics = {r["metric"]: r["value"] for r in rule_counts(route(df, rules), rules).collect()}
    assert metrics == {"read": 3, "accepted": 2, "rejected": 1, "k_missing": 1, "w_missing": 1}


text_values = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(text_values, text_values), min_size=1, max_size=8))
@example([(None, '"\x00')])
def test_target_csv_round_trip(spark, tmp_path_factory, rows):
    """Any text survives the target CSV writer and reader, apart from NULL and '' which both become empty."""
    folder = str(tmp_path_factory.mktemp("csv"))
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(rows)], "i long, a string, b string")
    write_target_csv(df, f"{folder}/out", single_file=True)
    back = read_target_csv(spark, f"{folder}/out", "i long, a string, b string").orderBy("i").collect()
    expected = [(i, a or None, b or None) for i, (a, b) in enumerate(rows)]
    assert [(r["i"], r["a"] or None, r["b"] or None) for r in back] == expected
