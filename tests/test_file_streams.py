"""Export files that arrive in turns, on made-up files: nothing is lost or repeated, and profiles merge."""

from __future__ import annotations

import pytest

from kartoteka.sources.export import parse_objects
from kartoteka.sources.export_files import read_export_files
from kartoteka.streaming.files import file_profiles, ingest_export_files, merged_profile, update_profile


@pytest.fixture
def deliver(tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()

    def write(name: str, keys: range) -> None:
        objects = "".join(f'<object pk="{k}" model="m{k % 2}"><field name="n">{k % 150}</field>' + ("<field>x</field>" if k % 3 else "<field><None></None></field>") + f'<field name="only{name}">é</field></object>' for k in keys)
        (landing / f"{name}.xml").write_text(f"<objects>{objects}</objects>", encoding="utf-8")

    return write


def test_files_added_between_runs_give_each_object_once(spark, tmp_path, deliver):
    def run():
        return sorted(int(r["pk"]) for r in ingest_export_files(spark, str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "checkpoint"), files_per_batch=1).collect())

    deliver("a", range(0, 40))
    deliver("b", range(40, 45))
    assert run() == list(range(45))
    assert run() == list(range(45))
    deliver("c", range(45, 100))
    assert run() == list(range(100))


def test_a_repeated_batch_counts_once(spark, tmp_path, deliver):
    deliver("a", range(30))
    landing, table = str(tmp_path / "landing"), str(tmp_path / "table")
    # A second stream that starts from nothing takes the same file again, like a batch that is repeated after a failure.
    first = update_profile(spark, landing, table, str(tmp_path / "one")).collect()
    assert sorted(map(str, update_profile(spark, landing, table, str(tmp_path / "two")).collect())) == sorted(map(str, first))


def test_profiles_of_files_merge_into_the_profile_of_all(spark, tmp_path, deliver):
    landing, arguments = str(tmp_path / "landing"), (str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    deliver("a", range(0, 400))
    deliver("b", range(300, 500))
    update_profile(spark, *arguments)
    deliver("c", range(500, 501))
    got = {(r["model"], r["name"]): tuple(r)[2:] for r in update_profile(spark, *arguments).collect()}
    assert got["m0", "n"] == (301, 301, 0, 3, 3, 75.0)
    assert got["m1", None] == (300, 300, 100, 2, 1, 1.0)
    assert got["m0", "onlyc"] == (301, 1, 0, 1, 1, 1.0)
    assert len(got) == 9
    records = parse_objects(read_export_files(spark, landing))
    at_once = {(r["model"], r["name"]): tuple(r)[2:] for r in merged_profile(file_profiles(records)).collect()}
    assert at_once == got


def test_distinct_estimates_of_merged_profiles_are_close(spark, tmp_path, deliver):
    objects = spark.range(60_000).selectExpr("concat('f', id % 5) AS file", "'m' AS model", "array(named_struct('name', 'n', 'value', string(id % 40000), 'is_null', false, 'refs', cast(NULL AS array<string>))) AS fields", "NULL AS corrupt")
    row = merged_profile(file_profiles(objects)).first()
    assert row["distinct_estimate"] == pytest.approx(40_000, rel=0.05)
    # An empty text is a value like any other.
    few = objects.limit(0).unionByName(spark.sql("SELECT 'f' AS file, 'm' AS model, transform(array('', 'a', 'a'), v -> named_struct('name', 'n', 'value', v, 'is_null', false, 'refs', cast(NULL AS array<string>))) AS fields, NULL AS corrupt"))
    assert merged_profile(file_profiles(few)).first()["distinct_estimate"] == 2
