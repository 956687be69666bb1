"""Lost objects and target files, on made-up rows."""

from __future__ import annotations

from collections import defaultdict

import pytest

from kartoteka.plans import import_checks as ic
from kartoteka.sources import export as ex

from . import export_oracle as oracle


def test_objects_are_lost_with_what_they_need(spark):
    def row(number, model, pk, **links):
        fields = "".join(f'<field name="{n}" rel="ManyToOneRel" to="gabinet.{to}">{key}</field>' for n, (to, key) in links.items())
        return number, "f", f'<object model="gabinet.{model}" pk="{pk}">{fields}</object>'

    staff = {"doctor": ("person", 1), "office": ("office", 1)}
    rows = [row(1, "patient", 1), row(2, "person", 1), row(3, "office", 1), row(4, "visit", 1, patient=("patient", 1), **staff), row(5, "visit", 2, patient=("patient", 9), **staff), row(6, "visit", 3, patient=("patient", 1)),
            row(7, "recipe", 1, visit=("visit", 2)), row(8, "recipedrug", 1, recipe=("recipe", 1)), row(9, "recipe", 2, visit=("visit", 1)), row(10, "recipedrug", 2, recipe=("recipe", " ")),
            row(11, "nfzdeclaration", 1, patient=("patient", 1), department=("department", "<None></None>")), row(12, "insurance", 1, patient=("person", 1)), row(13, "insurance", 1, patient=("patient", 1))]
    objects = ex.latest_objects(ex.parse_objects(spark.createDataFrame(rows, "object_id bigint, source_file string, xml string")))
    got = {(r["model"][8:], r["pk"]): (r["hops"], r["links"]) for r in ic.lost_objects(objects).collect()}
    assert got == {("visit", "2"): (1, ["patient"]), ("visit", "3"): (1, ["doctor", "office"]), ("recipe", "1"): (2, ["visit"]), ("recipedrug", "1"): (3, ["recipe"]), ("recipedrug", "2"): (1, ["recipe"]), ("nfzdeclaration", "1"): (1, ["department"])}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lost_objects_of_an_export(spark, data_root, folder):
    winners = {}
    objects = ex.read_export_objects(spark, f"{data_root}/{folder}").orderBy("object_id").collect()
    for _, _, parsed, _ in oracle.records(objects):
        if parsed:
            model, pk, fields = parsed
            winners[model, pk] = {f["name"]: f for f in fields if f["name"] is not None}
    links = {}
    for (model, pk), fields in winners.items():
        for name in ic.NEEDED_LINKS.get(model, []):
            f = fields.get(name)
            named = f and f["value"] and f["value"].strip() and (f["to"], f["value"])
            links.setdefault((model, pk), {})[name] = named if named in winners else None
    hops = {o: 1 for o, own in links.items() if None in own.values()}
    while more := {o for o, own in links.items() if o not in hops and hops.keys() & set(own.values())}:
        hops |= {o: 1 + min(hops[t] for t in links[o].values() if t in hops) for o in more}
    expected = {o: (h, sorted(n for n, t in links[o].items() if t is None or t in hops)) for o, h in hops.items()}
    assert expected
    assert {(r["model"], r["pk"]): (r["hops"], r["links"]) for r in ic.export_lost_objects_job(spark, f"{data_root}/{folder}").collect()} == expected


def test_values_of_target_files_that_break_rules(spark, tmp_path):
    # Made-up files; the first patient's number has a valid checksum, the second's has not.
    (tmp_path / "p.csv").write_text("IdImport;Pesel\n1;44051401359\n2;44051401358\n2;\n ;123\n")
    (tmp_path / "w.csv").write_text('IdImport;PacjentIdImport;DataUtworzenia;DataOd;TrybPrzyjecia;Wywiad\n7;1;2024-01-01 10:00:00;2024-02-30 00:00:00;5;"a\n;b"\n7;3;;;6; \n8;;x;2024-01-01 00:00:00;;\n8;;x;2024-01-01 00:00:00;;\n')
    found = ic.validate_target_files(spark, {"pacjenci": str(tmp_path / "p.csv"), "wizyty": str(tmp_path / "w.csv")})
    got = defaultdict(int)
    for r in found.collect():
        got[tuple(r)[:5]] += r["records"]
    assert got == {
        ("pacjenci", "2", "Pesel", "format", "44051401358"): 1, ("pacjenci", "2", "IdImport", "duplicate", "2"): 2, ("pacjenci", " ", "IdImport", "required", None): 1, ("pacjenci", " ", "Pesel", "format", "123"): 1,
        ("wizyty", "7", "DataOd", "format", "2024-02-30 00:00:00"): 1, ("wizyty", "7", "DataOd", "required", None): 1, ("wizyty", "7", "TrybPrzyjecia", "code", "6"): 1, ("wizyty", "7", "PacjentIdImport", "reference", "3"): 1,
        ("wizyty", "7", "IdImport", "duplicate", "7"): 2, ("wizyty", "8", "DataUtworzenia", "format", "x"): 2, ("wizyty", "8", "TrybPrzyjecia", "required", None): 2, ("wizyty", "8", "IdImport", "duplicate", "8"): 2}
