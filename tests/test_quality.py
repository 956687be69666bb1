"""Audits on small made-up tables: late visit entries and broken links."""

from __future__ import annotations

from kartoteka.operators.lookups import link_orphans
from kartoteka.plans import visit_jobs


def test_late_entries_report_only_delays_beyond_the_limit(spark):
    # Made-up visit versions: on time, exactly at the limit, one day over, a bad date and a bad stamp.
    rows = [(1, "2024-01-01 10:00:00", "2024-01-01", "2024-01-01 10:00:00"),
            (2, "2024-01-31 09:00:00", "2024-01-01", "2024-01-31 09:00:00"),
            (3, "2024-02-01", "2024-01-01", "2024-02-01"),
            (4, "2024-09-01 08:00:00", "2024-02-30", "2024-09-01 08:00:00"),
            (5, "not a stamp", "2024-01-01", None),
            (3, "2024-02-01", "2024-01-01", "2024-02-01")]
    df = spark.createDataFrame(rows, "id bigint, created string, date string, last_revision string")
    got = {(r["id"], r["days_late"]) for r in visit_jobs.late_entries(df, min_days=30).collect()}
    assert got == {(3, 31)}


def test_link_orphans_ignore_null_keys_and_report_each_row_once(spark):
    # Made-up rows: one hot key that exists, a dangling key held by two rows, a NULL key and a repeated row.
    visits = spark.createDataFrame([(1, 7), (2, 7), (3, 7), (4, 9), (5, 9), (6, None), (4, 9)],
                                   "id bigint, doctor bigint")
    notes = spark.createDataFrame([(10, 1), (11, 99)], "id bigint, visit bigint")
    people = spark.createDataFrame([(7,)], "id bigint")
    visit_ids = spark.createDataFrame([(i,) for i in range(1, 7)], "id bigint")
    got = sorted(tuple(r) for r in link_orphans([("visit", visits, "doctor", "person", people),
                                                  ("visitnotes", notes, "visit", "visit", visit_ids)]).collect())
    assert got == [("visit", "doctor", 4, 9), ("visit", "doctor", 5, 9), ("visitnotes", "visit", 11, 99)]
