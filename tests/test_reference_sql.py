"""Every job with reference SQL returns exactly what the SQL states, on the regular and the odd tables."""

from __future__ import annotations

import os

import pytest

from kartoteka.plans import history_jobs, mapping_jobs, migration, patient_jobs, quality_jobs, visit_jobs
from kartoteka.plans.reference_sql import reference_sql

from .helpers import diff, duck_rows, spark_rows

MODULES = [history_jobs, visit_jobs, patient_jobs, quality_jobs, migration, mapping_jobs]
# Jobs whose input arrives as a stream are checked where their input is prepared.
STREAMED = {"visit_revision_stream"}


def job_for(name: str):
    for module in MODULES:
        fn = getattr(module, f"{name}_job", None)
        if fn is not None:
            return fn
    raise LookupError(name)


CASES = sorted(set(reference_sql()) - STREAMED)


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, folder):
    tables = f"{data_root}/{folder}"
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    result = job_for(name)(spark, tables)
    names, expected = duck_rows(tables, reference_sql()[name])
    assert [c.lower() for c in result.columns] == [c.lower() for c in names]
    got = spark_rows(result)
    assert got == expected, diff(got, expected)
