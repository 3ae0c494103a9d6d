"""Each job with a reference statement returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from ledgercheck import jobs
from ledgercheck.plans import sql as refsql

from .compare import duck, mismatch
from .conftest import data

SETS = ("odd", "sf0.001")


@pytest.fixture(scope="module")
def connections():
    return {s: duck(data(s)) for s in SETS}


@pytest.mark.parametrize("data_set", SETS)
@pytest.mark.parametrize("name", refsql.names())
def test_job_matches_reference(spark, connections, name, data_set):
    spark_rows = getattr(jobs, name)(spark, data(data_set)).collect()
    duck_rows = connections[data_set].sql(refsql.reference_sql(name)).fetchall()
    problem = mismatch(spark_rows, duck_rows)
    assert problem is None, problem
