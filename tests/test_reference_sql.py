"""Every query that has reference SQL matches it on the test tables."""

from __future__ import annotations

import pytest

from placelens.plans import jobs
from placelens.plans.reference_sql import reference_sql
from placelens.streaming import jobs as stream_jobs

from .conftest import duck_for, tables_dir
from .frames import assert_same_rows

SQL = reference_sql()
FOLDERS = ["sf0.001", "sf0.01", "odd"]


def query(name: str):
    return getattr(jobs, name, None) or getattr(stream_jobs, name)


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return tables_dir(request.param)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, folder, name):
    actual = query(name)(spark, folder).toPandas()
    expected = duck_for(folder).execute(SQL[name]).df()
    assert_same_rows(actual, expected)
