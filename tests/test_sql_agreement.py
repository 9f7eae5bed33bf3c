"""Every job that has a SQL statement of its result returns exactly what that SQL returns in DuckDB.

The SQL constants sit beside the jobs in ``panelspark.plans``; a job ``name`` is paired with the
constant ``NAME_SQL`` of the same module. Runs over the 0.01 scale tables and over the small table
copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import importlib

import pytest

from tests.conftest import assert_matches_sql, duck

MODULES = ["panelspark.plans.ingest", "panelspark.plans.ratings", "panelspark.plans.cohort", "panelspark.plans.valuation"]


def _pairs():
    out = []
    for name in MODULES:
        mod = importlib.import_module(name)
        for attr in sorted(vars(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = attr[: -len("_SQL")].lower()
                if callable(getattr(mod, job, None)):
                    out.append(pytest.param(getattr(mod, job), getattr(mod, attr), id=job))
    return out


PAIRS = _pairs()


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck(odd)


@pytest.mark.parametrize("job,sql", PAIRS)
def test_matches_sql_sf001(spark, sf001, duck_sf001, job, sql):
    assert_matches_sql(job(spark, sf001), duck_sf001, sql)


@pytest.mark.parametrize("job,sql", PAIRS)
def test_matches_sql_odd(spark, odd, duck_odd, job, sql):
    assert_matches_sql(job(spark, odd), duck_odd, sql)
