"""Every job with a DuckDB statement of its result returns the same rows as
DuckDB on the sf0.01 tables."""

from __future__ import annotations

import importlib

import pytest

from tests.frames import assert_matches_sql

MODULES = ["barwright.plans.build", "barwright.plans.quality", "barwright.plans.modeling",
           "barwright.plans.ingest", "barwright.plans.monitor",
           "barwright.plans.incremental", "barwright.streaming.bars", "barwright.plans.deliveries",
           "barwright.plans.refresh", "barwright.plans.evaluation"]


def _cases():
    cases = []
    for name in MODULES:
        try:
            module = importlib.import_module(name)
        except ModuleNotFoundError:
            continue
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = attr[:-4].lower()
                if hasattr(module, job):
                    cases.append(pytest.param(module, job, attr, id=job))
    return cases


@pytest.mark.parametrize("module,job,sql_name", _cases())
def test_job_matches_its_sql(spark, sf001, duck_sf001, module, job, sql_name):
    result = getattr(module, job)(spark, sf001)
    assert_matches_sql(result, duck_sf001, getattr(module, sql_name))
