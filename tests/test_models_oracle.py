"""Example-building, legacy-store and registry jobs agree with DuckDB statements."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from roadspeed.plans import  registry, registry_sql


@pytest.mark.parametrize("name", sorted(registry_sql.QUERIES))
def test_registry_job_matches_sql(spark, medium, name):
    assert_same(getattr(registry, name)(spark, medium), duck(medium), registry_sql.QUERIES[name])


@pytest.mark.parametrize("name", ["accuracy_gate", "latest_registered_models", "model_run_summary"])
def test_registry_job_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(registry, name)(spark, odd), duck(odd), registry_sql.QUERIES[name])
