"""Every query with a DuckDB statement returns exactly what the statement returns."""

import pytest

from tillwise.plans import queries as q
from tillwise.plans.reference_sql import ORACLE_SQL
from compare import compare, duckdb_result

CORE = ["ingest_slot_entries", "slot_targets", "build_daily_summary", "build_weekly_summary",
        "week_kpis", "seasonal_mean_forecast", "walk_forward_folds", "long_weekend_flags"]


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_duckdb_small(spark, data_root, name):
    folder = f"{data_root}/sf0.001"
    assert compare(getattr(q, name)(spark, folder), duckdb_result(folder, ORACLE_SQL[name])) == []


@pytest.mark.parametrize("name", CORE)
def test_matches_duckdb_sf001(spark, data_root, name):
    folder = f"{data_root}/sf0.01"
    assert compare(getattr(q, name)(spark, folder), duckdb_result(folder, ORACLE_SQL[name])) == []
