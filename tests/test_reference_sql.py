"""Each query with reference SQL returns the same rows as DuckDB over the same tables (sf0.01)."""

from __future__ import annotations

import pytest

from farebox.plans import  monthly_loads, monthly_loads_sql
from farebox.plans import  trip_models, trip_models_sql
from oracle import assert_matches_sql


def test_model_chain_on_odd_rows(spark, data_root):
    """Nulls, repeated rows and repeated keys go through the whole chain unchanged in meaning."""
    odd = f"{data_root}/odd"
    assert_matches_sql(trip_models.run_monthly_zone_revenue(spark, odd), odd, trip_models_sql.MONTHLY_ZONE_REVENUE_SQL)
    assert_matches_sql(monthly_loads.run_monthly_load_yellow(spark, odd), odd, monthly_loads_sql.MONTHLY_LOAD_YELLOW_SQL)
