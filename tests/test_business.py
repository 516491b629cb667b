"""Reports across platforms against reference SQL."""

import os

import pytest
from oracle import duckdb_result, same_rows

from tessera.plans import business


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["monthly_business_overview", "reconcile_shop_payments", "publish_lag_correlation", "exercise_category_performance"])
def test_matches_reference_sql(spark, data_root, name, folder):
    raw_dir = os.path.join(data_root, folder)
    got = getattr(business, name)(spark, raw_dir)
    ok, why = same_rows(got, duckdb_result(raw_dir, getattr(business, f"{name.upper()}_SQL")))
    assert ok, why
    assert got.count()
