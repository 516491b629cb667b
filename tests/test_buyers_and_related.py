"""Reports on buyers and on posts that are read together."""

import datetime as dt
import os

import pytest
from oracle import duckdb_result, same_rows

from tessera.plans import buyers, related

JOBS = {
    "buyer_cohorts": (buyers.buyer_cohorts, buyers.BUYER_COHORTS_SQL),
    "campaign_revenue": (buyers.campaign_revenue, buyers.CAMPAIGN_REVENUE_SQL),
    "quarterly_sales_by_country": (buyers.quarterly_sales_by_country, buyers.QUARTERLY_SALES_BY_COUNTRY_SQL),
    "related_posts": (related.related_posts, related.RELATED_POSTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, data_root, name, folder):
    raw_dir = os.path.join(data_root, folder)
    job, sql = JOBS[name]
    got = job(spark, raw_dir)
    ok, why = same_rows(got, duckdb_result(raw_dir, sql))
    assert ok, why
    assert got.count()


def test_last_click_within_the_days_before_a_purchase(spark):
    # Addresses and times are made up for the test.
    bought = dt.datetime(2025, 3, 31, 12)
    ago = lambda **time: bought - dt.timedelta(**time)
    clicks = [
        ("early", "c1", ago(days=30)), ("late", "c1", ago(days=30, microseconds=1)), ("after", "c1", ago(seconds=-1)),
        ("same", "c2", bought), ("same", "c1", ago(days=1)), ("tie", "c3", ago(days=2)), ("tie", "c2", ago(days=2)), ("", "c1", ago(days=1)),
    ]
    purchases = [(email, bought) for email in ("early", "late", "after", "same", "tie", "", "none", "tie")]
    got = buyers.credit_last_click(
        spark.createDataFrame(purchases, "email string, created_at timestamp"), spark.createDataFrame(clicks, "email string, campaign_id string, actioned_at timestamp"), 30
    )
    found = sorted((r.email, r.campaign_id or "") for r in got.collect())
    assert found == [("", ""), ("after", ""), ("early", "c1"), ("late", ""), ("none", ""), ("same", "c2"), ("tie", "c2"), ("tie", "c2")]
