"""Masked copy of the marts for sharing: pseudonymised emails, scaled money."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from tessera.functions import pseudonymize_email, scale_money
from tessera.plans.assessment import ASSESSMENT_TAKERS_SQL
from tessera.plans.audience import CUSTOMER_PROFILE_SQL
from tessera.plans.revenue import REVENUE_LEDGER_SQL

TAKER_EXPORT_COLUMNS = (
    "submission_id",
    "submitted_at",
    "email",
    "personality_type",
    "is_test",
    "is_repeat_taker",
    "is_first_submission",
    "is_latest_submission",
    "first_purchase_at",
    "hours_to_first_purchase",
    "conversion_window",
)


def _require(factor: float | None) -> float:
    if factor is None:
        raise ValueError("a scaling factor is required to export money columns")
    return float(factor)


def masked_revenue(ledger: DataFrame, factor: float, salt: str = "") -> DataFrame:
    """Ledger with pseudonymised email and amounts scaled by ``factor``."""
    f = _require(factor)
    return ledger.withColumns({"email": pseudonymize_email("email", salt), "amount": scale_money("amount", f)})


def masked_customers(profile: DataFrame, factor: float, salt: str = "", drop_columns: tuple[str, ...] = ()) -> DataFrame:
    """Customer profile with pseudonymised email and scaled spend columns.

    First names and result URLs stay unless listed in ``drop_columns``.
    """
    f = _require(factor)
    cols = {"email": pseudonymize_email("email", salt)}
    for c in ("total_wc_spend", "total_stripe_spend"):
        if c in profile.columns:
            cols[c] = scale_money(c, f)
    return profile.withColumns(cols).drop(*drop_columns)


def masked_takers(takers: DataFrame, salt: str = "") -> DataFrame:
    """Assessment takers with pseudonymised email, selected columns only."""
    return takers.select(*TAKER_EXPORT_COLUMNS).withColumn("email", pseudonymize_email("email", salt))


# Marts shared as they are, without masking.
UNCHANGED_MARTS = (
    "blog_post_dim",
    "campaign_dim",
    "video_dim",
    "blog_post_traffic",
    "content_calendar",
    "video_quarterly_performance",
)


def export_all(
    spark: SparkSession,
    marts: Mapping[str, Callable[[], DataFrame]],
    write: Callable[[DataFrame, str], int],
    factor: float,
    salt: str = "",
    parallel: int = 4,
) -> DataFrame:
    """Write the three masked marts and the unchanged ones; report each outcome.

    ``marts`` maps names to functions that build the mart; ``write`` stores a
    frame under a name and returns its row count. A mart that fails is
    reported and skipped; the others still publish.
    """
    f = _require(factor)
    plan: list[tuple[str, Callable[[], DataFrame]]] = [
        ("revenue_ledger", lambda: masked_revenue(marts["revenue_ledger"](), f, salt)),
        ("customer_profile", lambda: masked_customers(marts["customer_profile"](), f, salt)),
        ("assessment_takers", lambda: masked_takers(marts["assessment_takers"](), salt)),
    ]
    plan += [(name, marts[name]) for name in UNCHANGED_MARTS]
    def run(item):
        name, build = item
        masked = name in ("revenue_ledger", "customer_profile", "assessment_takers")
        try:
            rows = write(build(), name)
            return (name, masked, "ok", rows, None)
        except Exception as exc:
            return (name, masked, "failed", None, f"{type(exc).__name__}: {exc}"[:500])

    # Independent writes: submitted as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        report = list(pool.map(run, plan))
    return spark.createDataFrame(report, "table_name string, masked boolean, status string, rows bigint, error string")


# Reference SQL (DuckDB) for the masked marts, at the test factor 0.73.
def _mask_sql(col: str) -> str:
    return f"CASE WHEN {col} IS NULL THEN NULL ELSE 'user_' || left(md5({col}), 10) || '@example.com' END"


def _scale_sql(col: str, factor: float = 0.73) -> str:
    return f"round_even({col} * {factor}::DOUBLE * 100.0::DOUBLE, 0) / 100.0::DOUBLE"


MASKED_REVENUE_EXPORT_SQL = (
    f"SELECT * REPLACE ({_mask_sql('email')} AS email, {_scale_sql('amount')} AS amount) "
    f"FROM ({REVENUE_LEDGER_SQL})"
)
MASKED_CUSTOMER_EXPORT_SQL = (
    f"SELECT * REPLACE ({_mask_sql('email')} AS email, {_scale_sql('total_wc_spend')} AS total_wc_spend, "
    f"{_scale_sql('total_stripe_spend')} AS total_stripe_spend) FROM ({CUSTOMER_PROFILE_SQL})"
)
MASKED_TAKERS_EXPORT_SQL = (
    f"SELECT submission_id, submitted_at, {_mask_sql('email')} AS email, personality_type, is_test, is_repeat_taker, "
    f"is_first_submission, is_latest_submission, first_purchase_at, hours_to_first_purchase, conversion_window "
    f"FROM ({ASSESSMENT_TAKERS_SQL})"
)
