"""Revenue ledger across card charges, ad revenue and direct shop payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.config import DEFAULT_RULES, Rules
from tessera.functions import year_month
from tessera.plans.staging import (
    STAGE_LIST_MEMBERS_CTE,
    STAGE_PAID_CHARGES_CTE,
    STAGE_SHOP_ORDER_LINES_CTE,
    STAGE_VIDEO_DAILY_CTE,
    with_ctes,
)

LEDGER_COLUMNS = (
    "transaction_id",
    "email",
    "amount",
    "currency",
    "created_at",
    "payment_method_type",
    "product_name",
    "platform",
)


def revenue_ledger(charges: DataFrame, order_lines: DataFrame, video_daily: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Three-source ledger; currencies are not converted.

    1. Paid charges, one row per matching order line (a multi-line order
       repeats the full charge amount), platform by order id, vendor or invoice.
    2. Per day, the sum of positive video ad revenue.
    3. Order lines paid through gateways that bypass card charges.
    """
    lines = order_lines.select(
        F.col("order_id").cast("string").alias("_order_key"), F.col("product_name").alias("_line_product")
    )
    # Charges without an order id can match no line; keeping them out of the
    # join stops their NULL keys from all landing on one reducer.
    with_order = charges.where(F.col("wc_order_id").isNotNull())
    without_order = charges.where(F.col("wc_order_id").isNull()).withColumn(
        "_line_product", F.lit(None).cast("string")
    )
    card = with_order.join(lines, with_order["wc_order_id"] == lines["_order_key"], "left").drop("_order_key")
    card = card.unionByName(without_order)
    platform = (
        F.when(F.col("wc_order_id").isNotNull(), F.lit("woocommerce"))
        .when((F.lower(F.col("vendor")) == "learnworlds") | F.col("invoice").isNotNull(), F.lit("learnworlds"))
        .otherwise(F.lit("unknown"))
    )
    part1 = card.select(
        F.col("charge_id").alias("transaction_id"),
        "email",
        "amount",
        "currency",
        "created_at",
        "payment_method_type",
        F.col("_line_product").alias("product_name"),
        platform.alias("platform"),
    )
    ads = video_daily.where(F.col("estimated_revenue") > 0).groupBy("date").agg(
        F.sum("estimated_revenue").alias("amount")
    )
    part2 = ads.select(
        F.date_format("date", "yyyy-MM-dd").alias("transaction_id"),
        F.lit(None).cast("string").alias("email"),
        F.col("amount").cast("double"),
        F.lit("usd").alias("currency"),
        F.col("date").cast("timestamp").alias("created_at"),
        F.lit(None).cast("string").alias("payment_method_type"),
        F.lit(None).cast("string").alias("product_name"),
        F.lit("youtube").alias("platform"),
    )
    direct = order_lines.where(F.col("payment_method").isin(*rules.direct_gateways))
    part3 = direct.select(
        F.col("order_id").cast("string").alias("transaction_id"),
        "email",
        F.col("order_total").alias("amount"),
        "currency",
        "created_at",
        F.col("payment_method").alias("payment_method_type"),
        "product_name",
        F.lit("woocommerce").alias("platform"),
    )
    return part1.unionByName(part2).unionByName(part3)


def revenue_by_transaction(ledger: DataFrame) -> DataFrame:
    """One row per (transaction, platform) so multi-line orders count once."""
    return ledger.groupBy("transaction_id", "platform").agg(
        F.max("amount").alias("amount"),
        F.max("email").alias("email"),
        F.max("currency").alias("currency"),
        F.max("created_at").alias("created_at"),
        F.max("payment_method_type").alias("payment_method_type"),
        F.count(F.lit(1)).alias("line_count"),
        F.min("product_name").alias("product_name"),
    )


def monthly_revenue_by_platform(transactions: DataFrame) -> DataFrame:
    """Revenue and transaction count per month, platform and currency."""
    return transactions.groupBy(
        year_month("created_at").alias("year_month"), F.col("platform"), F.col("currency")
    ).agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("transactions"))


def shop_product_sales_by_month(order_lines: DataFrame) -> DataFrame:
    """Units, line revenue and orders per month, product and currency.

    Uses line totals, so a multi-line order credits each product with its
    own line rather than the whole charge. Orders without lines drop out.
    """
    lines = order_lines.where(F.col("product_name").isNotNull())
    return lines.groupBy(year_month("created_at").alias("year_month"), "product_name", "currency").agg(
        F.sum("quantity").alias("units"),
        F.sum("line_total").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )


def buyers_not_on_list(transactions: DataFrame, members: DataFrame) -> DataFrame:
    """Paying emails absent from the mailing list, with revenue per currency."""
    listed = members.where(F.col("email").isNotNull()).select("email")
    buyers = transactions.where(F.col("email").isNotNull()).join(listed, "email", "left_anti")
    return buyers.groupBy("email", "currency").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").alias("revenue"),
        F.min("created_at").alias("first_purchase_at"),
    )


# Reference SQL (DuckDB) over the raw tables.

REVENUE_LEDGER_CTE = """
SELECT c.charge_id AS transaction_id, c.email, c.amount, c.currency, c.created_at, c.payment_method_type,
       l.product_name,
       CASE WHEN c.wc_order_id IS NOT NULL THEN 'woocommerce'
            WHEN lower(c.vendor) = 'learnworlds' OR c.invoice IS NOT NULL THEN 'learnworlds'
            ELSE 'unknown' END AS platform
FROM stg_charges c LEFT JOIN stg_lines l ON c.wc_order_id = CAST(l.order_id AS VARCHAR)
UNION ALL
SELECT strftime(date, '%Y-%m-%d'), NULL, sum(estimated_revenue), 'usd', CAST(date AS TIMESTAMP), NULL, NULL, 'youtube'
FROM stg_video_daily WHERE estimated_revenue > 0 GROUP BY date
UNION ALL
SELECT CAST(order_id AS VARCHAR), email, order_total, currency, created_at, payment_method, product_name, 'woocommerce'
FROM stg_lines WHERE payment_method IN ('ppcp-gateway', 'woocommerce_payments')
"""

LEDGER_CTES = {
    "stg_charges": STAGE_PAID_CHARGES_CTE,
    "stg_lines": STAGE_SHOP_ORDER_LINES_CTE,
    "stg_video_daily": STAGE_VIDEO_DAILY_CTE,
    "ledger": REVENUE_LEDGER_CTE,
}

REVENUE_BY_TRANSACTION_CTE = """
SELECT transaction_id, platform, max(amount) AS amount, max(email) AS email, max(currency) AS currency,
       max(created_at) AS created_at, max(payment_method_type) AS payment_method_type, count(*) AS line_count,
       min(product_name) AS product_name
FROM ledger GROUP BY transaction_id, platform
"""

REVENUE_LEDGER_SQL = with_ctes(LEDGER_CTES, "SELECT * FROM ledger")
REVENUE_BY_TRANSACTION_SQL = with_ctes(LEDGER_CTES, REVENUE_BY_TRANSACTION_CTE)
MONTHLY_REVENUE_BY_PLATFORM_SQL = with_ctes(
    {**LEDGER_CTES, "txn": REVENUE_BY_TRANSACTION_CTE},
    "SELECT strftime(created_at, '%Y-%m') AS year_month, platform, currency, sum(amount) AS revenue, "
    "count(*) AS transactions FROM txn GROUP BY ALL",
)
BUYERS_NOT_ON_LIST_SQL = with_ctes(
    {**LEDGER_CTES, "txn": REVENUE_BY_TRANSACTION_CTE, "members": STAGE_LIST_MEMBERS_CTE},
    "SELECT email, currency, count(*) AS transactions, sum(amount) AS revenue, min(created_at) AS first_purchase_at "
    "FROM txn WHERE email IS NOT NULL AND email NOT IN (SELECT email FROM members WHERE email IS NOT NULL) "
    "GROUP BY email, currency",
)

SHOP_PRODUCT_SALES_BY_MONTH_SQL = with_ctes(
    {"stg_lines": STAGE_SHOP_ORDER_LINES_CTE},
    "SELECT strftime(created_at, '%Y-%m') AS year_month, product_name, currency, sum(quantity) AS units, "
    "sum(line_total) AS revenue, count(DISTINCT order_id) AS orders FROM stg_lines "
    "WHERE product_name IS NOT NULL GROUP BY ALL",
)
