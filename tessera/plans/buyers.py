"""Reports on buyers: who comes back, which mailing brought them, and sales by country for tax returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import first_match_after
from tessera.plans.models import Models
from tessera.plans.revenue import LEDGER_CTES, REVENUE_BY_TRANSACTION_CTE
from tessera.plans.staging import STAGE_EMAIL_ACTIVITY_CTE, with_ctes

SYMBOLS = {"£": "gbp", "$": "usd", "€": "eur"}
#: Gateways whose payments appear in no charge, only in the shop's orders.
OWN_GATEWAYS = ("ppcp-gateway", "woocommerce_payments")
MICROS_PER_DAY = 86_400_000_000


def _code(currency: str, *symbols: str) -> Column:
    """The currency, with the given symbols written as codes."""
    code = F.col(currency)
    for symbol in symbols:
        code = F.when(F.col(currency) == symbol, SYMBOLS[symbol]).otherwise(code)
    return code


def buyer_cohorts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Returning buyers and their revenue, by month of first purchase and months since then.

    Purchases are first summed up by buyer and month, so the windows see a few rows per buyer however much one buys.
    """
    bought = Models(spark, raw_dir).revenue_by_transaction().where("email <> ''")
    currency = F.lower("currency")
    revenue = {
        f"revenue_{code}": F.when(currency.isin(*names), F.col("amount"))
        for code, names in (("gbp", ("gbp", "£")), ("usd", ("usd",)), ("eur", ("eur", "€")))
    }
    months = bought.groupBy("email", F.trunc("created_at", "month").alias("month")).agg(
        F.count("*").alias("purchases"), *[F.coalesce(F.sum(v), F.lit(0.0)).alias(k) for k, v in revenue.items()]
    )
    months = months.withColumn("first", F.min("month").over(Window.partitionBy("email")))
    since = F.months_between("month", "first").cast("int")
    cohorts = months.groupBy(F.date_format("first", "yyyy-MM").alias("cohort_month"), since.alias("months_since")).agg(
        F.count("*").alias("buyers"), F.sum("purchases").alias("purchases"), *[F.sum(k).alias(k) for k in revenue]
    )
    # All of a cohort bought in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.select("cohort_month", "months_since", size.alias("cohort_size"), "buyers", "purchases", *revenue)


def credit_last_click(purchases: DataFrame, clicks: DataFrame, days: int) -> DataFrame:
    """Add to each purchase the ``campaign_id`` that its ``email`` clicked last, at most ``days`` before ``created_at``.

    Of campaigns clicked at the same moment, the smallest id counts. Without such a click it is null. Time runs
    backwards here, so that the last click before a purchase is the first one after it.
    """
    reach = days * MICROS_PER_DAY
    clicks = clicks.where("email <> '' and actioned_at is not null")
    clicks = clicks.groupBy("email", (-F.unix_micros("actioned_at")).alias("clicked")).agg(F.min("campaign_id").alias("campaign_id"))
    timed = purchases.withColumn("before", -F.unix_micros("created_at") - 1)
    last = first_match_after(timed, clicks, ["email"], "before", "clicked", "last", bucket=lambda t: F.floor(t / F.lit(reach)))
    last = last.withColumn("clicked", F.when(F.col("last") <= F.col("before") + 1 + reach, F.col("last")))
    return last.join(clicks, ["email", "clicked"], "left").select(*purchases.columns, "campaign_id")


def campaign_revenue(spark: SparkSession, raw_dir: str, days: int = 30) -> DataFrame:
    """Purchases, buyers and revenue per campaign and currency; purchases that no campaign brought have none."""
    m = Models(spark, raw_dir)
    clicks = m.stage_email_activity().where("action = 'click'").join(m.campaign_dim().select("campaign_id"), "campaign_id", "left_semi")
    bought = m.revenue_by_transaction().where("email is not null").select("email", "created_at", "amount", _code("currency", "£", "€").alias("currency"))
    return credit_last_click(bought, clicks, days).groupBy("campaign_id", "currency").agg(
        F.count("*").alias("purchases"), F.count_distinct("email").alias("buyers"), F.sum("amount").alias("revenue")
    )


def quarterly_sales_by_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales, refunds and net sales per quarter of the sale, buyer's country and currency.

    Card charges take the country of their shop order, or that of the card. Orders paid by other
    gateways are added from the shop.
    """
    raw = Models(spark, raw_dir).raw
    named = lambda country: F.when(country != "", country)
    amount = lambda value: F.coalesce(value, F.lit(0.0))
    homes = raw.shop_orders.groupBy(F.col("id").cast("string").alias("order_id")).agg(F.min(named(F.col("billing.country"))).alias("home"))
    charges = raw.payment_charges.where("paid").withColumn("order_id", F.col("metadata.order_id")).join(homes, "order_id", "left").select(
        F.timestamp_seconds("created").alias("sold_at"), F.coalesce("home", named(F.col("payment_method_details.card.country"))).alias("country"), "currency",
        amount(F.col("amount") / 100).alias("sold"), amount(F.col("amount_refunded") / 100).alias("refunded"),
    )
    total = amount(F.col("total").try_cast("double"))
    orders = raw.shop_orders.where(F.col("payment_method").isin(*OWN_GATEWAYS) & F.col("status").isin("completed", "processing", "refunded")).select(
        F.col("date_created").cast("timestamp").alias("sold_at"), named(F.col("billing.country")).alias("country"), _code("currency_symbol", *SYMBOLS).alias("currency"),
        total.alias("sold"), F.when(F.col("status") == "refunded", total).otherwise(0.0).alias("refunded"),
    )
    quarter = F.concat(F.year("sold_at"), F.lit("-Q"), F.quarter("sold_at"))
    return charges.unionByName(orders).groupBy(quarter.alias("quarter"), "country", "currency").agg(
        F.count("*").alias("sales"), F.sum("sold").alias("sold"), F.sum("refunded").alias("refunded"), (F.sum("sold") - F.sum("refunded")).alias("net")
    )


# Reference SQL (DuckDB) over the raw tables.

BUYER_COHORTS_SQL = with_ctes(
    {
        **LEDGER_CTES,
        "txn": REVENUE_BY_TRANSACTION_CTE,
        "firsts": "SELECT email, date_trunc('month', min(created_at)) AS first FROM txn WHERE email <> '' GROUP BY email",
        "sizes": "SELECT first, count(*) AS cohort_size FROM firsts GROUP BY first",
    },
    """SELECT strftime(first, '%Y-%m') AS cohort_month, date_diff('month', first, created_at) AS months_since, any_value(cohort_size) AS cohort_size,
              count(DISTINCT email) AS buyers, count(*) AS purchases,
              coalesce(sum(amount) FILTER (WHERE lower(currency) IN ('gbp', '£')), 0) AS revenue_gbp,
              coalesce(sum(amount) FILTER (WHERE lower(currency) = 'usd'), 0) AS revenue_usd,
              coalesce(sum(amount) FILTER (WHERE lower(currency) IN ('eur', '€')), 0) AS revenue_eur
       FROM txn JOIN firsts USING (email) JOIN sizes USING (first) GROUP BY first, months_since""",
)
CAMPAIGN_REVENUE_SQL = with_ctes(
    {
        **LEDGER_CTES,
        "txn": REVENUE_BY_TRANSACTION_CTE,
        "actions": STAGE_EMAIL_ACTIVITY_CTE,
        "clicks": "SELECT * FROM actions WHERE action = 'click' AND email <> '' AND campaign_id IN (SELECT id FROM email_campaigns WHERE status = 'sent')",
        "credited": """
          SELECT transaction_id, platform, arg_min(c.campaign_id, (-epoch_us(c.actioned_at), c.campaign_id)) AS campaign_id
          FROM txn t JOIN clicks c ON t.email = c.email AND c.actioned_at <= t.created_at AND c.actioned_at >= t.created_at - INTERVAL 720 HOURS
          GROUP BY ALL""",
    },
    """SELECT campaign_id, CASE currency WHEN '£' THEN 'gbp' WHEN '€' THEN 'eur' ELSE currency END AS currency,
              count(*) AS purchases, count(DISTINCT email) AS buyers, sum(amount) AS revenue
       FROM txn LEFT JOIN credited USING (transaction_id, platform) WHERE email IS NOT NULL GROUP BY ALL""",
)
QUARTERLY_SALES_BY_COUNTRY_SQL = """
WITH sales AS (
  SELECT make_timestamp(c.created * 1000000) AS sold_at,
         coalesce(nullif(o.billing.country, ''), nullif(c.payment_method_details.card.country, '')) AS country,
         c.currency, c.amount / 100.0 AS sold, c.amount_refunded / 100.0 AS refunded
  FROM payment_charges c LEFT JOIN shop_orders o ON c.metadata.order_id = CAST(o.id AS VARCHAR) WHERE c.paid
  UNION ALL
  SELECT date_created, nullif(billing.country, ''),
         CASE currency_symbol WHEN '£' THEN 'gbp' WHEN '$' THEN 'usd' WHEN '€' THEN 'eur' ELSE currency_symbol END,
         TRY_CAST(total AS DOUBLE), CASE WHEN status = 'refunded' THEN TRY_CAST(total AS DOUBLE) END
  FROM shop_orders
  WHERE payment_method IN ('ppcp-gateway', 'woocommerce_payments') AND status IN ('completed', 'processing', 'refunded'))
SELECT year(sold_at) || '-Q' || quarter(sold_at) AS quarter, country, currency, count(*) AS sales,
       sum(coalesce(sold, 0))::DOUBLE AS sold, sum(coalesce(refunded, 0))::DOUBLE AS refunded,
       (sum(coalesce(sold, 0)) - sum(coalesce(refunded, 0)))::DOUBLE AS net
FROM sales GROUP BY ALL
"""
