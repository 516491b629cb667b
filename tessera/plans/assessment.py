"""Assessment funnel: takers, submission clusters, conversion to report purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.config import DEFAULT_RULES, Rules
from tessera.functions import (
    PROFILE_COLUMNS,
    contains_any,
    elapsed_hours,
    type_code_in,
    type_profile,
)
from tessera.functions.calendar import MICROS_PER_HOUR, elapsed_days, elapsed_micros
from tessera.operators import first_match_after, occurrence_flags, sessionize
from tessera.plans.revenue import LEDGER_CTES
from tessera.plans.staging import STAGE_FORM_SUBMISSIONS_CTE, with_ctes


def personality_type_profile(submissions_raw: DataFrame, code_col: str = "answers___101__answer") -> DataFrame:
    """One row per distinct submitted type code with its decoded profile."""
    codes = submissions_raw.select(F.col(code_col).alias("personality_type")).where(
        F.col("personality_type").isNotNull()
    ).distinct()
    prof = type_profile("personality_type")
    return codes.select("personality_type", *[prof[c].alias(c) for c in PROFILE_COLUMNS])


def first_report_purchase(ledger: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Earliest shop purchase of the report per non-test email (phrase matched case-insensitively)."""
    phrase = rules.report_phrase.lower()
    bought = ledger.where(
        (F.col("platform") == "woocommerce")
        & F.lower(F.col("product_name")).contains(phrase)
        & F.col("email").isNotNull()
        & ~contains_any("email", rules.test_email_fragments)
    )
    return bought.groupBy("email").agg(F.min("created_at").alias("first_purchase_at"))


TAKER_COLUMNS = (
    "submission_id",
    "submitted_at",
    "email",
    "personality_type",
    "results_url",
    "checkout_url",
    "clarity_e",
    "clarity_s",
    "clarity_t",
    "clarity_j",
    "submission_source",
    "is_test",
    "is_repeat_taker",
    "is_first_submission",
    "is_latest_submission",
    "first_purchase_at",
    "hours_to_first_purchase",
    "conversion_window",
) + PROFILE_COLUMNS


def assessment_takers(submissions: DataFrame, ledger: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every submission with test/repeat/first/latest flags, purchase timing and type decoding."""
    flagged = occurrence_flags(submissions, "email", "submitted_at", "submission_id", copy_key="submission_id")
    buys = first_report_purchase(ledger, rules)
    rows = flagged.join(buys, "email", "left")
    hours = elapsed_hours("submitted_at", "first_purchase_at")
    days = elapsed_days("submitted_at", "first_purchase_at")
    window = (
        F.when(F.col("first_purchase_at").isNull(), F.lit("not_converted"))
        .when(hours <= 12, F.lit("immediate"))
        .when(days <= 7, F.lit("within_7_days"))
        .otherwise(F.lit("after_7_days"))
    )
    prof = type_profile("personality_type")
    out = rows.select(
        *[c for c in TAKER_COLUMNS[:11]],
        contains_any("email", rules.test_email_fragments).alias("is_test"),
        F.col("is_repeat").alias("is_repeat_taker"),
        F.col("is_first").alias("is_first_submission"),
        F.col("is_latest").alias("is_latest_submission"),
        "first_purchase_at",
        hours.alias("hours_to_first_purchase"),
        window.alias("conversion_window"),
        *[prof[c].alias(c) for c in PROFILE_COLUMNS],
    )
    return out


def _continues_cluster(prev, cur):
    # Whole hours between submissions (truncated) at most 24, i.e. under 25 hours.
    return elapsed_micros(prev, cur) < F.lit(25 * MICROS_PER_HOUR)


def submission_clusters(submissions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Number each person's submissions into clusters split by gaps of 25 hours or more."""
    real = submissions.where(
        F.col("email").isNotNull() & ~contains_any("email", rules.test_email_fragments)
    ).select("submission_id", "email", "submitted_at", "personality_type")
    numbered = sessionize(
        real,
        ["email"],
        "submitted_at",
        _continues_cluster,
        bucket=None,  # a shared mailbox can hold any share of a month's submissions
        tiebreak=["submission_id"],
        out="cluster_number",
        total="_clusters",
    )
    return numbered.withColumn("is_latest_cluster", F.col("cluster_number") == F.col("_clusters")).drop("_clusters")


CLUSTER_COLUMNS = ("submission_id", "email", "submitted_at", "cluster_number", "is_latest_cluster")


def report_purchases(ledger: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Ledger rows naming the report (case-sensitive), with the type code bought."""
    return ledger.where(F.col("product_name").contains(rules.report_phrase)).select(
        "email",
        type_code_in("product_name").alias("personality_type"),
        F.col("created_at").alias("purchased_at"),
    )


def assessment_conversion(clusters: DataFrame, ledger: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per submission cluster, attributed to a later report purchase.

    The purchase is the earliest one with the same email and type code
    strictly after the cluster's last submission (a forward as-of join).
    """
    first = F.struct("submitted_at", "submission_id")
    last = F.struct("submitted_at", "submission_id", "personality_type")
    per_cluster = clusters.groupBy("email", "cluster_number").agg(
        F.min(first).alias("_first"),
        F.max(last).alias("_last"),
        F.max("is_latest_cluster").alias("_latest"),
    )
    per_cluster = per_cluster.select(
        F.col("_first.submission_id").alias("submission_id"),
        "email",
        F.col("_last.personality_type").alias("personality_type"),
        F.col("_first.submitted_at").alias("submitted_at"),
        F.col("_last.submitted_at").alias("last_submitted_at"),
        (~F.col("_latest")).alias("superseded"),
    )
    matched = first_match_after(
        per_cluster,
        report_purchases(ledger, rules),
        ["email", "personality_type"],
        "last_submitted_at",
        "purchased_at",
        "first_purchase_after_submission",
    )
    bought = F.col("first_purchase_after_submission")
    hours = elapsed_hours("last_submitted_at", "first_purchase_after_submission")
    kind = (
        F.when(F.col("superseded"), F.lit("superseded"))
        .when(bought.isNull(), F.lit("non_converter"))
        .when(hours <= 24, F.lit("immediate"))
        .otherwise(F.lit("delayed"))
    )
    converted = ~F.col("superseded") & bought.isNotNull()
    return matched.select(
        "submission_id",
        "email",
        "personality_type",
        "submitted_at",
        "last_submitted_at",
        "first_purchase_after_submission",
        "superseded",
        kind.alias("conversion_type"),
        converted.alias("converted"),
        F.when(converted, F.datediff(F.to_date(bought), F.to_date("last_submitted_at"))).cast("int").alias(
            "days_to_conversion"
        ),
    )


def assessment_funnel_summary(conversion: DataFrame) -> DataFrame:
    """Clusters and distinct people per conversion type."""
    return conversion.groupBy("conversion_type").agg(
        F.count(F.lit(1)).alias("n_clusters"),
        F.count_distinct("email").alias("n_emails"),
    )


def conversion_by_type_code(conversion: DataFrame) -> DataFrame:
    """Conversion rate and median days to purchase of current clusters per type code."""
    current = conversion.where(~F.col("superseded"))
    agg = current.groupBy("personality_type").agg(
        F.count(F.lit(1)).alias("clusters"),
        F.count(F.when(F.col("converted"), 1)).alias("converters"),
        F.percentile(F.when(F.col("converted"), F.col("days_to_conversion")), 0.5).alias("median_days_to_conversion"),
    )
    return agg.select(
        "personality_type",
        "clusters",
        "converters",
        (F.col("converters") / F.col("clusters")).alias("conversion_rate"),
        F.col("median_days_to_conversion").cast("double"),
    )


# Reference SQL (DuckDB) over the raw tables, in the direct form: windows
# over each person's submissions, and a join to every later purchase then min.
TEST_EMAIL_SQL = "(contains(email, '+test') OR contains(email, 'qa.team'))"

PERSONALITY_TYPE_PROFILE_SQL = """
WITH codes AS (SELECT DISTINCT answers___101__answer AS personality_type FROM form_submissions
               WHERE answers___101__answer IS NOT NULL),
parts AS (
  SELECT personality_type, regexp_full_match(personality_type, '[IE][NS][TF][JP]') AS ok,
         personality_type[2] || CASE WHEN personality_type[4] = 'J' THEN 'i' ELSE 'e' END AS p,
         personality_type[3] || CASE WHEN personality_type[4] = 'J' THEN 'e' ELSE 'i' END AS j,
         lower(personality_type[1]) AS att,
         CASE WHEN personality_type[2] = 'N' THEN 'N' || personality_type[3] ELSE 'S' || personality_type[4] END AS temp
  FROM codes),
dec AS (
  SELECT personality_type, ok, p, j, temp,
         CASE WHEN p[2] = att THEN p ELSE j END AS dom, CASE WHEN p[2] = att THEN j ELSE p END AS aux FROM parts),
lab(fn, label) AS (VALUES ('Ni','Seer'),('Ne','Explorer'),('Si','Stalwart'),('Se','Tactician'),
                          ('Fi','Lover'),('Fe','Caregiver'),('Ti','Sage'),('Te','Commander'))
SELECT personality_type,
  CASE WHEN ok THEN dom END AS dominant_function, CASE WHEN ok THEN aux END AS auxiliary_function,
  CASE WHEN ok THEN p END AS perceiving_function, CASE WHEN ok THEN j END AS judging_function,
  CASE WHEN ok THEN temp END AS temperament,
  CASE WHEN ok THEN (SELECT label FROM lab WHERE fn = dom) END AS dominant_label,
  CASE WHEN ok THEN (SELECT label FROM lab WHERE fn = aux) END AS auxiliary_label,
  CASE WHEN ok THEN (SELECT label FROM lab WHERE fn = j) END AS judging_label,
  CASE WHEN ok THEN (SELECT label FROM lab WHERE fn = p) END AS perceiving_label,
  CASE WHEN ok THEN (SELECT label FROM lab WHERE fn = dom) || '-' || (SELECT label FROM lab WHERE fn = aux) END
    AS type_pair_label
FROM dec
"""

CLUSTER_CTES = {
    "stg_form": STAGE_FORM_SUBMISSIONS_CTE,
    "real_subs": f"SELECT * FROM stg_form WHERE email IS NOT NULL AND NOT {TEST_EMAIL_SQL}",
    "gaps": "SELECT *, lag(submitted_at) OVER (PARTITION BY email ORDER BY submitted_at, submission_id) AS prev "
    "FROM real_subs",
    "starts": "SELECT *, CASE WHEN prev IS NULL OR date_sub('hour', prev, submitted_at) > 24 THEN 1 ELSE 0 END "
    "AS new_cluster FROM gaps",
    "numbered": "SELECT *, sum(new_cluster) OVER (PARTITION BY email ORDER BY submitted_at, submission_id "
    "ROWS UNBOUNDED PRECEDING) AS cluster_number FROM starts",
    "clusters": "SELECT submission_id, email, submitted_at, CAST(cluster_number AS INTEGER) AS cluster_number, "
    "cluster_number = max(cluster_number) OVER (PARTITION BY email) AS is_latest_cluster, personality_type "
    "FROM numbered",
}

SUBMISSION_CLUSTERS_SQL = with_ctes(
    CLUSTER_CTES, "SELECT submission_id, email, submitted_at, cluster_number, is_latest_cluster FROM clusters"
)

CONVERSION_CTES = {
    **LEDGER_CTES,
    **CLUSTER_CTES,
    "per_cluster": """
      SELECT email, cluster_number, first(submission_id ORDER BY submitted_at, submission_id) AS submission_id,
             min(submitted_at) AS submitted_at, max(submitted_at) AS last_submitted_at,
             last(personality_type ORDER BY submitted_at, submission_id) AS personality_type,
             bool_or(is_latest_cluster) AS latest
      FROM clusters GROUP BY email, cluster_number""",
    "purchases": """
      SELECT email, NULLIF(regexp_extract(product_name, '\\b([A-Z]{4})\\b', 1), '') AS ptype, created_at
      FROM ledger WHERE contains(product_name, 'Type Insight Report')""",
    "matched": """
      SELECT c.submission_id, c.email, c.personality_type, c.submitted_at, c.last_submitted_at, c.latest,
             min(p.created_at) AS fp
      FROM per_cluster c LEFT JOIN purchases p
        ON p.email = c.email AND p.ptype = c.personality_type AND p.created_at > c.last_submitted_at
      GROUP BY ALL""",
    "conversion": """
      SELECT submission_id, email, personality_type, submitted_at, last_submitted_at,
             fp AS first_purchase_after_submission, NOT latest AS superseded,
             CASE WHEN NOT latest THEN 'superseded' WHEN fp IS NULL THEN 'non_converter'
                  WHEN date_sub('hour', last_submitted_at, fp) <= 24 THEN 'immediate' ELSE 'delayed' END
               AS conversion_type,
             latest AND fp IS NOT NULL AS converted,
             CASE WHEN latest AND fp IS NOT NULL
                  THEN CAST(date_diff('day', CAST(last_submitted_at AS DATE), CAST(fp AS DATE)) AS INTEGER) END
               AS days_to_conversion
      FROM matched""",
}

ASSESSMENT_CONVERSION_SQL = with_ctes(CONVERSION_CTES, "SELECT * FROM conversion")
ASSESSMENT_FUNNEL_SUMMARY_SQL = with_ctes(
    CONVERSION_CTES,
    "SELECT conversion_type, count(*) AS n_clusters, count(DISTINCT email) AS n_emails FROM conversion GROUP BY 1",
)
CONVERSION_BY_TYPE_CODE_SQL = with_ctes(
    CONVERSION_CTES,
    "SELECT personality_type, count(*) AS clusters, count(*) FILTER (WHERE converted) AS converters, "
    "count(*) FILTER (WHERE converted) / count(*) AS conversion_rate, "
    "quantile_cont(days_to_conversion, 0.5) FILTER (WHERE converted) AS median_days_to_conversion "
    "FROM conversion WHERE NOT superseded GROUP BY 1",
)

ASSESSMENT_TAKERS_SQL = with_ctes(
    {
        **LEDGER_CTES,
        "stg_form": STAGE_FORM_SUBMISSIONS_CTE,
        "profile": "SELECT * FROM (" + PERSONALITY_TYPE_PROFILE_SQL + ")",
        "first_buy": f"""
          SELECT email, min(created_at) AS first_purchase_at FROM ledger
          WHERE platform = 'woocommerce' AND contains(lower(product_name), 'type insight report')
            AND email IS NOT NULL AND NOT {TEST_EMAIL_SQL} GROUP BY email""",
        "flagged": f"""
          SELECT s.*, coalesce({TEST_EMAIL_SQL}, false) AS is_test,
                 (email IS NOT NULL AND count(*) OVER (PARTITION BY email) > 1) AS is_repeat_taker,
                 row_number() OVER (PARTITION BY email ORDER BY submitted_at, submission_id) = 1 AS is_first_submission,
                 row_number() OVER (PARTITION BY email ORDER BY submitted_at DESC, submission_id DESC) = 1
                   AS is_latest_submission
          FROM stg_form s""",
    },
    """
    SELECT f.submission_id, f.submitted_at, f.email, f.personality_type, f.results_url, f.checkout_url,
           f.clarity_e, f.clarity_s, f.clarity_t, f.clarity_j, f.submission_source, f.is_test, f.is_repeat_taker,
           f.is_first_submission, f.is_latest_submission, b.first_purchase_at,
           date_sub('hour', f.submitted_at, b.first_purchase_at) AS hours_to_first_purchase,
           CASE WHEN b.first_purchase_at IS NULL THEN 'not_converted'
                WHEN date_sub('hour', f.submitted_at, b.first_purchase_at) <= 12 THEN 'immediate'
                WHEN date_sub('day', f.submitted_at, b.first_purchase_at) <= 7 THEN 'within_7_days'
                ELSE 'after_7_days' END AS conversion_window,
           p.dominant_function, p.auxiliary_function, p.perceiving_function, p.judging_function, p.temperament,
           p.dominant_label, p.auxiliary_label, p.judging_label, p.perceiving_label, p.type_pair_label
    FROM flagged f LEFT JOIN first_buy b ON f.email = b.email
    LEFT JOIN profile p ON f.personality_type = p.personality_type
    """,
)
