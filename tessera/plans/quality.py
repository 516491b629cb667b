"""Declared data checks: not-null, unique, accepted values, relationships.

Every check counts failures; an empty set of failures passes. Row-level
checks on one table share a single aggregate, so a table is scanned once
for all of them. A rule may be a warning, and may ask for its failing rows
to be stored.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.revenue import LEDGER_CTES
from tessera.plans.staging import with_ctes


@dataclass(frozen=True)
class Rule:
    """One declared check.

    ``kind`` is ``not_null``, ``unique``, ``accepted_values`` or
    ``relationship``. ``column`` may be a nested path (``billing.email``).
    ``parent``/``parent_column`` name the referenced table for relationships.
    """

    kind: str
    table: str
    column: str
    values: tuple = ()
    parent: str | None = None
    parent_column: str | None = None
    severity: str = "error"
    store_failures: bool = False
    name: str | None = None

    @property
    def rule(self) -> str:
        return self.name or f"{self.kind}:{self.table}.{self.column}"


def _value(df: DataFrame, path: str) -> Column:
    return F.col(".".join(f"`{p}`" for p in path.split(".")))


def _row_condition(df: DataFrame, rule: Rule) -> Column:
    v = _value(df, rule.column)
    if rule.kind == "not_null":
        return v.isNull()
    if rule.kind == "accepted_values":
        return v.isNotNull() & ~v.isin(*rule.values)
    raise ValueError(rule.kind)


def failing_rows(tables: Mapping[str, DataFrame], rule: Rule) -> DataFrame:
    """The rows of ``rule.table`` that break ``rule``."""
    df = tables[rule.table]
    if rule.kind in ("not_null", "accepted_values"):
        return df.where(_row_condition(df, rule))
    v = _value(df, rule.column)
    if rule.kind == "unique":
        dups = df.where(v.isNotNull()).groupBy(v.alias("_dup")).count().where(F.col("count") > 1).select("_dup")
        return df.join(dups, v == F.col("_dup"), "left_semi")
    if rule.kind == "relationship":
        parent = tables[rule.parent].select(_value(tables[rule.parent], rule.parent_column).alias("_pk"))
        return df.where(v.isNotNull()).join(parent, v == F.col("_pk"), "left_anti")
    raise ValueError(rule.kind)


def failure_counts(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """``(rule, failures)`` for every rule, in rule order.

    Not-null and accepted-values rules on one table are counted in one
    aggregate; unique rules count duplicated values with a grouped count;
    relationship rules count orphans with an anti join.
    """
    parts: list[DataFrame] = []
    order = {r.rule: i for i, r in enumerate(rules)}
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        if r.kind in ("not_null", "accepted_values"):
            by_table.setdefault(r.table, []).append(r)
    for table, rs in by_table.items():
        df = tables[table]
        counts = df.agg(*[F.count(F.when(_row_condition(df, r), 1)).alias(f"c{i}") for i, r in enumerate(rs)])
        pairs = F.array(
            *[F.struct(F.lit(r.rule).alias("rule"), F.col(f"c{i}").alias("failures")) for i, r in enumerate(rs)]
        )
        parts.append(counts.select(F.inline(pairs)))
    for r in rules:
        if r.kind == "unique":
            df = tables[r.table]
            v = _value(df, r.column)
            dup = df.where(v.isNotNull()).groupBy(v.alias("_v")).count().where(F.col("count") > 1)
            parts.append(dup.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(r.rule).alias("rule"), "failures"))
        elif r.kind == "relationship":
            orphans = failing_rows(tables, r)
            parts.append(orphans.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(r.rule).alias("rule"), "failures"))
        elif r.kind not in ("not_null", "accepted_values"):
            raise ValueError(f"unknown check kind {r.kind!r}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    rank = F.create_map(*[x for name, i in order.items() for x in (F.lit(name), F.lit(i))])
    return out.select("rule", F.col("failures").cast("long")).orderBy(F.element_at(rank, F.col("rule")))


def run_checks(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    rules: Sequence[Rule],
    store_failures: Callable[[Rule, DataFrame], None] | None = None,
    store_all: bool = False,
) -> DataFrame:
    """Failures and status per rule; stores failing rows of failed rules that ask for it.

    Status is ``pass`` with no failures, else ``warn`` for warning rules and
    ``fail`` otherwise. The counts are one small result (a row per rule),
    collected so that failing rows are written only for rules that failed.
    A rule on a table that isn't given is an error, not a pass.
    """
    absent = {t for r in rules for t in (r.table, r.parent) if t and t not in tables}
    if absent:
        raise ValueError(f"rules name tables that were not built: {', '.join(sorted(absent))}")
    counts = failure_counts(tables, rules).collect()
    severity = {r.rule: r.severity for r in rules}
    rows = []
    for row in counts:
        failures = int(row["failures"])
        status = "pass" if failures == 0 else ("warn" if severity[row["rule"]] == "warn" else "fail")
        rows.append((row["rule"], failures, status))
    if store_failures is not None:
        failed = {name for name, n, _ in rows if n > 0}
        for r in rules:
            if r.rule in failed and (store_all or r.store_failures):
                store_failures(r, failing_rows(tables, r))
    return spark.createDataFrame(rows, "rule string, failures bigint, status string")


def check_table(spark: SparkSession, rows: DataFrame, rule: str, severity: str = "error") -> DataFrame:
    """Status row of a check whose failing rows are already computed."""
    n = rows.count()
    status = "pass" if n == 0 else ("warn" if severity == "warn" else "fail")
    return spark.createDataFrame([(rule, n, status)], "rule string, failures bigint, status string")


SOURCE_RULES = (
    Rule("not_null", "video_daily_metrics", "video_id"),
    Rule("not_null", "shop_orders", "billing.email"),
    Rule("unique", "list_members", "email_address"),
    Rule("unique", "email_campaigns", "id"),
    Rule("unique", "form_submissions", "id"),
)


def ledger_rules(platforms: Sequence[str]) -> tuple[Rule, ...]:
    """Declared checks of the revenue ledger."""
    return (
        Rule("not_null", "revenue_ledger", "transaction_id", name="not_null:transaction_id"),
        Rule("not_null", "revenue_ledger", "amount", name="not_null:amount"),
        Rule("not_null", "revenue_ledger", "created_at", name="not_null:created_at"),
        Rule("unique", "revenue_ledger", "transaction_id", name="unique:transaction_id"),
        Rule("accepted_values", "revenue_ledger", "platform", tuple(platforms), name="accepted_values:platform"),
    )


def mart_rules(platforms: Sequence[str]) -> tuple[Rule, ...]:
    """All declared checks on the built marts."""

    def key(table: str, col: str) -> tuple[Rule, ...]:
        return (Rule("not_null", table, col), Rule("unique", table, col))

    def nn(table: str, *cols: str) -> tuple[Rule, ...]:
        return tuple(Rule("not_null", table, c) for c in cols)

    return (
        *key("video_dim", "video_id"),
        *nn("video_dim", "title", "publish_date", "content_type"),
        Rule("accepted_values", "video_dim", "content_type", ("exercise", "other")),
        *key("blog_post_dim", "post_id"),
        *nn("blog_post_dim", "slug", "title"),
        *key("campaign_dim", "campaign_id"),
        *key("customer_profile", "email"),
        *key("assessment_takers", "submission_id"),
        *nn("assessment_takers", "email", "submitted_at"),
        Rule("accepted_values", "assessment_takers", "submission_source", ("standard", "manual_opt")),
        *key("assessment_conversion", "submission_id"),
        *nn("assessment_conversion", "email", "submitted_at", "superseded", "conversion_type", "converted"),
        Rule(
            "accepted_values",
            "assessment_conversion",
            "conversion_type",
            ("superseded", "non_converter", "immediate", "delayed"),
        ),
        *key("revenue_ledger", "transaction_id"),
        *nn("revenue_ledger", "amount", "created_at"),
        Rule("accepted_values", "revenue_ledger", "platform", tuple(platforms)),
        *nn("video_quarterly_performance", "video_id", "quarter_number"),
        Rule(
            "relationship",
            "video_quarterly_performance",
            "video_id",
            parent="video_dim",
            parent_column="video_id",
            severity="warn",
            store_failures=True,
        ),
        *key("channel_daily", "date"),
        *nn("video_daily_facts", "date", "video_id"),
        Rule("accepted_values", "video_daily_facts", "content_type", ("exercise", "other")),
        Rule(
            "relationship",
            "video_daily_facts",
            "video_id",
            parent="video_dim",
            parent_column="video_id",
            severity="warn",
            store_failures=True,
        ),
        *nn("monthly_watch_hours_by_type", "year_month", "year_month_sort", "content_type"),
        Rule("accepted_values", "monthly_watch_hours_by_type", "content_type", ("exercise", "other")),
        *key("exercise_decay_curve", "quarter_number"),
        *nn("exercise_decay_curve", "n_videos"),
        *key("content_calendar", "content_id"),
        *nn("content_calendar", "published_at", "content_type", "platform"),
        Rule("accepted_values", "content_calendar", "content_type", ("youtube_video", "blog_post", "podcast_episode")),
        *nn("blog_post_traffic", "date"),
        Rule("relationship", "blog_post_traffic", "post_id", parent="blog_post_dim", parent_column="post_id"),
    )


def _status_sql(counts: str) -> str:
    return f"SELECT rule, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM ({counts})"


# Reference SQL (DuckDB) over the raw tables.
SOURCE_CHECKS_SQL = _status_sql(
    """
    SELECT 'not_null:video_daily_metrics.video_id' AS rule, count(*) FILTER (WHERE video_id IS NULL) AS failures
    FROM video_daily_metrics
    UNION ALL SELECT 'not_null:shop_orders.billing.email', count(*) FILTER (WHERE billing.email IS NULL) FROM shop_orders
    UNION ALL SELECT 'unique:list_members.email_address', count(*) FROM (
      SELECT email_address FROM list_members WHERE email_address IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'unique:email_campaigns.id', count(*) FROM (
      SELECT id FROM email_campaigns WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'unique:form_submissions.id', count(*) FROM (
      SELECT id FROM form_submissions WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    """
)

REVENUE_LEDGER_CHECKS_SQL = with_ctes(
    LEDGER_CTES,
    _status_sql(
        """
        SELECT 'not_null:transaction_id' AS rule, count(*) FILTER (WHERE transaction_id IS NULL) AS failures FROM ledger
        UNION ALL SELECT 'not_null:amount', count(*) FILTER (WHERE amount IS NULL) FROM ledger
        UNION ALL SELECT 'not_null:created_at', count(*) FILTER (WHERE created_at IS NULL) FROM ledger
        UNION ALL SELECT 'unique:transaction_id', count(*) FROM (
          SELECT transaction_id FROM ledger WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
        UNION ALL SELECT 'accepted_values:platform',
          count(*) FILTER (WHERE platform IS NOT NULL AND platform NOT IN ('woocommerce', 'learnworlds', 'youtube'))
        FROM ledger
        """
    ),
)
