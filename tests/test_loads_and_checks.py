"""Loads, checks, freshness, masking and streams over the sample tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators import attach_children
from tessera.plans import jobs, loads
from tessera.sources import RawTables


def test_upsert_rerun_changes_nothing(spark, sf001, tmp_path):
    from tessera.sources.dated import merge_batch, read_target

    raw = RawTables(spark, sf001)
    target = os.path.join(str(tmp_path), "vdm")
    cols = raw.video_daily_metrics.columns
    stored, batch = loads.split_by_load(raw.video_daily_metrics, jobs.BATCH_LOAD_ID)
    merge_batch(spark, target, stored, list(loads.VIDEO_KEYS), "date", 0)
    merge_batch(spark, target, loads.latest_per_video_day(batch), list(loads.VIDEO_KEYS), "date", 1)
    first = sorted(read_target(spark, target, cols).collect(), key=str)
    merge_batch(spark, target, loads.latest_per_video_day(batch), list(loads.VIDEO_KEYS), "date", 2)
    second = sorted(read_target(spark, target, cols).collect(), key=str)
    assert first == second
    batch_keys = batch.select("date", "video_id").distinct()
    untouched = stored.join(batch_keys, ["date", "video_id"], "left_anti")
    assert len(first) == untouched.count() + batch_keys.count()
    # The same result as a plain upsert of the whole table.
    plain = sorted(loads.merge_video_daily(stored, batch).select(*cols).collect(), key=str)
    assert first == plain


def test_split_children_round_trip(spark, sf001):
    raw = RawTables(spark, sf001)
    orders = raw.shop_orders
    parent, child = loads.split_order_line_items(orders)
    assert child.select("_dlt_id").distinct().count() == child.count()
    n_lines = orders.select(F.sum(F.size("line_items"))).first()[0]
    rejoined = attach_children(parent, child, keep="child")
    assert rejoined.count() == n_lines == child.count()
    with_empty = attach_children(parent, child, keep="parent")
    assert with_empty.count() == n_lines + orders.where(F.size("line_items") <= 0).count()
    again = loads.split_order_line_items(orders)[1]
    assert sorted(r["_dlt_id"] for r in child.collect()) == sorted(r["_dlt_id"] for r in again.collect())


def test_member_rejects(spark, odd_dir):
    raw = RawTables(spark, odd_dir)
    kept, rejected = loads.split_members(raw.list_members)
    assert kept.count() + rejected.count() == raw.list_members.count()
    assert rejected.where(F.trim("email_address") != "").where(F.col("email_address").isNotNull()).count() == rejected.where(
        F.btrim("email_address", F.lit(" \\t\\n\\r")) != ""
    ).count()


def test_refresh_window_bounds():
    assert loads.refresh_window(dt.date(2025, 12, 31)) == (dt.date(2025, 12, 26), dt.date(2025, 12, 29))
    assert loads.refresh_window(dt.date(2025, 12, 31), "full")[0] == dt.date(2013, 1, 1)
    assert loads.refresh_window(dt.date(2025, 12, 31), backfill_start=dt.date(2020, 1, 1))[0] == dt.date(2020, 1, 1)


def test_guard_stops_before_writing(spark, sf001):
    empty = spark.createDataFrame([], "x int")
    report = loads.feed_counts({"video_daily": empty, "video_metadata": spark.range(3)}).collect()
    with pytest.raises(loads.EmptyFeedError):
        loads.enforce_nonempty(report)


def test_orphan_days_store_a_warning(spark, sf001):
    from tessera.plans import quality

    rows = jobs.orphan_video_days(spark, sf001)
    status = quality.check_table(spark, rows, "orphans", severity="warn").first()
    assert status["status"] == ("pass" if rows.count() == 0 else "warn")


def test_source_checks_and_freshness(spark, odd_dir):
    checks = {r["rule"]: r for r in jobs.source_checks(spark, odd_dir).collect()}
    assert set(checks) == {
        "not_null:video_daily_metrics.video_id",
        "not_null:shop_orders.billing.email",
        "unique:list_members.email_address",
        "unique:email_campaigns.id",
        "unique:form_submissions.id",
    }
    assert all(r["status"] == ("pass" if r["failures"] == 0 else "fail") for r in checks.values())
    fresh = {r["table_name"]: r for r in jobs.freshness_report(spark, odd_dir).collect()}
    assert len(fresh) == 12 and fresh["web_events"]["loads"] is None
    assert all(r["state"] == "ok" for r in fresh.values())


def test_masked_export_keeps_joins(spark, sf001):
    ledger = jobs.revenue_ledger(spark, sf001)
    masked = jobs.masked_revenue_export(spark, sf001, 0.5)
    assert masked.count() == ledger.count()
    assert masked.select("email").distinct().count() == ledger.select("email").distinct().count()


def test_streams_equal_batch(spark, sf001):
    counts = jobs.stream_page_view_counts(spark, sf001)
    batch = jobs.stage_page_views(spark, sf001).groupBy("date", "page_location").agg(F.count(F.lit(1)).alias("views"))
    assert sorted(counts.collect(), key=str) == sorted(batch.collect(), key=str)
    latest = jobs.stream_video_daily_latest(spark, sf001)
    staged = jobs.stage_video_daily(spark, sf001)
    assert sorted(latest.select(*staged.columns).collect(), key=str) == sorted(staged.collect(), key=str)


def test_streaming_restart_resumes(spark, sf001, tmp_path):
    from tessera.streaming import start_page_view_counts
    from tessera.sources.dated import read_target

    raw = RawTables(spark, sf001)
    target, ckpt = os.path.join(str(tmp_path), "table"), os.path.join(str(tmp_path), "ckpt")
    for _ in range(2):
        q = start_page_view_counts(spark, raw.root, raw.web_events.schema, target, ckpt, file_glob="web_events.parquet")
        q.awaitTermination()
    total = read_target(spark, target, ["views"]).agg(F.sum("views")).first()[0]
    assert total == jobs.stage_page_views(spark, sf001).count()


def test_stream_merge_writes_only_touched_dates_and_removes_nothing(spark, tmp_path):
    import datetime as dt

    from tessera.sources.dated import merge_batch, read_target

    target = os.path.join(str(tmp_path), "counts")
    cols = ["date", "page_location", "views"]
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    first = spark.createDataFrame([(d1, "/a", 1), (d2, "/b", 5), (d1, None, 2)], "date date, page_location string, views long")
    merge_batch(spark, target, first, ["date", "page_location"], "date", 0)
    second = spark.createDataFrame([(d1, "/a", 3), (d1, None, 4)], "date date, page_location string, views long")
    merge_batch(spark, target, second, ["date", "page_location"], "date", 1)
    merge_batch(spark, target, second, ["date", "page_location"], "date", 1)
    got = sorted(read_target(spark, target, cols).collect(), key=str)
    assert got == sorted([(d1, "/a", 3), (d1, None, 4), (d2, "/b", 5)], key=str)
    versions = spark.read.parquet(os.path.join(target, "data"))
    assert versions.select("version").distinct().count() == 3
    later = versions.where(F.col("version") != versions.agg(F.min("version")).first()[0])
    assert later.where(F.col("date") == d2).count() == 0


def test_streams_over_many_out_of_order_batches(spark, sf001, tmp_path):
    from tessera.streaming import start_page_view_counts, start_video_daily_latest
    from tessera.sources.dated import read_target

    raw = RawTables(spark, sf001)
    # Land the events as 6 files in random order, one micro-batch each.
    events_dir = os.path.join(str(tmp_path), "events")
    raw.web_events.repartition(6, F.rand(11)).write.parquet(events_dir)
    target = os.path.join(str(tmp_path), "counts")
    q = start_page_view_counts(spark, events_dir, raw.web_events.schema, target, os.path.join(str(tmp_path), "c1"), batch_bytes=1)
    q.awaitTermination()
    assert len(q.recentProgress) >= 6
    batch = jobs.stage_page_views(spark, sf001).groupBy("date", "page_location").agg(F.count(F.lit(1)).alias("views"))
    got = read_target(spark, target, ["date", "page_location", "views"])
    assert sorted(got.collect(), key=str) == sorted(batch.collect(), key=str)

    # Land video reports newest load first, so older loads arrive late.
    reports_dir = os.path.join(str(tmp_path), "reports")
    ranked = raw.video_daily_metrics.withColumn("_b", F.ntile(4).over(Window.orderBy(F.col("_dlt_load_id").desc())))
    for b in range(1, 5):
        ranked.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(os.path.join(reports_dir, f"part-{b}"))
    latest_target = os.path.join(str(tmp_path), "latest")
    q = start_video_daily_latest(
        spark, reports_dir + "/*", raw.video_daily_metrics.schema, latest_target, os.path.join(str(tmp_path), "c2"), batch_bytes=1
    )
    q.awaitTermination()
    staged = jobs.stage_video_daily(spark, sf001)
    got = read_target(spark, latest_target, staged.columns)
    assert sorted(got.collect(), key=str) == sorted(staged.collect(), key=str)


def test_checks_find_planted_faults(spark):
    from tessera.plans import quality

    # Small tables with one planted fault per rule.
    parent = spark.createDataFrame([("v1",), ("v2",), ("v2",)], "video_id string")
    child = spark.createDataFrame(
        [("v1", "exercise", 1), ("v9", "other", 2), (None, "bogus", 3), ("v1", None, 4)], "video_id string, kind string, n int"
    )
    tables = {"dim": parent, "fact": child}
    rules = [
        quality.Rule("not_null", "fact", "video_id"),
        quality.Rule("unique", "dim", "video_id"),
        quality.Rule("accepted_values", "fact", "kind", ("exercise", "other")),
        quality.Rule("relationship", "fact", "video_id", parent="dim", parent_column="video_id", severity="warn"),
        quality.Rule("not_null", "dim", "video_id"),
    ]
    stored = {}

    def keep(rule, rows):
        stored[rule.rule] = rows.count()

    out = {r["rule"]: (r["failures"], r["status"]) for r in quality.run_checks(spark, tables, rules, keep, store_all=True).collect()}
    assert out == {
        "not_null:fact.video_id": (1, "fail"),
        "unique:dim.video_id": (1, "fail"),
        "accepted_values:fact.kind": (1, "fail"),
        "relationship:fact.video_id": (1, "warn"),
        "not_null:dim.video_id": (0, "pass"),
    }
    assert stored == {
        "not_null:fact.video_id": 1,
        "unique:dim.video_id": 2,
        "accepted_values:fact.kind": 1,
        "relationship:fact.video_id": 1,
    }


def test_row_level_plans_never_use_a_single_partition(spark, sf001):
    from tessera.plans.models import Models

    m = Models(spark, sf001)
    for name in (
        "web_sessions",
        "assessment_conversion",
        "assessment_takers",
        "customer_profile",
        "blog_post_traffic",
        "video_quarterly_performance",
        "revenue_ledger",
        "unified_identity",
    ):
        plan = getattr(m, name)()._jdf.queryExecution().executedPlan().toString()
        assert "SinglePartition" not in plan, name


def test_compact_keeps_current_rows(spark, tmp_path):
    import datetime as dt

    from tessera.sources.dated import compact, merge_batch, read_target

    target, into = os.path.join(str(tmp_path), "t"), os.path.join(str(tmp_path), "c")
    cols = ["date", "k", "v"]
    d1 = dt.date(2024, 1, 1)
    merge_batch(spark, target, spark.createDataFrame([(d1, "a", 1), (d1, "b", 1)], "date date, k string, v int"), ["date", "k"], "date", 0)
    merge_batch(spark, target, spark.createDataFrame([(d1, "a", 2)], "date date, k string, v int"), ["date", "k"], "date", 1)
    compact(spark, target, into, cols)
    assert sorted(read_target(spark, into, cols).collect()) == sorted(read_target(spark, target, cols).collect())
    assert spark.read.parquet(os.path.join(into, "data")).select("version").distinct().count() == 1


def test_full_build_writes_every_mart(spark, sf001):
    from tessera.plans import build

    report = {r["name"]: r for r in jobs.full_model_build(spark, sf001).collect()}
    assert set(build.STAGING_VIEWS) | set(build.MART_ORDER) == set(report)
    for name in build.MART_ORDER:
        row = report[name]
        assert row["kind"] == "table" and row["location"]
        assert spark.read.parquet(row["location"]).count() == row["rows"]
    assert report["revenue_ledger"]["rows"] > 0 and report["assessment_conversion"]["rows"] > 0
