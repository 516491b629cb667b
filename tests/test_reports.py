"""Reports and stored tables: reference SQL, hand-worked cases and repeated merges."""

import os

import pytest
from oracle import duckdb_result, same_rows
from pyspark.sql import functions as F

from tessera.functions.personality import type_profile
from tessera.plans import jobs, reports, staging
from tessera.sources import RawTables
from tessera.sources.dated import merge_batch, read_target


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_match_reference_sql(spark, data_root, folder):
    raw_dir = os.path.join(data_root, folder)
    cadence = reports.podcast_release_cadence(spark, raw_dir)
    for got, sql in (
        (cadence.where("year_month is not null").drop("podcast"), reports.PODCAST_RELEASE_CADENCE_SQL),
        (reports.reconcile_channel_totals(spark, raw_dir), reports.RECONCILE_CHANNEL_TOTALS_SQL),
        (jobs.channel_daily(spark, raw_dir), staging.STAGE_CHANNEL_DAILY_SQL),
    ):
        ok, why = same_rows(got, duckdb_result(raw_dir, sql))
        assert ok, why
    assert cadence.agg(F.sum("episodes")).first()[0] == jobs.stage_podcast_episodes(spark, raw_dir).count()


def test_watch_hours_by_length_add_up(spark, sf001):
    got = reports.video_retention_by_length(spark, sf001)
    whole = jobs.stage_video_daily(spark, sf001).agg(F.sum("watch_hours"), F.count_distinct("video_id")).first()
    assert got.agg(F.sum("watch_hours"), F.sum("videos")).first() == pytest.approx(tuple(whole))
    rows = [("PT45S",), ("PT5M",), ("PT1H",), ("P1DT2H",), ("PT",), ("P",), ("PT19M59S",), (None,)]
    bands = [r[0] for r in spark.createDataFrame(rows, "duration_iso string").select(reports.length_band()).collect()]
    assert bands == ["under 5 min", "5 to 20 min", "60 min or more", "60 min or more", "unknown", "unknown", "5 to 20 min", "unknown"]


def test_last_merge_wins_whatever_its_number(spark, tmp_path):
    target = str(tmp_path / "t")
    rows = lambda *values: spark.createDataFrame([("2024-01-01", "a", v) for v in values], "date string, k string, v int")
    merge_batch(spark, target, rows(), ["date", "k"], "date", 9)  # an empty first batch leaves the table new
    for number, value in ((5, 1), (5, 2), (3, 3)):
        merge_batch(spark, target, rows(value), ["date", "k"], "date", number)
        assert [r.v for r in read_target(spark, target, ["date", "k", "v"]).collect()] == [value]


def test_stream_reads_a_table_of_several_parts(spark, sf001, tmp_path):
    whole = RawTables(spark, sf001).video_daily_metrics
    whole.repartition(3).write.parquet(str(tmp_path / "video_daily_metrics.parquet"))
    assert jobs.stream_video_daily_latest(spark, str(tmp_path)).count() == whole.select("date", "video_id").distinct().count()


def test_code_with_a_line_break_is_not_decoded(spark):
    row = spark.createDataFrame([("INFJ\n",)], "c string").select(*[v.alias(k) for k, v in type_profile("c").items()]).first()
    assert set(row) == {None}


def test_session_zone_does_not_change_conversions(spark, sf001):
    expected = {tuple(r) for r in jobs.assessment_funnel_summary(spark, sf001).collect()}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    assert {tuple(r) for r in jobs.assessment_funnel_summary(spark, sf001).collect()} == expected
