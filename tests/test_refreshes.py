"""Refreshes that replace days or a whole history. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.config import DEFAULT_RULES
from tessera.plans.build import load_channel_feed
from tessera.plans.loads import EmptyFeedError
from tessera.plans.traffic import refresh_traffic
from tessera.sources import TableStore

PARAM = "array<struct<key: string, value: struct<string_value: string, int_value: long>>>"


def _shard(spark, folder, day, visits):
    rows = [(name, visitor, [("source", (source, None))] if source else []) for name, visitor, source in visits]
    spark.createDataFrame(rows, f"event_name string, user_pseudo_id string, event_params {PARAM}").write.mode("overwrite").parquet(f"{folder}/events_{day}")


def test_refresh_opens_only_asked_shards_and_replaces_their_days(spark, tmp_path):
    shards, target = f"{tmp_path}/shards", f"{tmp_path}/traffic"
    _shard(spark, shards, "20240101", [("page_view", "a", "google"), ("page_view", "a", "google"), ("page_view", None, "google"), ("click", "b", "google")])
    _shard(spark, shards, "20240102", [("page_view", "a", "Google"), ("page_view", "a", None)])
    _shard(spark, shards, "20240103", [("page_view", "c", "old")])
    (tmp_path / "shards" / "events_intraday").mkdir()
    read = lambda df: sorted((str(r.date), r.source or "", r.page_views, r.visitors) for r in df.collect())
    first = read(refresh_traffic(spark, shards, target))
    assert first == [("2024-01-01", "google", 3, 1), ("2024-01-02", "", 1, 1), ("2024-01-02", "Google", 1, 1), ("2024-01-03", "old", 1, 1)]
    _shard(spark, shards, "20240102", [("page_view", "d", "bing")])
    _shard(spark, shards, "20240103", [("click", "c", "old")])
    broken = tmp_path / "shards" / "events_20240101" / "part-broken.parquet"
    broken.write_text("not read, as its day isn't asked for")
    again = [read(refresh_traffic(spark, shards, target, dt.date(2024, 1, 2))) for _ in range(2)]
    assert again == [[("2024-01-01", "google", 3, 1), ("2024-01-02", "bing", 1, 1)]] * 2


def test_channel_load_replaces_the_history_or_stops(spark, tmp_path):
    store = TableStore(spark, f"{tmp_path}/store")
    report = lambda *days: spark.createDataFrame([([d, "5", "x", gained, "3", *["1"] * 6],) for d, gained in days], "row array<string>")
    load = lambda *days: load_channel_feed(store, report(*days), DEFAULT_RULES.as_of).orderBy("date").collect()
    assert [r.date for r in load(("2025-01-01", "1"), ("2025-01-02", "1"))] == ["2025-01-01", "2025-01-02"]
    got = load(("2025-01-02", "1"), ("2025-01-03", None), ("2025-12-30", "1"), ("2012-12-31", "1"), ("2025-1-4", "1"), (None, "1"))
    assert [(r.date, r.subscribers_net, r.estimated_minutes_watched) for r in got] == [("2025-01-02", -2, None), ("2025-01-03", None, None)]
    with pytest.raises(EmptyFeedError):
        load(("2026-01-01", "1"))
    assert store.read("channel_daily_metrics").where(F.col("date") == "2025-01-03").count() == 1
