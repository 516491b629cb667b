"""Tables that outlive a run, and loads that stop rather than lose rows. All rows are made up for the tests."""

import datetime as dt
import json
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tessera.plans import jobs, loads, quality
from tessera.plans.ingest import ingest_feed
from tessera.session import STORE_CONF
from tessera.sources import TableStore, dated
from tessera.sources.dated import merge_batch, read_target
from tessera.sources.landed import read_pages, stamp_load

DAY = dt.date(2024, 5, 1)


@pytest.fixture
def store(spark, tmp_path):
    spark.conf.set(STORE_CONF, f"{tmp_path}/store")
    yield TableStore(spark)
    spark.conf.unset(STORE_CONF)


def test_second_export_replaces_the_first(spark, sf001, store):
    jobs.masked_revenue_export(spark, sf001, 0.5)
    second = jobs.masked_revenue_export(spark, sf001, 2.0)
    assert len(store.versions("export/revenue_ledger")) == 2
    total = F.round(F.sum("amount"), 2)
    assert store.read("export/revenue_ledger").agg(total).first() == second.agg(total).first()


def test_export_without_factor_is_refused(spark, sf001, monkeypatch):
    monkeypatch.delenv(jobs.EXPORT_FACTOR, raising=False)
    for export in (jobs.masked_revenue_export, jobs.masked_customer_export, jobs.masked_export_all):
        with pytest.raises(ValueError, match="factor"):
            export(spark, sf001)


def test_stream_resumes_with_new_files_only(spark, sf001, store, tmp_path):
    events = spark.read.parquet(f"{sf001}/web_events.parquet")
    raw = f"{tmp_path}/raw"
    events.write.parquet(f"{raw}/web_events.parquet")
    once = jobs.stream_page_view_counts(spark, raw).agg(F.sum("views")).first()[0]
    assert jobs.stream_page_view_counts(spark, raw).agg(F.sum("views")).first()[0] == once
    events.write.mode("append").parquet(f"{raw}/web_events.parquet")
    assert jobs.stream_page_view_counts(spark, raw).agg(F.sum("views")).first()[0] == 2 * once


def test_daily_load_merges_into_the_stored_table(spark, sf001, store):
    for as_of in (dt.date(2025, 12, 31), dt.date(2025, 6, 30)):  # the later run is for an older day
        jobs.load_video_feeds(spark, sf001, as_of, "full")
    stored = read_target(spark, f"{store.root}/video_daily_metrics", ["video_id", "date"])
    everything = jobs.video_refresh_window(spark, sf001, dt.date(2025, 12, 31), "full").select("video_id", "date").distinct()
    assert stored.count() == everything.count()


def test_last_merge_wins_and_a_table_may_begin_empty(spark, tmp_path):
    target, kind = f"{tmp_path}/t", "date date, k string, v int"
    merge_batch(spark, target, spark.createDataFrame([], kind), ["date", "k"], "date", 5)
    assert read_target(spark, target, ["k", "v"]).count() == 0
    for batch_id, value in ((9, 1), (9, 2), (3, 3)):
        merge_batch(spark, target, spark.createDataFrame([(DAY, "a", value), (None, "a", value)], kind), ["date", "k"], "date", batch_id)
    assert [tuple(r) for r in read_target(spark, target, ["k", "v"]).collect()] == [("a", 3)] * 2


def test_merges_at_once_keep_the_rows_of_both(spark, tmp_path, monkeypatch):
    target, kind = f"{tmp_path}/t", "date string, k string, v long"
    merge = lambda rows: merge_batch(spark, target, spark.createDataFrame(rows, kind), ["date", "k"], "date", 1)
    merge([("d1", "a", 1), ("d2", "a", 1)])
    commit, others = dated._commit, [[("d1", "b", 2)], [("d3", "c", 3)]]

    def commit_late(*args):
        if others:  # another merge commits between this one's reading and its commit
            merge(others.pop())
        return commit(*args)

    monkeypatch.setattr(dated, "_commit", commit_late)
    merge([("d1", "a", 4), ("d1", "d", 5)])
    assert sorted(map(tuple, read_target(spark, target, ["date", "k", "v"]).collect())) == [
        ("d1", "a", 4), ("d1", "b", 2), ("d1", "d", 5), ("d2", "a", 1), ("d3", "c", 3),
    ]
    # As it was after the first commit.
    assert read_target(spark, target, ["k"], until=1).count() == 2


def test_many_merges_from_threads_lose_no_row(spark, tmp_path):
    target, kind = f"{tmp_path}/t", "date string, k long"
    merge = lambda k: merge_batch(spark, target, spark.createDataFrame([("d", k), (f"own {k}", k)], kind), ["date", "k"], "date", k)
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(merge, range(6)))
    stored = read_target(spark, target, ["date", "k"]).collect()
    assert sorted(map(tuple, stored)) == sorted([("d", k) for k in range(6)] + [(f"own {k}", k) for k in range(6)])
    assert dated.last_commit(spark, target) == 6


def test_empty_feed_stops_the_guard(spark, sf001, tmp_path):
    for name, rows in (("video_daily_metrics", 5), ("video_metadata", 0)):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(rows).write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(loads.EmptyFeedError, match="video_metadata"):
        jobs.feed_nonempty_guard(spark, str(tmp_path))


def test_truncated_page_stops_the_load(spark, tmp_path):
    page = '{"data": [{"id": "a"}, {"id": "b"}]}'
    (tmp_path / "pages.json").write_text(f"{page}\n{page[:-9]}\n")
    schema = spark.createDataFrame([], "id string").schema
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_pages(spark, str(tmp_path / "pages.json"), schema, "data").collect()


def test_values_of_another_type_are_kept_beside_their_column(spark, tmp_path):
    # Made-up charges: an amount with a fraction, a flag as text, a customer given by id only, an order id as a number.
    charges = [
        {"id": "ch_1", "amount": 5, "paid": True, "customer": {"id": "c", "email": None}, "metadata": {"order_id": 7}},
        {"id": "ch_2", "amount": 5.5, "paid": "soon", "customer": "cus_9"},
    ]
    orders = [{"id": 1, "line_items": [{"id": 1, "quantity": "2"}, {"id": "x", "quantity": 3}]}, {"id": 2, "line_items": []}]
    (tmp_path / "pay.json").write_text(json.dumps({"data": charges}))
    (tmp_path / "shop.json").write_text(json.dumps(orders))
    one, two = ingest_feed(spark, f"{tmp_path}/pay.json", "payment_charges", "1.0").orderBy("id").collect()
    assert (one.amount, one.paid, one.customer.id, one.metadata.order_id, one.amount__v_double) == (5, True, "c", "7", None)
    assert (two.amount, two.paid, two.customer, two.amount__v_double, two.paid__v_text, two.customer__v_text) == (None, None, None, 5.5, "soon", "cus_9")
    assert "currency__v_text" not in two.asDict() and "metadata__v_text" not in two.asDict()
    first, second = ingest_feed(spark, f"{tmp_path}/shop.json", "shop_orders", "1.0").orderBy("id").collect()
    assert [i.id for i in first.line_items] == [1, None] and '"x"' in first.line_items__v_text
    assert second.line_items == [] and second.line_items__v_text is None


def test_repeated_records_get_ids_of_their_own(spark):
    ids = [r["_dlt_id"] for r in stamp_load(spark.createDataFrame([("a",), ("a",), (None,)], "id string"), "1", ["id"]).collect()]
    assert len(set(ids)) == 3 and all(len(i) == 32 for i in ids)


def test_rule_on_an_unbuilt_table_is_an_error(spark):
    with pytest.raises(ValueError, match="nowhere"):
        quality.run_checks(spark, {}, [quality.Rule("not_null", "nowhere", "x")])


def test_conversion_classes_do_not_follow_the_session_zone(spark, sf001):
    expected = sorted(jobs.assessment_funnel_summary(spark, sf001).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    assert sorted(jobs.assessment_funnel_summary(spark, sf001).collect()) == expected
