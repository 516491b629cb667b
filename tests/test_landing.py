"""Loads from landed API pages: reference SQL, and pages made up to be broken."""

import os

import pytest
from oracle import duckdb_result, same_rows
from pyspark.sql import functions as F

from tessera.plans import landing
from tessera.plans.load_log import feed_freshness, read_load_log
from tessera.sources import TableStore


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["load_video_metadata", "load_email_activity", "load_email_campaigns", "load_log"])
def test_matches_reference_sql(spark, data_root, name, folder):
    raw_dir = os.path.join(data_root, folder)
    got, expected = getattr(landing, name)(spark, raw_dir), duckdb_result(raw_dir, getattr(landing, f"{name.upper()}_SQL"))
    if "activity" in got.columns:
        text = lambda a: F.concat_ws("|", a["action"], F.date_format(a["timestamp"], "yyyy-MM-dd HH:mm:ss"), F.coalesce(a["url"], F.lit("-")))
        got = got.withColumn("activity", F.array_join(F.transform("activity", text), ";"))
        expected["activity"] = [";".join(f"{a['action']}|{a['timestamp']:%Y-%m-%d %H:%M:%S}|{a['url'] or '-'}" for a in x) for x in expected["activity"]]
    ok, why = same_rows(got, expected)
    assert ok, why


def test_only_complete_pages_count(spark):
    # Made-up bodies: cut short, followed by other text, without a list, of another shape.
    bad = ['{"items":[{"id":"a"}', '{"items":[]} x', '{"items":[]},{}', '{"items":[]}]', '{"items":3}', '{"error":"x"}', "[1]", "null", "", None]
    good = ['{"items":[]}', ' {"items":[{"id":"b"},null]} ']
    rows = [(f"p{i:02}", "f", body, "2", f"r{i}") for i, body in enumerate(bad + good)] + [("q", "f", '{"items":[{"id":"old"}]}', "1", "q")]
    records, rejected = landing.landed_records(spark.createDataFrame(rows, "page_id string, feed string, body string, _dlt_load_id string, _dlt_id string"), "f", "items")
    assert {r.page_id for r in rejected.collect()} == {f"p{i:02}" for i in range(len(bad))}
    assert [tuple(r) for r in records.select("page_id", "place", landing.field("id")).orderBy("place").collect()] == [("p11", 0, "b"), ("p11", 1, None)]


def test_freshness_comes_from_the_log_alone(spark, tmp_path):
    # Made-up pages: a good load, one without records, one that can't be read.
    bodies = [("1.5", '{"items":[{"id":"a"},{"id":"a"}]}'), ("2.5", '{"items":[]}'), ("3.5", '{"items":[{"id"'), ("3.5", "error")]
    pages = spark.createDataFrame([(f"p{i}", "video_metadata", body, load, f"r{i}") for i, (load, body) in enumerate(bodies)], "page_id string, feed string, body string, _dlt_load_id string, _dlt_id string")
    store = TableStore(spark, f"{tmp_path}/store")
    for load in ("1.5", "2.5", "3.5", "1.5"):  # the first is run again
        landing.load_feed(store, pages.where(F.col("_dlt_load_id") == load), "video_metadata")
    log = {r.load_id: (r.pages, r.rejected_pages, r.rows, r.status) for r in read_load_log(store).collect()}
    assert log == {"1.5": (1, 0, 1, "ok"), "2.5": (1, 0, 0, "no rows"), "3.5": (2, 2, 0, "unreadable")}
    fresh = feed_freshness(read_load_log(store)).first()
    assert (fresh.status, fresh.loads, fresh.last_loaded_at.timestamp() - fresh.last_rows_at.timestamp()) == ("unreadable", 3, 2)
    assert read_load_log(TableStore(spark, f"{tmp_path}/none")).count() == 0
