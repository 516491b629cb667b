"""Hand-worked cases on small rows built here (addresses are made up for the tests)."""

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from tessera.functions import (
    normalize_email,
    pseudonymize_email,
    quarter_since,
    scale_money,
    type_code_in,
    type_profile,
    url_number,
)
from tessera.functions.calendar import MICROS_PER_HOUR, elapsed_micros
from tessera.operators import (
    date_chunks,
    first_match_after,
    match_slug_contains,
    match_slug_segment,
    percentile_bands,
    sessionize,
    sessions,
    upsert,
)
from tessera.plans import assessment, content, revenue, web
from tessera.session import materialize

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def ts(**kw):
    return T0 + dt.timedelta(**kw)


def under_25h(prev, cur):
    return elapsed_micros(prev, cur) < F.lit(25 * MICROS_PER_HOUR)


def test_session_totals_hold_few_rows_in_memory_and_storage(spark, monkeypatch):
    rows = [(1, "view", minute * 60_000_000, "20240101", None) for minute in (0, 10, 10, 50, 70, 95, 200)] + [(1, "click", 600_000_000, "20240101", None)]
    params = "array<struct<key: string, value: struct<string_value: string, int_value: bigint, double_value: double>>>"
    events = spark.createDataFrame(rows, f"user_pseudo_id long, event_name string, event_timestamp long, event_date string, event_params {params}")
    plans, stored = [], []

    def keep(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        stored.append(materialize(df))
        return stored[-1]

    monkeypatch.setattr(sessions, "materialize", keep)
    got = sorted((r.session_number, r.events) for r in web.web_sessions(events).collect())
    assert got == [(1, 3), (2, 3), (3, 1)]
    # One row for each session and hour, of eight events; repeats aren't sought by grouping whole rows.
    assert stored[0].count() == 4
    assert plans[0].count("Aggregate [") == 1


def test_cluster_gap_boundary(spark):
    rows = [("a", "1", ts()), ("a", "2", ts(hours=24, minutes=59, seconds=59)), ("a", "3", ts(hours=49, minutes=59, seconds=59))]
    df = spark.createDataFrame(rows, "email string, id string, t timestamp")
    out = sessionize(df, ["email"], "t", under_25h, tiebreak=["id"], out="c", total="n")
    got = {r["id"]: (r["c"], r["n"]) for r in out.collect()}
    assert got == {"1": (1, 2), "2": (1, 2), "3": (2, 2)}


@pytest.mark.parametrize("bucket", [lambda c: F.date_trunc("hour", c), None])
def test_sessionize_matches_brute_force_across_buckets(spark, bucket, monkeypatch):
    # Ranges aren't joined up again, so the hot user's rows lie in several.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", str(bucket is not None).lower())
    monkeypatch.setattr(sessions, "materialize", lambda df: spread.append(materialize(df)) or spread[-1])
    spread = []
    rng = random.Random(7)
    rows = []
    for user in ("hot", "u1", "u2"):
        t = ts()
        for i in range(300 if user == "hot" else 40):
            t = t + dt.timedelta(minutes=rng.choice([1, 5, 29, 30, 31, 200, 1500]))
            rows.append((user, f"{user}-{i:04d}", t))
    df = spark.createDataFrame(rows, "u string, id string, t timestamp")

    def gap30(prev, cur):
        return elapsed_micros(prev, cur) <= F.lit(30 * 60 * 1_000_000)

    got = {r["id"]: r["s"] for r in sessionize(df, ["u"], "t", gap30, bucket=bucket, tiebreak=["id"], out="s").collect()}
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    largest = max(r["count"] for r in spread[0].groupBy("u", "_ss_bucket").count().collect())
    assert largest < 150
    expected = {}
    for user in ("hot", "u1", "u2"):
        mine = sorted((t, i) for u, i, t in rows if u == user)
        n, prev = 0, None
        for t, i in mine:
            if prev is None or (t - prev) > dt.timedelta(minutes=30):
                n += 1
            expected[i] = n
            prev = t
    assert got == expected


def test_as_of_strictly_after_and_null_keys(spark):
    left = spark.createDataFrame(
        [("k", "c1", ts()), ("k", "c2", ts(days=40)), (None, "c3", ts())], "email string, id string, t timestamp"
    )
    right = spark.createDataFrame(
        [("k", ts()), ("k", ts(days=10)), ("k", ts(days=80)), (None, ts(days=1))], "email string, pt timestamp"
    )
    out = first_match_after(left, right, ["email"], "t", "pt", "next")
    got = {r["id"]: r["next"] for r in out.collect()}
    assert got == {"c1": ts(days=10), "c2": ts(days=80), "c3": None}


def test_as_of_matches_brute_force(spark):
    rng = random.Random(3)
    lefts = [(rng.choice("ab"), f"l{i}", ts(days=rng.randint(0, 400))) for i in range(120)]
    rights = [(rng.choice("ab"), ts(days=rng.randint(0, 400))) for _ in range(60)]
    out = first_match_after(
        spark.createDataFrame(lefts, "k string, id string, t timestamp"),
        spark.createDataFrame(rights, "k string, pt timestamp"),
        ["k"],
        "t",
        "pt",
        "next",
    )
    got = {r["id"]: r["next"] for r in out.collect()}
    for k, i, t in lefts:
        later = [p for kk, p in rights if kk == k and p > t]
        assert got[i] == (min(later) if later else None)


def test_conversion_classes(spark):
    subs = spark.createDataFrame(
        [
            ("s1", "p@x.test", ts(), "INFJ"),
            ("s2", "q@x.test", ts(), "INFJ"),
            ("s3", "r@x.test", ts(), "INFJ"),
            ("s4", "v@x.test", ts(hours=23), "INFJ"),
        ],
        "submission_id string, email string, submitted_at timestamp, personality_type string",
    )
    ledger = spark.createDataFrame(
        [
            ("p@x.test", ts(), "Type Insight Report - INFJ", "woocommerce"),
            ("q@x.test", ts(hours=24, minutes=59, seconds=59), "Type Insight Report - INFJ", "woocommerce"),
            ("r@x.test", ts(hours=25), "Type Insight Report - INFJ", "woocommerce"),
            ("v@x.test", ts(hours=25), "Type Insight Report - INFJ", "woocommerce"),
        ],
        "email string, created_at timestamp, product_name string, platform string",
    )
    clusters = assessment.submission_clusters(subs)
    conv = {r["submission_id"]: r for r in assessment.assessment_conversion(clusters, ledger).collect()}
    assert conv["s1"]["conversion_type"] == "non_converter"
    assert conv["s2"]["conversion_type"] == "immediate"
    assert conv["s3"]["conversion_type"] == "delayed"
    assert conv["s4"]["conversion_type"] == "immediate" and conv["s4"]["days_to_conversion"] == 1


def test_superseded_cluster_keeps_purchase_time(spark):
    subs = spark.createDataFrame(
        [("s1", "p@x.test", ts(), "INFJ"), ("s2", "p@x.test", ts(days=30), "ENTP")],
        "submission_id string, email string, submitted_at timestamp, personality_type string",
    )
    ledger = spark.createDataFrame(
        [("p@x.test", ts(days=2), "Type Insight Report - INFJ", "woocommerce")],
        "email string, created_at timestamp, product_name string, platform string",
    )
    conv = {r["submission_id"]: r for r in assessment.assessment_conversion(assessment.submission_clusters(subs), ledger).collect()}
    assert conv["s1"]["conversion_type"] == "superseded" and not conv["s1"]["converted"]
    assert conv["s1"]["first_purchase_after_submission"] == ts(days=2)
    assert conv["s2"]["conversion_type"] == "non_converter"


def test_taker_windows_and_null_emails(spark):
    subs = spark.createDataFrame(
        [
            ("1", ts(days=10), "a@x.test"),
            ("2", ts(days=10, hours=12, minutes=59), "b@x.test"),
            ("3", ts(days=10), "c@x.test"),
            ("4", ts(days=2, hours=1), "d@x.test"),
            ("5", ts(days=1, hours=23), "e@x.test"),
            ("6", ts(), None),
            ("7", ts(days=1), None),
        ],
        "submission_id string, submitted_at timestamp, email string",
    )
    subs = subs.select("*", *[F.lit(None).cast(t).alias(c) for c, t in [
        ("personality_type", "string"), ("results_url", "string"), ("checkout_url", "string"),
        ("clarity_e", "double"), ("clarity_s", "double"), ("clarity_t", "double"), ("clarity_j", "double"),
        ("submission_source", "string")]])
    buy = ts(days=10, hours=13)
    ledger = spark.createDataFrame(
        [(e, t, "type insight report - INFJ", "woocommerce") for e, t in [
            ("a@x.test", ts(days=8)), ("b@x.test", ts(days=11, hours=1, minutes=58)), ("c@x.test", buy),
            ("d@x.test", ts(days=10)), ("e@x.test", ts(days=10))]],
        "email string, created_at timestamp, product_name string, platform string",
    )
    got = {r["submission_id"]: r for r in assessment.assessment_takers(subs, ledger).collect()}
    assert got["1"]["conversion_window"] == "immediate" and got["1"]["hours_to_first_purchase"] == -48
    assert got["2"]["conversion_window"] == "immediate"
    assert got["3"]["conversion_window"] == "within_7_days"
    assert got["4"]["conversion_window"] == "within_7_days"
    assert got["5"]["conversion_window"] == "after_7_days"
    assert not got["6"]["is_repeat_taker"] and not got["7"]["is_repeat_taker"]
    assert got["6"]["is_first_submission"] and got["7"]["is_latest_submission"]


def test_type_profile(spark):
    df = spark.createDataFrame([("INFJ",), ("infj",), ("ESTP",), ("INFJ ",)], "code string")
    prof = type_profile("code")
    rows = {r["code"]: r for r in df.select("code", *[v.alias(k) for k, v in prof.items()]).collect()}
    assert (rows["INFJ"]["dominant_function"], rows["INFJ"]["auxiliary_function"], rows["INFJ"]["temperament"]) == ("Ni", "Fe", "NF")
    assert rows["INFJ"]["type_pair_label"] == "Seer-Caregiver"
    assert rows["ESTP"]["dominant_function"] == "Se" and rows["ESTP"]["temperament"] == "SP"
    assert all(rows[c][k] is None for c in ("infj", "INFJ ") for k in prof)


def test_revenue_multi_line_order_and_positive_ads(spark):
    charges = spark.createDataFrame(
        [("ch_1", "a@x.test", 30.0, "gbp", ts(), "card", "77", None, None)],
        "charge_id string, email string, amount double, currency string, created_at timestamp, "
        "payment_method_type string, wc_order_id string, vendor string, invoice string",
    )
    lines = spark.createDataFrame(
        [(77, "a@x.test", 30.0, "gbp", "stripe", ts(), "Book"), (77, "a@x.test", 30.0, "gbp", "stripe", ts(), "Pen")],
        "order_id long, email string, order_total double, currency string, payment_method string, created_at timestamp, product_name string",
    )
    daily = spark.createDataFrame([(dt.date(2024, 1, 1), 2.0), (dt.date(2024, 1, 1), -0.5)], "date date, estimated_revenue double")
    led = revenue.revenue_ledger(charges, lines, daily).collect()
    card = [r for r in led if r["platform"] == "woocommerce"]
    ads = [r for r in led if r["platform"] == "youtube"]
    assert [r["amount"] for r in card] == [30.0, 30.0]
    assert len(ads) == 1 and ads[0]["amount"] == 2.0 and ads[0]["transaction_id"] == "2024-01-01"


def test_quarters_clamp_month_end(spark):
    df = spark.createDataFrame(
        [(dt.date(2023, 11, 30), dt.date(2024, 2, 28)), (dt.date(2023, 11, 30), dt.date(2024, 2, 29)),
         (dt.date(2023, 11, 29), dt.date(2025, 2, 28))],
        "p date, d date",
    )
    assert [r["q"] for r in df.select(quarter_since("p", "d").alias("q")).collect()] == [1, 2, 6]


def test_percentile_bands(spark):
    ten = spark.createDataFrame([(1, f"v{i}", float(i)) for i in range(1, 11)], "q int, v string, x double")
    out = percentile_bands(ten, ["q"], "x", [0.25, 0.5, 0.75], ["p25", "p50", "p75"], min_n=10, count_name="n").collect()
    assert [(r["p25"], r["p50"], r["p75"]) for r in out] == [(3.25, 5.5, 7.75)]
    assert percentile_bands(ten.where("x < 10"), ["q"], "x", [0.5], ["p50"], min_n=10).count() == 0


def test_percentiles_equal_those_of_one_task(spark):
    rng = random.Random(5)
    values = [None, float("inf"), *(rng.gauss(0, 5) for _ in range(40))]
    rows = [(q, rng.choice(values[: rng.choice([3, 42])])) for q in (1, 2, 2, None) for _ in range(rng.choice([1, 2, 400]))] + [(9, None)]
    df = spark.createDataFrame(rows, "q int, x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.999, 1.0]
    names = [f"p{p}" for p in probs]
    got = {r["q"]: [r[n] for n in names] for r in percentile_bands(df, ["q"], "x", probs, names).collect()}
    expected = {r["q"]: r["p"] or [None] * len(probs) for r in df.groupBy("q").agg(F.percentile("x", probs).alias("p")).collect()}
    assert set(got) == set(expected)
    for q, values in expected.items():
        assert got[q] == pytest.approx(values, nan_ok=True) if values[0] is not None else got[q] == values


def test_slug_patterns_are_looked_up_by_their_fixed_text(spark):
    slugs = ["a.b", "ab?c", "ab*", "x|yz", "2024/post", "(?i:AB)", "ab+c", "?x", "a[bc]d", "", "ab", ".*", "ab{0,1}c", "c$", r"a\\.b"]
    urls = ["h/a.b", "h/aXb", "h/ac", "h/abbc", "h/a", "yz", "h/x", "x", "h/2024/post-1", "h/aB", "h/q?r=/abc", "h/acd?x", "h/c", "h/c/d", "", None]
    posts = spark.createDataFrame(list(enumerate(slugs)), "post_id int, slug string")
    matched = match_slug_contains(spark.createDataFrame([(u,) for u in urls], "u string"), "u", posts, "slug")
    got = sorted((r["u"], r["post_id"]) for r in matched.collect())
    assert got == sorted((u, i) for u in urls if u is not None for i, s in enumerate(slugs) if re.search(f"/{s}", u))
    plan = matched._jdf.queryExecution().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_traffic_of_plain_slugs_and_patterns(spark):
    day = dt.date(2024, 1, 1)
    views = [(day, f"h/{page}?utm={i % 3}", "s", "m", "u", i % 2) for i, page in enumerate(["post", "post", "p.st", "pXst", "other"] * 2)] + [(day, "h/other?next=/post", "s", "m", "u", 7)]
    views = spark.createDataFrame(views, "date date, page_location string, source string, medium string, user_pseudo_id string, ga_session_id long")
    posts = spark.createDataFrame([(1, "post"), (2, "p.st"), (3, "utm=1$"), (4, "other.*=1$")], "post_id int, slug string")
    assert {r.post_id: r.sessions for r in content.blog_post_traffic(views, posts).collect()} == {1: 5, 2: 9, 4: 1}
    assert {r.post_id: r.visits for r in content.blog_post_sessions(views, posts).collect()} == {1: 3, 2: 3, 4: 1}


def test_slug_matching(spark):
    posts = spark.createDataFrame([(1, "post-1"), (10, "post-10"), (3, "a.b")], "post_id long, slug string")
    urls = spark.createDataFrame(
        [("https://www.example.org/post-10",), ("https://www.example.org/post-1/",), ("https://x.org/aXb/",)], "u string"
    )
    contains = {(r["u"], r["post_id"]) for r in match_slug_contains(urls, "u", posts, "slug").collect()}
    assert contains == {
        ("https://www.example.org/post-10", 1),
        ("https://www.example.org/post-10", 10),
        ("https://www.example.org/post-1/", 1),
        ("https://x.org/aXb/", 3),
    }
    exact = {(r["u"], r["post_id"]) for r in match_slug_segment(urls, "u", posts, "slug").collect()}
    assert exact == {("https://www.example.org/post-10", 10), ("https://www.example.org/post-1/", 1)}


def test_upsert_is_idempotent(spark):
    stored = spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int")
    batch = spark.createDataFrame([("b", 2), ("c", 2)], "k string, v int")
    once = upsert(stored, batch, ["k"])
    twice = upsert(once, batch, ["k"])
    assert sorted(once.collect()) == sorted(twice.collect()) == [("a", 1), ("b", 2), ("c", 2)]


def test_backfill_chunks_keep_last_day(spark):
    v = spark.createDataFrame([("v", dt.date(2023, 1, 1))], "video_id string, publish_date date")
    out = date_chunks(v, "video_id", "publish_date", F.lit(dt.date(2024, 1, 2))).orderBy("chunk_index").collect()
    assert [(r["chunk_start"], r["chunk_end"]) for r in out] == [
        (dt.date(2023, 1, 1), dt.date(2024, 1, 1)),
        (dt.date(2024, 1, 2), dt.date(2024, 1, 2)),
    ]


def test_text_helpers(spark):
    df = spark.createDataFrame(
        [(" \tA@Example.COM\n", "https://r/x?clarity_e=0.75", "Type Insight Report - INTJ bundle")], "e string, u string, p string"
    )
    r = df.select(
        normalize_email("e").alias("e"),
        url_number("u", "clarity_e").alias("ce"),
        url_number("u", "clarity_s").alias("cs"),
        type_code_in("p").alias("code"),
        pseudonymize_email(F.lit("a@example.com")).alias("mask"),
        pseudonymize_email(F.lit(None).cast("string")).alias("null_mask"),
        scale_money(F.lit(1.015), 1.0).alias("m"),
    ).first()
    assert (r["e"], r["ce"], r["cs"], r["code"]) == ("a@example.com", 0.75, None, "INTJ")
    assert r["mask"] == "user_b418773a2c@example.com" and r["null_mask"] is None
    assert r["m"] == 1.01


def test_malformed_clarity_is_null(spark):
    df = spark.createDataFrame([("https://r/x?clarity_j=0..5",)], "u string")
    assert df.select(url_number("u", "clarity_j").alias("c")).first()["c"] is None


def test_no_python_udf_or_cartesian_in_plans(spark, sf001):
    from tessera.plans.models import Models

    m = Models(spark, sf001)
    for name in ("assessment_conversion", "blog_post_traffic", "customer_profile", "web_sessions", "revenue_ledger"):
        plan = getattr(m, name)()._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan
        if name != "blog_post_traffic":
            assert "NestedLoopJoin" not in plan


def test_shape_video_metadata(spark):
    from tessera.sources.landed import shape_video_metadata

    items = spark.createDataFrame(
        [("v1", ("T", "2024-03-05T10:00:00Z", "Chan", "", ["a", "b"]), ("PT1M",)),
         ("v2", ("U", "2023-01-01T00:00:00Z", "Chan", "x" * 600, None), ("PT2M",))],
        "id string, snippet struct<title:string,publishedAt:string,channelTitle:string,description:string,tags:array<string>>, "
        "contentDetails struct<duration:string>",
    )
    rows = {r["video_id"]: r for r in shape_video_metadata(items).collect()}
    assert rows["v1"]["publish_date"] == "2024-03-05" and rows["v1"]["description"] is None and rows["v1"]["tags"] == "a,b"
    assert len(rows["v2"]["description"]) == 500 and rows["v2"]["tags"] == ""


def test_conform_types_keeps_misfits(spark):
    from tessera.sources.landed import conform_types

    df = spark.createDataFrame([("12",), ("0.5",), ("n/a",), (None,)], "open_rate string")
    out = conform_types(df, {"open_rate": "bigint", "clicks": "bigint"}).collect()
    assert [r["open_rate"] for r in out] == [12, None, None, None]
    assert [r["open_rate__v_double"] for r in out] == [None, 0.5, None, None]
    assert [r["open_rate__v_text"] for r in out] == [None, None, "n/a", None]
    assert all(r["clicks"] is None for r in out)


def test_event_shards_merge_schemas(spark, tmp_path):
    from tessera.sources import RawTables

    root = str(tmp_path)
    spark.createDataFrame([("20240101", "page_view")], "event_date string, event_name string").write.parquet(
        f"{root}/events_20240101"
    )
    spark.createDataFrame([("20240102", "click", "u1")], "event_date string, event_name string, user_pseudo_id string").write.parquet(
        f"{root}/events_20240102"
    )
    rows = sorted(RawTables(spark, root).shards("events_*").collect(), key=lambda r: r["event_date"])
    assert [r["user_pseudo_id"] for r in rows] == [None, "u1"]


def test_ingest_constants_and_since(spark, tmp_path):
    from tessera.plans.ingest import ingest_feed

    # Made-up API pages for the test.
    pages = tmp_path / "pages"
    pages.mkdir()
    (pages / "p1.json").write_text(
        '{"items": [{"id": "e1", "name": "One", "release_date": "2024", "duration_ms": 60000}]}\n'
    )
    eps = ingest_feed(spark, str(pages), "podcast_episodes", "1.0", constants={"show_id": "show-a"}).collect()
    assert [(r["id"], r["show_id"], r["_dlt_load_id"]) for r in eps] == [("e1", "show-a", "1.0")]
    pay = tmp_path / "pay"
    pay.mkdir()
    (pay / "p1.json").write_text('{"data": [{"id": "ch_1", "created": 100}, {"id": "ch_2", "created": 300}], "has_more": false}\n')
    kept = ingest_feed(spark, str(pay), "payment_charges", "1.0", created_since=200).collect()
    assert [r["id"] for r in kept] == ["ch_2"]


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from tessera.plans.models import Models

    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            m = Models(spark, sf001)
            results.append(
                (
                    sorted(m.web_sessions().collect(), key=str),
                    sorted(m.assessment_conversion().collect(), key=str),
                    sorted(m.blog_post_traffic().collect(), key=str),
                )
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_slug_in_query_part_counts_once(spark):
    posts = spark.createDataFrame([(1, "post-1"), (2, "x")], "post_id long, slug string")
    urls = spark.createDataFrame(
        [
            ("https://h.org/landing?ref=/post-1",),
            ("https://h.org/post-1?next=/post-1",),
            ("https://h.org/a?b/x-y",),
            ("https://h.org/xyz?q=1",),
        ],
        "u string",
    )
    got = sorted((r["u"], r["post_id"]) for r in match_slug_contains(urls, "u", posts, "slug").collect())
    assert got == [
        ("https://h.org/a?b/x-y", 2),
        ("https://h.org/landing?ref=/post-1", 1),
        ("https://h.org/post-1?next=/post-1", 1),
        ("https://h.org/xyz?q=1", 2),
    ]


def test_union_tagged_keeps_duplicates(spark):
    from tessera.operators import union_tagged

    a = spark.createDataFrame([("e1",), ("e1",)], "id string")
    b = spark.createDataFrame([("e2",)], "id string")
    rows = sorted(union_tagged([(a, "show_a"), (b, "show_b")], "podcast").collect())
    assert rows == [("e1", "show_a"), ("e1", "show_a"), ("e2", "show_b")]


def test_channel_report_pages_decode_net_subscribers(spark, tmp_path):
    from tessera.plans.ingest import ingest_channel_reports

    # A made-up channel report page for the test.
    pages = tmp_path / "channel"
    pages.mkdir()
    (pages / "p.json").write_text('{"rows": [["2024-01-01", 10, 120, 5, 2, 1.5, 30.0, 40.0, 1, 0, 2], ["bad", "x"]]}\n')
    rows = {r["date"]: r for r in ingest_channel_reports(spark, str(pages), "1.0").collect()}
    good = rows["2024-01-01"]
    assert (good["views"], good["estimated_minutes_watched"], good["subscribers_net"]) == (10, 120, 3)
    assert rows["bad"]["views"] is None and rows["bad"]["subscribers_net"] is None
