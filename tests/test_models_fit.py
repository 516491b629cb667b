"""Queries without reference SQL, tested against brute force on the sample tables."""

import numpy as np
from pyspark.sql import functions as F

from tessera.plans import jobs, video
from tessera.plans.models import Models


def test_approx_visitors_within_five_percent(spark, sf001):
    approx = {r["date"]: r for r in jobs.approx_daily_visitors(spark, sf001).collect()}
    ev = Models(spark, sf001).raw.web_events
    exact = ev.groupBy(F.try_to_date("event_date", "yyyyMMdd").alias("date")).agg(
        F.count_distinct("user_pseudo_id").alias("v"), F.count(F.when(F.col("event_name") == "page_view", 1)).alias("pv")
    )
    for r in exact.collect():
        got = approx[r["date"]]
        assert got["page_views"] == r["pv"]
        assert abs(got["visitors"] - r["v"]) <= max(1, 0.05 * r["v"])


def test_decay_fit_matches_numpy(spark, data_root):
    m = Models(spark, f"{data_root}/sf0.1")
    perf = m.video_quarterly_performance()
    fit = video.decay_rate_fit(perf, m.video_dim()).collect()
    assert fit
    pdf = perf.where("is_complete_quarter AND total_watch_hours > 0").toPandas()
    for r in fit[:20]:
        g = pdf[pdf.video_id == r["video_id"]]
        slope, intercept = np.polyfit(g.quarter_number.astype(float), np.log(g.total_watch_hours), 1)
        assert np.isclose(-slope, r["decay_rate"], rtol=1e-6, atol=1e-9)
        assert np.isclose(np.exp(intercept + slope * r["quarter_number"]), r["projected_watch_hours"], rtol=1e-6)


def test_forecast_matches_numpy(spark, sf001):
    m = Models(spark, sf001)
    monthly = m.monthly_watch_hours_by_type().toPandas()
    out = video.watch_hours_forecast(m.monthly_watch_hours_by_type()).toPandas()
    for kind, g in monthly.groupby("content_type"):
        t = ((g.year_month_sort // 100) - 2000) * 12 + (g.year_month_sort % 100) - 1
        slope, intercept = np.polyfit(t.astype(float), g.watch_hours, 1)
        f = out[out.content_type == kind].sort_values("year_month_sort")
        assert len(f) == 6
        t_next = int(t.max()) + 1
        assert np.isclose(f.iloc[0].forecast_watch_hours, max(0.0, intercept + slope * t_next), rtol=1e-6, atol=1e-6)


def test_approx_decay_bands_are_near_rank_values(spark, data_root):
    m = Models(spark, f"{data_root}/sf0.1")
    approx = {r["quarter_number"]: r for r in m.approx_decay_percentiles().collect()}
    exact = {r["quarter_number"]: r for r in m.exercise_decay_curve().collect()}
    assert set(approx) == set(exact) and approx
    cum = video.decay_inputs(m.video_quarterly_performance(), m.video_dim()).toPandas()
    for q, row in approx.items():
        values = sorted(cum[cum.quarter_number == q].cumulative_wh)
        n = len(values)
        assert row["n_videos"] == exact[q]["n_videos"] == n
        for p, col in ((0.25, "p25_cumulative_wh"), (0.5, "p50_cumulative_wh"), (0.75, "p75_cumulative_wh")):
            target = p * (n - 1) + 1
            ranks = [i + 1 for i, v in enumerate(values) if np.isclose(v, row[col])]
            # Within 1% of n_videos, plus one rank, of the exact 1-based position.
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1
