"""Each query against its DuckDB reference SQL over the same raw tables."""

import os
from functools import partial

import pytest
from oracle import duckdb_result, same_rows

from tessera.plans import assessment, audience, content, export, freshness, jobs, loads, quality, revenue, staging, video, web
from tessera.streaming import page_views, video_latest

CASES = {
    "stage_form_submissions": (jobs.stage_form_submissions, staging.STAGE_FORM_SUBMISSIONS_SQL),
    "stage_paid_charges": (jobs.stage_paid_charges, staging.STAGE_PAID_CHARGES_SQL),
    "stage_shop_order_lines": (jobs.stage_shop_order_lines, staging.STAGE_SHOP_ORDER_LINES_SQL),
    "stage_video_daily": (jobs.stage_video_daily, staging.STAGE_VIDEO_DAILY_SQL),
    "stage_video_metadata": (jobs.stage_video_metadata, staging.STAGE_VIDEO_METADATA_SQL),
    "stage_list_members": (jobs.stage_list_members, staging.STAGE_LIST_MEMBERS_SQL),
    "stage_page_views": (jobs.stage_page_views, staging.STAGE_PAGE_VIEWS_SQL),
    "stage_blog_posts": (jobs.stage_blog_posts, staging.STAGE_BLOG_POSTS_SQL),
    "stage_email_activity": (jobs.stage_email_activity, staging.STAGE_EMAIL_ACTIVITY_SQL),
    "stage_email_campaigns": (jobs.stage_email_campaigns, staging.STAGE_EMAIL_CAMPAIGNS_SQL),
    "stage_podcast_episodes": (jobs.stage_podcast_episodes, staging.STAGE_PODCAST_EPISODES_SQL),
    "stage_video_playlists": (jobs.stage_video_playlists, staging.STAGE_VIDEO_PLAYLISTS_SQL),
    "revenue_ledger": (jobs.revenue_ledger, revenue.REVENUE_LEDGER_SQL),
    "revenue_by_transaction": (jobs.revenue_by_transaction, revenue.REVENUE_BY_TRANSACTION_SQL),
    "monthly_revenue_by_platform": (jobs.monthly_revenue_by_platform, revenue.MONTHLY_REVENUE_BY_PLATFORM_SQL),
    "buyers_not_on_list": (jobs.buyers_not_on_list, revenue.BUYERS_NOT_ON_LIST_SQL),
    "personality_type_profile": (jobs.personality_type_profile, assessment.PERSONALITY_TYPE_PROFILE_SQL),
    "submission_clusters": (jobs.submission_clusters, assessment.SUBMISSION_CLUSTERS_SQL),
    "assessment_conversion": (jobs.assessment_conversion, assessment.ASSESSMENT_CONVERSION_SQL),
    "assessment_funnel_summary": (jobs.assessment_funnel_summary, assessment.ASSESSMENT_FUNNEL_SUMMARY_SQL),
    "conversion_by_type_code": (jobs.conversion_by_type_code, assessment.CONVERSION_BY_TYPE_CODE_SQL),
    "assessment_takers": (jobs.assessment_takers, assessment.ASSESSMENT_TAKERS_SQL),
    "video_dim": (jobs.video_dim, video.VIDEO_DIM_SQL),
    "video_daily_facts": (jobs.video_daily_facts, video.VIDEO_DAILY_FACTS_SQL),
    "video_calendar": (jobs.video_calendar, video.VIDEO_CALENDAR_SQL),
    "orphan_video_days": (jobs.orphan_video_days, video.ORPHAN_VIDEO_DAYS_SQL),
    "monthly_watch_hours_by_type": (jobs.monthly_watch_hours_by_type, video.MONTHLY_WATCH_HOURS_BY_TYPE_SQL),
    "video_quarterly_performance": (jobs.video_quarterly_performance, video.VIDEO_QUARTERLY_PERFORMANCE_SQL),
    "exercise_decay_curve": (jobs.exercise_decay_curve, video.EXERCISE_DECAY_CURVE_SQL),
    "blog_post_dim": (jobs.blog_post_dim, content.BLOG_POST_DIM_SQL),
    "blog_post_traffic": (jobs.blog_post_traffic, content.BLOG_POST_TRAFFIC_SQL),
    "blog_post_traffic_exact_slug": (jobs.blog_post_traffic_exact_slug, content.BLOG_POST_TRAFFIC_EXACT_SLUG_SQL),
    "content_calendar": (jobs.content_calendar, content.CONTENT_CALENDAR_SQL),
    "content_output_by_month": (jobs.content_output_by_month, content.CONTENT_OUTPUT_BY_MONTH_SQL),
    "customer_profile": (jobs.customer_profile, audience.CUSTOMER_PROFILE_SQL),
    "unified_identity": (jobs.unified_identity, audience.UNIFIED_IDENTITY_SQL),
    "campaign_dim": (jobs.campaign_dim, audience.CAMPAIGN_DIM_SQL),
    "campaign_rates_with_fallback": (jobs.campaign_rates_with_fallback, audience.CAMPAIGN_RATES_WITH_FALLBACK_SQL),
    "campaign_engagement": (jobs.campaign_engagement, audience.CAMPAIGN_ENGAGEMENT_SQL),
    "campaign_click_urls": (jobs.campaign_click_urls, audience.CAMPAIGN_CLICK_URLS_SQL),
    "subscriber_engagement": (jobs.subscriber_engagement, audience.SUBSCRIBER_ENGAGEMENT_SQL),
    "shop_product_sales_by_month": (jobs.shop_product_sales_by_month, revenue.SHOP_PRODUCT_SALES_BY_MONTH_SQL),
    "blog_post_sessions": (jobs.blog_post_sessions, content.BLOG_POST_SESSIONS_SQL),
    "web_sessions": (jobs.web_sessions, web.WEB_SESSIONS_SQL),
    "video_refresh_window": (jobs.video_refresh_window, loads.VIDEO_REFRESH_WINDOW_SQL),
    "video_backfill_chunks": (jobs.video_backfill_chunks, loads.VIDEO_BACKFILL_CHUNKS_SQL),
    "feed_nonempty_guard": (jobs.feed_nonempty_guard, loads.FEED_NONEMPTY_GUARD_SQL),
    "reconcile_video_ids": (jobs.reconcile_video_ids, loads.RECONCILE_VIDEO_IDS_SQL),
    "flatten_payment_charges": (jobs.flatten_payment_charges, loads.FLATTEN_PAYMENT_CHARGES_SQL),
    "load_list_members": (jobs.load_list_members, loads.LOAD_LIST_MEMBERS_SQL),
    "upsert_video_daily_metrics": (jobs.upsert_video_daily_metrics, loads.UPSERT_VIDEO_DAILY_METRICS_SQL),
    "split_order_line_items": (jobs.split_order_line_items, loads.SPLIT_ORDER_LINE_ITEMS_SQL),
    "split_email_activity": (jobs.split_email_activity, loads.SPLIT_EMAIL_ACTIVITY_SQL),
    "freshness_report": (jobs.freshness_report, freshness.FRESHNESS_REPORT_SQL),
    "source_checks": (jobs.source_checks, quality.SOURCE_CHECKS_SQL),
    "revenue_ledger_checks": (jobs.revenue_ledger_checks, quality.REVENUE_LEDGER_CHECKS_SQL),
    "masked_revenue_export": (partial(jobs.masked_revenue_export, factor=0.73), export.MASKED_REVENUE_EXPORT_SQL),
    "masked_customer_export": (partial(jobs.masked_customer_export, factor=0.73), export.MASKED_CUSTOMER_EXPORT_SQL),
    "masked_takers_export": (jobs.masked_takers_export, export.MASKED_TAKERS_EXPORT_SQL),
    "stream_page_view_counts": (jobs.stream_page_view_counts, page_views.PAGE_VIEW_COUNTS_SQL),
    "stream_video_daily_latest": (jobs.stream_video_daily_latest, video_latest.VIDEO_DAILY_LATEST_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    raw_dir = os.path.join(data_root, folder)
    job, sql = CASES[name]
    ok, why = same_rows(job(spark, raw_dir), duckdb_result(raw_dir, sql))
    assert ok, why
