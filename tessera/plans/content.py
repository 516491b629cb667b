"""Content marts: blog dimension and traffic, cross-platform content calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import joined_pair, year_month
from tessera.operators import match_slug_contains, match_slug_segment
from tessera.operators.textmatch import has_patterns, split_patterns, without_query
from tessera.session import materialize
from tessera.plans.video import VIDEO_DIM_CTES
from tessera.plans.staging import STAGE_BLOG_POSTS_CTE, STAGE_PAGE_VIEWS_CTE, STAGE_PODCAST_EPISODES_CTE, with_ctes


def blog_post_dim(posts: DataFrame) -> DataFrame:
    """Published posts without the status column."""
    return posts.select("post_id", "slug", "title", "published_at", "modified_at", "url")


def _matches(groups: DataFrame, dim: DataFrame, coarsen) -> DataFrame:
    """Groups of whole URLs with the posts whose slug they contain.

    Tracking parameters make URLs unique, and only a slug that is a pattern can match them. All others
    are matched after ``coarsen`` has joined the groups that differ in such parameters alone.
    """
    posts = dim.select("post_id", "slug")
    plain, patterns = split_patterns(posts, "slug")
    coarse = coarsen(groups.withColumn("page_location", without_query("page_location")))
    matched = match_slug_contains(coarse, "page_location", plain, "slug")
    return matched.unionByName(match_slug_contains(groups, "page_location", patterns, "slug"))


def _traffic(page_views: DataFrame, dim: DataFrame, whole_segments: bool) -> DataFrame:
    # Count views per (date, URL, source/medium) first: URLs repeat heavily,
    # so the match runs on far fewer rows, and a hot post arrives as a few
    # pre-counted groups rather than as every single view.
    whole = not whole_segments and has_patterns(dim, "slug")
    url = F.col("page_location") if whole else without_query("page_location")
    grouped = page_views.where(F.col("page_location").isNotNull()).groupBy(
        "date", url.alias("page_location"), joined_pair("source", "medium").alias("source_medium")
    ).agg(F.count(F.lit(1)).alias("_views"))
    # The URL groups feed both the match and the join back to their counts:
    # compute them once, so the event table is scanned once.
    grouped = materialize(grouped)
    if whole:
        matched = _matches(grouped, dim, lambda g: g.groupBy("date", "page_location", "source_medium").agg(F.sum("_views").alias("_views")))
    else:
        matcher = match_slug_segment if whole_segments else match_slug_contains
        matched = matcher(grouped, "page_location", dim.select("post_id", "slug"), "slug")
    return matched.groupBy("date", "post_id", "slug", "source_medium").agg(F.sum("_views").alias("sessions"))


def blog_post_traffic(page_views: DataFrame, dim: DataFrame) -> DataFrame:
    """Page views per day, post and source/medium; a URL containing ``/<slug>`` matches.

    The slug is read as a regular expression, so slug ``a`` also matches
    ``/a-b`` and one view may count for several posts.
    """
    return _traffic(page_views, dim, whole_segments=False)


def blog_post_traffic_exact_slug(page_views: DataFrame, dim: DataFrame) -> DataFrame:
    """As :func:`blog_post_traffic`, but a URL path segment must equal the slug."""
    return _traffic(page_views, dim, whole_segments=True)


def blog_post_sessions(visits: DataFrame, dim: DataFrame) -> DataFrame:
    """Distinct visits per day, post and source/medium (URL contains ``/<slug>``).

    A visit is a (visitor, analytics session id) pair; views without a
    visitor or session id are not counted. Views are first reduced to one
    row per (date, URL, source/medium, visit), then matched.
    """
    whole = has_patterns(dim, "slug")
    url = F.col("page_location") if whole else without_query("page_location")
    keyed = visits.where(
        F.col("page_location").isNotNull() & F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull()
    ).select(
        "date",
        url.alias("page_location"),
        joined_pair("source", "medium").alias("source_medium"),
        "user_pseudo_id",
        "ga_session_id",
    ).distinct()
    keyed = materialize(keyed)
    if whole:
        matched = _matches(keyed, dim, DataFrame.distinct)
    else:
        matched = match_slug_contains(keyed, "page_location", dim.select("post_id", "slug"), "slug")
    return matched.groupBy("date", "post_id", "slug", "source_medium").agg(
        F.count_distinct("user_pseudo_id", "ga_session_id").alias("visits")
    )


CALENDAR_COLUMNS = ("content_id", "title", "published_at", "content_type", "platform", "podcast")


def content_calendar(videos: DataFrame, posts: DataFrame, episodes: DataFrame) -> DataFrame:
    """Dated videos, posts and episodes in one calendar (duplicates kept)."""
    none = F.lit(None).cast("string")
    v = videos.where(F.col("publish_date").isNotNull()).select(
        F.col("video_id").alias("content_id"),
        "title",
        F.col("publish_date").alias("published_at"),
        F.lit("youtube_video").alias("content_type"),
        F.lit("YouTube").alias("platform"),
        none.alias("podcast"),
    )
    p = posts.select(
        F.col("post_id").cast("string").alias("content_id"),
        "title",
        F.to_date("published_at").alias("published_at"),
        F.lit("blog_post").alias("content_type"),
        F.lit("WordPress").alias("platform"),
        none.alias("podcast"),
    )
    e = episodes.select(
        F.col("episode_id").alias("content_id"),
        "title",
        F.try_to_date("release_date", "yyyy-MM-dd").alias("published_at"),
        F.lit("podcast_episode").alias("content_type"),
        F.lit("Spotify").alias("platform"),
        "podcast",
    )
    return v.unionByName(p).unionByName(e)


def content_output_by_month(calendar: DataFrame) -> DataFrame:
    """Published items per month and content type."""
    dated = calendar.where(F.col("published_at").isNotNull())
    return dated.groupBy(year_month("published_at").alias("year_month"), "content_type").agg(
        F.count(F.lit(1)).alias("items")
    )


# Reference SQL (DuckDB) over the raw tables: every view against every post.
TRAFFIC_CTES = {"stg_views": STAGE_PAGE_VIEWS_CTE, "posts": STAGE_BLOG_POSTS_CTE}

BLOG_POST_DIM_SQL = with_ctes(TRAFFIC_CTES, "SELECT * EXCLUDE (status) FROM posts")
BLOG_POST_TRAFFIC_SQL = with_ctes(
    TRAFFIC_CTES,
    "SELECT v.date, p.post_id, p.slug, v.source || ' / ' || v.medium AS source_medium, count(*) AS sessions "
    "FROM stg_views v JOIN posts p ON regexp_matches(v.page_location, '/' || p.slug) GROUP BY ALL",
)
BLOG_POST_TRAFFIC_EXACT_SLUG_SQL = with_ctes(
    TRAFFIC_CTES,
    "SELECT v.date, p.post_id, p.slug, v.source || ' / ' || v.medium AS source_medium, count(*) AS sessions "
    "FROM stg_views v JOIN posts p ON list_contains(string_split(regexp_extract(v.page_location, "
    "'^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1), '/'), p.slug) GROUP BY ALL",
)
CONTENT_CALENDAR_CTES = {
    **VIDEO_DIM_CTES,
    "posts": STAGE_BLOG_POSTS_CTE,
    "episodes": STAGE_PODCAST_EPISODES_CTE,
    "calendar": """
      SELECT video_id AS content_id, title, publish_date AS published_at, 'youtube_video' AS content_type,
             'YouTube' AS platform, NULL::VARCHAR AS podcast FROM video_dim WHERE publish_date IS NOT NULL
      UNION ALL
      SELECT CAST(post_id AS VARCHAR), title, CAST(published_at AS DATE), 'blog_post', 'WordPress', NULL FROM posts
      UNION ALL
      SELECT episode_id, title, TRY_CAST(release_date AS DATE), 'podcast_episode', 'Spotify', podcast FROM episodes""",
}
CONTENT_CALENDAR_SQL = with_ctes(CONTENT_CALENDAR_CTES, "SELECT * FROM calendar")
CONTENT_OUTPUT_BY_MONTH_SQL = with_ctes(
    CONTENT_CALENDAR_CTES,
    "SELECT strftime(published_at, '%Y-%m') AS year_month, content_type, count(*) AS items FROM calendar "
    "WHERE published_at IS NOT NULL GROUP BY ALL",
)

BLOG_POST_SESSIONS_SQL = with_ctes(
    {
        "v": """SELECT try_strptime(event_date, '%Y%m%d')::DATE AS date,
                       list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location,
                       list_filter(event_params, lambda p: p.key = 'medium')[1].value.string_value AS medium,
                       list_filter(event_params, lambda p: p.key = 'source')[1].value.string_value AS source,
                       user_pseudo_id,
                       list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id
                FROM web_events WHERE event_name = 'page_view'""",
        "posts": STAGE_BLOG_POSTS_CTE,
    },
    "SELECT v.date, p.post_id, p.slug, v.source || ' / ' || v.medium AS source_medium, "
    "count(DISTINCT (v.user_pseudo_id, v.ga_session_id)) AS visits "
    "FROM v JOIN posts p ON regexp_matches(v.page_location, '/' || p.slug) "
    "WHERE v.user_pseudo_id IS NOT NULL AND v.ga_session_id IS NOT NULL GROUP BY ALL",
)
