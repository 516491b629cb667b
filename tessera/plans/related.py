"""Which blog posts are read together, as a base for reading suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import match_slug_segment, url_path
from tessera.plans import staging
from tessera.plans.models import Models
from tessera.plans.staging import STAGE_BLOG_POSTS_CTE, with_ctes
from tessera.session import materialize


def related_posts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ordered pairs of posts that one visit reads, with how often that happens and how much more often than by chance.

    Visits that read the same posts are counted together first. Pairs are made once for each
    such set, so a popular combination costs as much as a rare one.
    """
    m = Models(spark, raw_dir)
    posts = m.blog_post_dim().where("slug <> ''").select("post_id", "slug")
    views = staging.page_view_visits(m.raw).where("user_pseudo_id is not null and ga_session_id is not null")
    views = views.select("user_pseudo_id", "ga_session_id", url_path("page_location").alias("path"), "page_location").where("path is not null")
    views = views.groupBy("user_pseudo_id", "ga_session_id", "path").agg(F.min("page_location").alias("page_location"))
    read = match_slug_segment(materialize(views), "page_location", posts, "slug")
    sets = read.groupBy("user_pseudo_id", "ga_session_id").agg(F.sort_array(F.collect_set("post_id")).alias("posts"))
    sets = materialize(sets.groupBy("posts").agg(F.count("*").alias("visits")))
    every = sets.agg(F.sum("visits")).first()[0] or 0
    one = sets.select("posts", "visits", F.explode("posts").alias("post_id"))
    reads = one.groupBy("post_id").agg(F.sum("visits").alias("reads"))
    pairs = one.select("post_id", "visits", F.explode("posts").alias("related_post_id")).where("post_id <> related_post_id")
    pairs = pairs.groupBy("post_id", "related_post_id").agg(F.sum("visits").alias("common_visits"))
    others = reads.select(F.col("post_id").alias("related_post_id"), F.col("reads").alias("related_reads"))
    common = F.col("common_visits")
    return pairs.join(reads, "post_id").join(others, "related_post_id").select(
        "post_id", "related_post_id", "common_visits", (common / F.col("reads")).alias("share"),
        (common * F.lit(every) / (F.col("reads") * F.col("related_reads"))).alias("lift"),
    )


# Reference SQL (DuckDB) over the raw tables: every view against every post.
RELATED_POSTS_SQL = with_ctes(
    {
        "views": """
          SELECT DISTINCT user_pseudo_id, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS session,
                 string_split(regexp_extract(list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value,
                              '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1), '/') AS segments
          FROM web_events WHERE event_name = 'page_view'""",
        "posts": STAGE_BLOG_POSTS_CTE,
        "read": """
          SELECT DISTINCT (user_pseudo_id, session) AS visit, post_id FROM views JOIN posts ON list_contains(segments, slug)
          WHERE slug <> '' AND user_pseudo_id IS NOT NULL AND session IS NOT NULL""",
        "reads": "SELECT post_id, count(*) AS n FROM read GROUP BY post_id",
        "pairs": """
          SELECT a.post_id, b.post_id AS related_post_id, count(*) AS common_visits
          FROM read a JOIN read b ON a.visit = b.visit AND a.post_id <> b.post_id GROUP BY ALL""",
    },
    """SELECT p.post_id, related_post_id, common_visits, common_visits / a.n AS share,
              common_visits / a.n / (b.n / (SELECT count(DISTINCT visit) FROM read)) AS lift
       FROM pairs p JOIN reads a ON p.post_id = a.post_id JOIN reads b ON related_post_id = b.post_id""",
)
