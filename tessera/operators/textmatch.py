"""Matching URLs to slugs without comparing every URL with every slug.

``url contains '/' + slug`` (the slug read as a regular expression) is a
theta join. For slugs that are plain text without ``/`` it is the same as:
some piece that follows a ``/`` starts with the slug. Each distinct path
(and the rare query part holding a ``/``) is cut into its pieces, and the
piece prefixes of the slug lengths become candidate keys that meet the slugs
in an ordinary equi-join. A slug that holds regular-expression characters
or ``/`` is looked up by the fixed text it begins with in the same way, and only
URLs that have this text are tested against the pattern.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters that make a slug a real regular expression rather than text.
REGEX_SPECIAL = r"[\\^$.|?*+()\[\]{}/]"


def _plain(slug):
    return ~F.coalesce(slug.rlike(REGEX_SPECIAL), F.lit(False))


def fixed_start(slug: str) -> F.Column:
    """Text that must follow a ``/`` wherever ``'/' + slug`` matches as a pattern; ``''`` if nothing must.

    It ends before the first special character, and a ``?``, ``*`` or ``{`` also takes the
    character before it. A pattern with alternatives has no text that all of them need.
    """
    s = F.col(slug)
    start = F.regexp_extract(s, r"^[^\\^$.|?*+()\[\]{}/]*", 0)
    optional = F.substr(s, F.length(start) + 1, F.lit(1)).isin("?", "*", "{")
    return F.when(s.contains("|"), "").when(optional, F.substr(start, F.lit(1), F.greatest(F.length(start) - 1, F.lit(0)))).otherwise(start)


def has_patterns(posts: DataFrame, slug: str) -> bool:
    """Whether some slug is more than plain text."""
    return posts.where(F.col(slug).isNotNull() & ~_plain(F.col(slug))).limit(1).count() > 0


def split_patterns(posts: DataFrame, slug: str) -> tuple[DataFrame, DataFrame]:
    """(posts whose slug is plain text, posts whose slug is a pattern)."""
    known = posts.where(F.col(slug).isNotNull())
    return known.where(_plain(F.col(slug))), known.where(~_plain(F.col(slug)))


def without_query(url: str) -> F.Column:
    """The URL up to its first ``?``, or all of it if a ``/`` follows: as much as a plain slug can match."""
    u, q = F.col(url), F.instr(url, "?")
    rest = F.substr(u, q + 1, F.length(u))
    return F.when((q > 0) & ~rest.contains("/"), F.substr(u, F.lit(1), q - 1)).otherwise(u)


def _lengths(posts: DataFrame, slug: str) -> list[int]:
    """Prefix lengths worth trying: at most as many as the longest slug has characters, however many posts there are."""
    return sorted(r[0] for r in posts.select(F.length(slug).alias("n")).distinct().collect() if r[0] is not None)


def _prefix_pairs(texts: DataFrame, col: str, plain_posts: DataFrame, slug: str, lengths: list[int], all_texts: bool = False) -> DataFrame:
    """(text, post) pairs where a piece after a ``/`` in the text starts with the slug.

    With ``all_texts``, an empty slug also meets texts that have no ``/``.
    """
    distinct = texts.select(F.col(col).alias("_s")).where(F.col("_s").isNotNull()).distinct()
    cut = F.slice(F.split("_s", "/"), 2, 1 << 30)
    pieces = distinct.select("_s", F.explode(F.concat(cut, F.array(F.lit(""))) if all_texts else cut).alias("_piece"))
    wanted = F.array(*[F.lit(n) for n in lengths]) if lengths else F.array().cast("array<int>")
    prefixes = pieces.select(
        "_s",
        F.explode(
            F.transform(
                F.filter(wanted, lambda n: n <= F.length(F.col("_piece"))),
                lambda n: F.substr(F.col("_piece"), F.lit(1), n),
            )
        ).alias("_cand"),
    ).distinct()
    return prefixes.join(plain_posts, prefixes["_cand"] == plain_posts[slug], "inner").drop("_cand")


def match_slug_contains(urls: DataFrame, url: str, posts: DataFrame, slug: str) -> DataFrame:
    """Pairs (url row, post row) where ``url`` contains ``'/' + slug`` as a regex.

    Rows of ``urls`` should be distinct (URL groups with a count, say); each
    matching (row, post) pair is returned once. A plain slug holds no ``?``,
    so candidates come from the part before the first ``?`` (distinct
    paths, not distinct URLs with their tracking parameters) and from the
    rare query parts that contain a ``/``.
    """
    plain_posts, regex_posts = split_patterns(posts, slug)
    lengths = _lengths(plain_posts, slug)
    u = F.col(url)
    q = F.instr(u, "?")
    keyed = urls.withColumn("_head", F.when(q > 0, F.substr(u, F.lit(1), q - 1)).otherwise(u)).withColumn(
        "_tail", F.when(q > 0, F.substr(u, q + 1, F.length(u)))
    )
    head_pairs = _prefix_pairs(keyed, "_head", plain_posts, slug, lengths)
    tail_pairs = _prefix_pairs(keyed.where(F.col("_tail").contains("/")), "_tail", plain_posts, slug, lengths)
    by_head = keyed.join(head_pairs, keyed["_head"] == head_pairs["_s"], "inner").drop("_s")
    by_tail = keyed.join(tail_pairs, keyed["_tail"] == tail_pairs["_s"], "inner").drop("_s")
    matched = by_head.unionByName(by_tail)
    # Patterns cost a lookup in whole URLs; posts are a dimension, so asking
    # whether there is one reads one row at most.
    if has_patterns(posts, slug):
        regex_posts = regex_posts.withColumn("_fixed", fixed_start(slug))
        regex_pairs = _prefix_pairs(urls, url, regex_posts, "_fixed", _lengths(regex_posts, "_fixed"), all_texts=True)
        regex_pairs = regex_pairs.where(F.expr(f"_s RLIKE concat('/', `{slug}`)")).drop("_fixed")
        by_regex = keyed.join(regex_pairs, keyed[url] == regex_pairs["_s"], "inner").drop("_s")
        matched = matched.unionByName(by_regex)
    # A post can match a row through its path and its query part: keep one.
    return matched.dropDuplicates().drop("_head", "_tail")


def url_path(url: str) -> F.Column:
    """Path of a URL: after the host, before any ``?`` or ``#``."""
    u = F.col(url)
    with_host = F.regexp_extract(u, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)", 1)
    no_host = F.regexp_extract(u, r"^([^?#]*)", 1)
    return F.when(u.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*://"), with_host).otherwise(no_host)


def match_slug_segment(urls: DataFrame, url: str, posts: DataFrame, slug: str) -> DataFrame:
    """Pairs where a ``/``-separated segment of the URL path equals the slug.

    Segments are found once per distinct path, so tracking parameters that
    make URLs distinct add no work.
    """
    keyed = urls.withColumn("_path", url_path(url))
    paths = keyed.select("_path").where(F.col("_path").isNotNull()).distinct()
    segments = paths.select(F.col("_path").alias("_p"), F.explode(F.array_distinct(F.split("_path", "/"))).alias("_seg"))
    pairs = segments.join(posts, segments["_seg"] == posts[slug], "inner").drop("_seg")
    return keyed.join(pairs, keyed["_path"] == pairs["_p"], "inner").drop("_p", "_path")
