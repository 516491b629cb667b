"""Remove lines that recur on many sites, keeping the first of each.

A line's spread is the number of distinct sites that hold it. HyperLogLog sketches
of the sites, one per line hash, are merged by aggregation, so neither a frequent
line nor a large site gathers in one task. Lines whose estimate lies near the
threshold get an exact distinct count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize

#: Sketch size (log2 of its registers) and the relative margin within which its estimate decides nothing.
SKETCH_BITS, MARGIN = 12, 0.1


def _texts(docs: DataFrame) -> DataFrame:
    """Every row whole, with what identifies its text: rows that share a doc_id may differ."""
    text = F.col("text").cast("string")
    return docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"), "source")


def _lines(texts: DataFrame) -> DataFrame:
    """Every line that has a word: 128-bit hash of the line without outer spaces, its site, document and place."""
    known = texts.where("doc_id is not null and text is not null")
    place = F.struct("doc_id", "line_no", "text_hash").alias("place")
    lines = known.select("doc_id", "text_hash", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("site"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    line = F.trim(F.translate("line", "\t\r\f\x0b", "    "))
    return lines.select("site", place, line.alias("line")).where("line <> ''").select(
        "site", "place", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2")
    )


def spread_lines(lines: DataFrame, sites: int = 10) -> DataFrame:
    """Lines found on at least ``sites`` distinct sites, as ``h1``, ``h2`` and the ``first`` of their places."""
    sketches = lines.groupBy("h1", "h2").agg(
        F.hll_sketch_agg("site", SKETCH_BITS).alias("sketch"), F.min("place").alias("first"), F.count("*").alias("n")
    )
    # A line with fewer occurrences than `sites` can't reach them.
    spread = materialize(sketches.where(F.col("n") >= sites).select("h1", "h2", "first", F.hll_sketch_estimate("sketch").alias("n_sites")).where(F.col("n_sites") >= sites * (1 - MARGIN)))
    near = spread.where(F.col("n_sites") <= sites * (1 + MARGIN))
    exact = lines.join(near.select("h1", "h2"), ["h1", "h2"], "left_semi").select("h1", "h2", "site").distinct().groupBy("h1", "h2").count()
    sure = spread.where(F.col("n_sites") > sites * (1 + MARGIN))
    return sure.unionByName(near.join(exact.where(F.col("count") >= sites).select("h1", "h2"), ["h1", "h2"], "left_semi")).select("h1", "h2", "first")


def remove_spread_lines(docs: DataFrame, sites: int = 10) -> DataFrame:
    """All rows and columns of ``docs`` with ``text`` freed of cross-site lines, plus ``n_removed_lines``.

    A line counts as removed where it stands on at least ``sites`` distinct values
    of ``source``, except at its first place (smallest doc_id, then line). Lines are compared
    without outer white space, and lines without a word are never removed.

    A null text stays null, a null source is a site of its own, rows with a null
    doc_id stay as they are. Rows that share a doc_id are judged by their own texts, and equal
    ones alike. A column named ``n_removed_lines`` is replaced, all others are kept.
    """
    texts = _texts(docs)
    lines = _lines(texts)
    spread = materialize(spread_lines(lines, sites))
    places = lines.join(spread, ["h1", "h2"]).where(F.col("place") != F.col("first")).select("place.*")
    drops = places.groupBy("doc_id", "text_hash").agg(F.collect_set("line_no").alias("drop"))
    joined = texts.join(drops, ["doc_id", "text_hash"], "left")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("drop", i)), "\n")
    freed = F.when(F.col("drop").isNull(), F.col("text")).otherwise(kept).alias("text")
    columns = [freed if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "n_removed_lines"]
    return joined.select(*columns, F.coalesce(F.size("drop"), F.lit(0)).alias("n_removed_lines"))
