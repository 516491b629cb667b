"""Quality rules: fixed limits, then robust outliers among the documents of a language and source.

Statistics of each text are taken in one pass over its bytes. For each language and
source (or, where these have few documents, each language or the whole table), the minimum covariance determinant finds the centre and shape of the
ordinary documents: starting from medians, each step keeps the ``core`` share of documents
nearest to the last estimate and estimates anew from them, which never raises the determinant. Documents beyond
a chi-square quantile of the squared Mahalanobis distance are rejected.

Steps are grouped aggregations of sums and distance quantiles, so a source of any size
is estimated in parallel; only one small matrix per group is inverted in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import SPACE, blocks, byte_values, flat, mix, span_codes, window_starts, word_spans
from tessera.session import materialize

STATISTICS = "doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[*b"#*$%&|<>"]] = True
#: The vector of a document, and the least spread that each part is taken to have, so that
#: a source of very uniform documents doesn't make every other one an outlier.
FEATURES = {
    "log(1 + n_words)": 0.5,
    "word_chars / n_words": 0.5,
    "sqrt(n_symbols / n_words)": 0.1,
    "sqrt(n_dup_lines / n_words)": 0.05,
    "n_repeat_words / n_words": 0.1,
}
SIZE = len(FEATURES)


def _again(codes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items equal an earlier item of the same row, and which equal any other one."""
    keys = mix(codes + row.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    shared[order[1:]] |= same
    shared[order[:-1]] |= same
    return later, shared


def text_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words, their characters, symbols, repeated lines and repeated words of each text."""
    for block in blocks(batches):
        data, rows = flat(block["text"])
        starts, ends, first = word_spans(data, rows)
        inside = np.concatenate([[0], np.cumsum(~SPACE[data] & ((data & 0xC0) != 0x80))])
        symbols = np.concatenate([[0], np.cumsum(_SYMBOL[data])])
        values = byte_values(data)
        # Lines that hold a word.
        breaks = np.flatnonzero(data == 10)
        line_starts = np.unique(np.concatenate([rows[:-1], breaks + 1]))
        line_starts = line_starts[line_starts < len(data)]
        at = np.searchsorted(breaks, line_starts)
        line_ends = np.minimum(np.append(breaks, len(data))[at], rows[np.searchsorted(rows, line_starts, "right")])
        some = inside[line_ends] > inside[line_starts]
        line_starts, line_ends = line_starts[some], line_ends[some]
        line_row = np.searchsorted(rows, line_starts, "right") - 1
        again, _ = _again(span_codes(values, line_starts, line_ends), line_row)
        # Words in three-word windows that occur twice or more.
        at = window_starts(first, 3)
        words = span_codes(values, starts, ends)
        row = np.repeat(np.arange(len(rows) - 1), np.diff(first))
        _, shared = _again(span_codes(words, at, at + 3), row[at])
        repeated = np.zeros(len(starts) + 2, bool)
        for i in range(3):
            repeated[at[shared] + i] = True
        repeated = np.concatenate([[0], np.cumsum(repeated)])
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"], "lang": block["lang"], "source": block["source"],
                "n_words": np.diff(first), "word_chars": np.diff(inside[rows]), "n_symbols": np.diff(symbols[rows]),
                "n_dup_lines": np.bincount(line_row[again], minlength=len(rows) - 1), "n_repeat_words": np.diff(repeated[first]),
            }
        )


def chi_square_quantile(p: float, freedom: int) -> float:
    """Wilson-Hilferty approximation."""
    part = 2 / (9 * freedom)
    return freedom * (1 - part + NormalDist().inv_cdf(p) * part**0.5) ** 3


def _shapes(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and inverse covariance from each group's sums."""
    least = np.diag(np.square(list(FEATURES.values())))
    for part in rows:
        inverses = []
        for n, centre, products in zip(part["n"], part["centre"], part["products"], strict=True):
            centre = np.array(centre)
            spread = np.zeros((SIZE, SIZE))
            spread[np.triu_indices(SIZE)] = products
            spread = spread + np.triu(spread, 1).T
            inverses.append(np.linalg.inv(spread / n - np.outer(centre, centre) + least).ravel())
        yield part[["scope"]].assign(centre=part["centre"], inverse=inverses)


def _scopes(vectors: DataFrame, least: int) -> DataFrame:
    """For each ``place`` (language and source): the ``scope`` that judges it, and all scopes that it ``feeds``.

    A scope is the beginning of a place: language and source, the language alone, or nothing for
    the whole table. The narrowest one with ``least`` documents judges.
    """
    places = materialize(vectors.groupBy("place").agg(F.count("*").alias("n")))
    within = places.select("place", "n", F.explode(F.expr("transform(sequence(0, 2), i -> slice(place, 1, i))")).alias("scope"))
    large = within.groupBy("scope").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.size("scope") == 0)).select("scope")
    judges = within.join(large, "scope").groupBy("place").agg(F.max_by("scope", F.size("scope")).alias("scope"))
    feeds = within.join(judges.select("scope").distinct(), "scope").groupBy("place").agg(F.collect_list("scope").alias("feeds"))
    return materialize(judges.join(feeds, "place"))


def _distances(vectors: DataFrame, shapes: DataFrame) -> DataFrame:
    off = [F.col("x")[i] - F.col("centre")[i] for i in range(SIZE)]
    distance = sum((off[i] * off[j] * F.col("inverse")[i * SIZE + j] * (1 if i == j else 2) for i in range(SIZE) for j in range(i, SIZE)), F.lit(0.0))
    return vectors.join(shapes, "scope").select(*vectors.columns, distance.alias("distance"))


def _estimate(near: DataFrame) -> DataFrame:
    products = [F.sum(F.col("x")[i] * F.col("x")[j]) for i in range(SIZE) for j in range(i, SIZE)]
    sums = near.groupBy("scope").agg(
        F.count("*").alias("n"), F.array(*[F.avg(F.col("x")[i]) for i in range(SIZE)]).alias("centre"), F.array(*products).alias("products")
    )
    return sums.mapInPandas(_shapes, "scope array<string>, centre array<double>, inverse array<double>")


def judge_documents(docs: DataFrame, core: float = 0.75, steps: int = 4, certainty: float = 0.99999, least: int = 100) -> DataFrame:
    """One row per document with its statistics, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of the words in repeated
    three-word windows. Of the others, a document is rejected when its squared distance
    exceeds the chi-square quantile ``certainty``, distances being scaled so that their median
    is the expected one. A language and source with fewer than ``least`` such documents says too little
    of what is ordinary: they are judged among all documents of their language or, if these are too few as well, of the table.

    Null texts have no words and fail. Null languages and sources form groups of their own.
    Repeated rows and null doc_ids are kept as they are. Other columns are ignored.
    """
    texts = docs.selectExpr("cast(doc_id as long) doc_id", "cast(lang as string) lang", "cast(source as string) source", "cast(text as string) text")
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    vector = F.when(~failed, F.array(*[F.expr(f"double({x})") for x in FEATURES]))
    judged = materialize(texts.mapInArrow(text_statistics, STATISTICS).select("*", failed.alias("base_failed"), vector.alias("x")))
    placed = judged.where("x is not null").withColumn("place", F.array("lang", "source"))
    scopes = _scopes(placed, least)
    vectors = materialize(placed.select("place", "x").join(scopes.select("place", "feeds"), "place").select(F.explode("feeds").alias("scope"), "x"))
    middle = vectors.groupBy("scope").agg(F.array(*[F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in range(SIZE)]).alias("centre"))
    flat_shape = np.diag(1 / np.square(list(FEATURES.values()))).ravel().tolist()
    shapes = materialize(middle.select("scope", "centre", F.array(*map(F.lit, flat_shape)).alias("inverse")))
    for _ in range(steps):
        away = _distances(vectors, shapes)
        limits = away.groupBy("scope").agg(F.percentile_approx("distance", core, 1000).alias("limit"))
        shapes = materialize(_estimate(away.join(limits, "scope").where("distance <= limit").select("scope", "x")))
    medians = _distances(vectors, shapes).groupBy("scope").agg(F.percentile_approx("distance", 0.5, 1000).alias("median"))
    scale = F.greatest(F.col("median") / chi_square_quantile(0.5, SIZE), F.lit(1.0))
    away = _distances(placed.join(scopes.select("place", "scope"), "place"), shapes)
    scaled = away.join(medians, "scope").select(*judged.columns, (F.col("distance") / scale).alias("distance"))
    everything = scaled.unionByName(judged.where("x is null").select("*", F.lit(None).cast("double").alias("distance")))
    ordinary = F.coalesce(F.col("distance") <= chi_square_quantile(certainty, SIZE), F.lit(True))
    return everything.withColumn("kept", ~F.col("base_failed") & ordinary).drop("x")
