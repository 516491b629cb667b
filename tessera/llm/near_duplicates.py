"""Near-duplicate documents: an exact Jaccard join on word shingles by T-occurrence search.

1. Every document becomes its set of distinct word shingles. Documents with
   equal sets form a class, of which one member goes on.
2. MinHash bands tell which classes can be linked at all. They only bring
   candidates together: each connected region of shared bands becomes one unit of
   work. Two sets at the threshold share no band with a chance under 1e-9.
3. Within a region, inverted lists are searched for all partners that reach the
   required overlap (DivideSkip): short lists are merged and counted, long
   lists are probed by binary search for the few that can still reach it. Links are
   decided on the full sets.

A region with more than ``block`` shingles is searched as pairs of blocks, so no task holds
more than two blocks of a region, whatever the number and length of its texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import smallest_reachable
from tessera.llm.text import blocks, mix, ranges, span_codes, word_codes
from tessera.session import materialize

BANDS, ROWS = 40, 4
_SEEDS = np.random.default_rng(7).integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)
#: A list longer than this is probed, not merged, as far as the threshold allows.
LONG_LIST = 64


def shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle fingerprints of every text, one after another, and where each text's set begins.

    A text with fewer words than ``size`` has its whole word sequence as the only shingle.
    """
    codes, first = word_codes(column, lower=True)
    words = np.diff(first)
    count = np.where(words >= size, words - size + 1, np.minimum(words, 1))
    starts = ranges(first[:-1], count)
    text = np.repeat(np.arange(len(words)), count)
    found = span_codes(codes, starts, starts + np.minimum(size, words)[text])
    order = np.argsort(found)
    order = order[np.argsort(text[order], kind="stable")]
    found, text = found[order], text[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    return found[new], np.searchsorted(text[new], np.arange(len(words) + 1))


def _sketches(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found, first = shingles(block["text"], size)
            count = np.diff(first)
            some = count > 0
            begins = first[:-1][some]
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(found + np.uint64(77)))])
            set_code = sums[first[1:]] - sums[first[:-1]]
            bands = np.zeros((len(count), BANDS), np.uint64)
            if some.any():
                for band in range(BANDS):
                    code = np.full(len(begins), band, np.uint64)
                    for seed in _SEEDS[band * ROWS : band * ROWS + ROWS]:
                        code = mix(code * np.uint64(31) + np.minimum.reduceat(found * seed, begins))
                    bands[some, band] = code
            flat = pa.array(bands.ravel().view(np.int64))
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_shingles": count,
                    "set_code": set_code.view(np.int64),
                    "bands": pa.ListArray.from_arrays(np.arange(len(count) + 1, dtype=np.int32) * BANDS, flat),
                }
            )

    return sketch


class Links:
    """Union-find over the sets of one region."""

    def __init__(self, count: int):
        self.parent = np.arange(count)
        self.size = np.ones(count, np.int64)

    def root(self, x: int) -> int:
        parent = self.parent
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return int(x)

    def join(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        if a != b:
            if self.size[a] < self.size[b]:
                a, b = b, a
            self.parent[b] = a
            self.size[a] += self.size[b]


def linked_sets(found: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """For every set, a member of its component under Jaccard similarity of at least ``percent`` / 100.

    Sets are asked for their partners one by one, and members of the largest
    component last: a link between two components has an end outside the largest
    one, so the search ends when only its members are left. Those passed over are asked
    after all if another component outgrows theirs. Of thousands of near copies, one or a few are asked.
    """
    count, sizes = len(first) - 1, np.diff(first)
    owner = np.repeat(np.arange(count), sizes)
    order = np.argsort(found, kind="stable")
    tokens, holders = found[order], owner[order]
    begins = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]]))
    lengths = np.diff(np.append(begins, len(tokens)))
    token = np.empty(len(found), np.int64)
    token[order] = np.repeat(np.arange(len(begins)), lengths)
    links = Links(count)
    largest, waiting = 0, list(range(count))
    while any(links.root(i) != links.root(largest) or links.size[links.root(i)] == 1 for i in waiting):
        skipped = []
        for ask in waiting:
            if links.root(ask) == links.root(largest) and links.size[links.root(ask)] > 1:
                skipped.append(ask)
                continue
            own = token[first[ask] : first[ask + 1]]
            need = -(-percent * len(own) // 100)
            by_length = own[np.argsort(lengths[own], kind="stable")]
            long = min(need - 1, int((lengths[by_length] > LONG_LIST).sum()))
            short, rest = by_length[: len(own) - long], by_length[len(own) - long :]
            near, overlap = np.unique(holders[ranges(begins[short], lengths[short])], return_counts=True)
            keep = (overlap >= need - long) & (near != ask) & (100 * sizes[near] >= percent * len(own)) & (100 * len(own) >= percent * sizes[near])
            near, overlap = near[keep], overlap[keep]
            for left, t in zip(range(long - 1, -1, -1), rest, strict=True):
                if not len(near):
                    break
                inverted = holders[begins[t] : begins[t] + lengths[t]]
                at = np.minimum(np.searchsorted(inverted, near), len(inverted) - 1)
                overlap = overlap + (inverted[at] == near)
                keep = overlap >= need - left
                near, overlap = near[keep], overlap[keep]
            for other in near[100 * overlap >= percent * (len(own) + sizes[near] - overlap)]:
                links.join(ask, int(other))
            if links.size[links.root(ask)] > links.size[links.root(largest)]:
                largest = ask
        waiting = skipped
    return np.array([links.root(i) for i in range(count)], np.int64)


def _search(size: int, percent: int, budget: int = 8 << 20):
    """Search the regions of a partition sorted by region; small regions are gathered up to ``budget`` bytes of text."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        text_bytes = 0

        def links() -> Iterator[pa.RecordBatch]:
            found, counts = [], []
            for block in blocks(iter(held)):
                some, begins = shingles(block["text"], size)
                found.append(some)
                counts.append(np.diff(begins))
            first = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
            ids = np.concatenate([x["doc_id"].to_numpy() for x in held])
            member = ids[linked_sets(np.concatenate(found), first, percent)]
            yield pa.record_batch({"a": ids[member != ids], "b": member[member != ids]})

        for batch in batches:
            region = batch["region"].to_numpy()
            last = held[-1]["region"][-1].as_py() if held else None
            cuts = np.flatnonzero(np.concatenate([[last is not None and region[0] != last], region[1:] != region[:-1]]))
            at = 0
            for cut in [*cuts.tolist(), len(region)]:
                if cut > at:
                    held.append(batch.slice(at, cut - at))
                    text_bytes += held[-1]["text"].nbytes
                if cut < len(region) and text_bytes > budget:
                    yield from links()
                    held, text_bytes = [], 0
                at = cut
        if held:
            yield from links()

    return search


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, block: int = 5_000_000) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents link when ``100 * |intersection| >= percent * |union|`` of their sets
    of distinct ``size``-word shingles (A-Z in lower case). ``component_id`` is the
    smallest doc_id reachable by links, the document itself included.

    A null or empty text has no shingles and links with nothing. A null doc_id
    is kept, has no component and links with nothing. Repeated rows stay and get equal results.
    Other columns are ignored.
    """
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    sketches = materialize(docs.mapInArrow(_sketches(size), "doc_id long, n_shingles long, set_code long, bands array<long>"))
    sets = ["set_code", "n_shingles"]
    known = sketches.where("doc_id is not null and n_shingles > 0")
    classes = known.groupBy(*sets).agg(F.min("doc_id").alias("a"))
    heads = known.join(classes.select("a"), F.col("doc_id") == F.col("a"), "left_semi")
    bands = heads.select("doc_id", F.explode("bands").alias("band"))
    groups = bands.groupBy("band").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("c")).where("b < c")
    near = bands.join(groups, "band").where("doc_id > b").select(F.col("doc_id").alias("a"), "b").distinct()
    regions = materialize(smallest_reachable(near))
    sizes = regions.join(heads.select("doc_id", "n_shingles").dropDuplicates(["doc_id"]), F.col("node") == F.col("doc_id"))
    blocked = sizes.groupBy("component").agg(F.least(F.ceil(F.sum("n_shingles") / block), F.count("*")).cast("long").alias("n"))
    # Blocks i and j of a region meet under one key; most regions are a single block.
    placed = (
        regions.join(blocked, "component")
        .withColumn("own", F.pmod(F.xxhash64("node"), "n"))
        .select("node", "component", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("other"))
        .select("node", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("region"))
    )
    links = (
        docs.join(placed, F.col("doc_id") == F.col("node"))
        .select("doc_id", "text", "region")
        .dropDuplicates(["doc_id", "region"])
        .repartition("region")
        .sortWithinPartitions("region")
        .mapInArrow(_search(size, percent), "a long, b long")
    )
    roots = smallest_reachable(materialize(links)).withColumnRenamed("component", "root")
    classes = classes.join(roots, F.col("a") == F.col("node"), "left").select(*sets, F.coalesce("root", "a").alias("component_id"))
    return sketches.join(classes, sets, "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
