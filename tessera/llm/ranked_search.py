"""Ranked lexical search: the best documents for every item of a query set.

The search terms are dealt to a few owners, the rarest terms first. Documents lie in segments of
some thousands, each with inverted lists of the search terms. A bundle for each segment carries the
items' accumulators, sparse sums of integer contributions per document, from owner to owner. At each
stop it meets the segment's lists of that owner's terms, whose contributions are added. Between two
stops, documents go that can't reach an item's best any more, even with all that later owners could add.
After the last owner, the best documents of every item are selected.

Terms are told apart by 64-bit fingerprints.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tessera.llm.text import LOWER, blocks, byte_values, flat, ranges, span_codes, word_spans
from tessera.session import materialize

#: Bytes between terms: all of ASCII but letters and digits.
GAPS = np.arange(256) < 128
GAPS[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False
#: Documents and distinct search terms of them that a segment holds at most; a single document may have more.
SEGMENT_DOCS, SEGMENT_POSTINGS = 8192, 4_000_000
#: Items and distinct terms of items that are searched for together; a single item may have more.
BLOCK_ITEMS, BLOCK_TERMS = 1000, 200_000
#: No occurrence of a term, however often, adds this much to a document, times the term's weight.
CEILING = 1_000_000
INDEX = "segment long, term int, docs binary, counts binary, ids array<long>, lengths binary"
BUNDLE = "segment long, ids array<long>, lengths binary, places binary, scores binary"


def term_codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint of every term of a text column, and the index of each row's first term."""
    data, rows = flat(column)
    data = LOWER[data]
    starts, ends, first = word_spans(data, rows, gaps=GAPS)
    return span_codes(byte_values(data), starts, ends), first


def item_terms(items: DataFrame) -> DataFrame:
    """Every item once (``item_id``) with the fingerprints of its distinct terms; texts of one id are one item."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            codes, first = term_codes(block["text"])
            yield pa.record_batch({"item_id": block["item_id"], "terms": pa.ListArray.from_arrays(first.astype(np.int32), codes.view(np.int64))})

    rows = items.selectExpr("cast(item_id as long) item_id", "cast(text as string) text").mapInArrow(read, "item_id long, terms array<long>")
    return rows.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).where(F.size("terms") > 0)


def item_blocks(items: Iterable[Row]) -> Iterator[list[Row]]:
    """The items in blocks of bounded size."""
    block, terms = [], 0
    for item in items:
        if block and (len(block) == BLOCK_ITEMS or terms + len(item.terms) > BLOCK_TERMS):
            yield block
            block, terms = [], 0
        block.append(item)
        terms += len(item.terms)
    if block:
        yield block


@dataclass
class Search:
    """A block of items, and what is known of their terms."""

    codes: np.ndarray  # sorted fingerprints of all terms
    members: list[np.ndarray]  # the items that hold each term
    items: int
    top: int
    saturation: tuple[int, int]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    length_unit: tuple[int, int] = (0, 1)  # documents and terms of the whole table
    floors: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))  # what an item's best documents have at least
    rest: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))  # what later owners can add to an item at most


def _index(codes: np.ndarray):
    """Segments of documents: one row per search term with its documents and counts, and one with the documents' ids and lengths."""

    def segment_rows(number: int, parts: list[tuple]) -> pa.RecordBatch:
        before = np.cumsum([0, *(len(p[0]) for p in parts)])
        terms = np.concatenate([p[2] for p in parts])
        docs = np.concatenate([p[3] + b for p, b in zip(parts, before, strict=False)]).astype(np.int32)
        counts = np.concatenate([p[4] for p in parts]).astype(np.int32)
        order = np.argsort(terms, kind="stable")
        found, starts = np.unique(terms[order], return_index=True)
        slices = lambda values: [x.tobytes() for x in np.split(values[order], starts[1:])] if len(found) else []
        lengths = np.concatenate([p[1] for p in parts])
        ids = pa.concat_arrays([p[0] for p in parts])
        return pa.record_batch(
            {
                "segment": np.full(len(found) + 1, number),
                "term": pa.array([*found.tolist(), None], pa.int32()),
                "docs": pa.array([*slices(docs), None], pa.binary()),
                "counts": pa.array([*slices(counts), None], pa.binary()),
                "ids": pa.array([None] * len(found) + [ids.to_pylist()], pa.list_(pa.int64())),
                "lengths": pa.array([None] * len(found) + [lengths.tobytes()], pa.binary()),
            }
        )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        parts, docs, postings = [], 0, 0
        for block in blocks(batches):
            words, first = term_codes(block["text"])
            place = np.searchsorted(codes, words)
            place[place == len(codes)] = 0
            sought = np.flatnonzero(codes[place] == words)
            lengths = np.diff(first)
            keys = np.repeat(np.arange(len(lengths)), lengths)[sought] * len(codes) + place[sought]
            keys, counts = np.unique(keys, return_counts=True)
            if parts and (docs + len(lengths) > SEGMENT_DOCS or postings + len(keys) > SEGMENT_POSTINGS):
                yield segment_rows(number, parts)
                number, parts, docs, postings = number + 1, [], 0, 0
            parts.append((block["doc_id"], lengths, keys % len(codes), keys // len(codes), counts))
            docs, postings = docs + len(lengths), postings + len(keys)
        if parts:
            yield segment_rows(number, parts)

    return read


def _numbers(cell: pa.Scalar, kind: str) -> np.ndarray:
    return np.frombuffer(cell.as_py() or b"", kind)


def _add_owner(search: Search):
    """Add the contributions of one owner's terms to a segment's bundle."""

    def add(bundle: pa.Table, lists: pa.Table) -> pa.Table:
        lengths = _numbers(bundle["lengths"][0], "i8")
        sums = np.zeros((search.items, len(lengths)), np.int64)
        sums.ravel()[_numbers(bundle["places"][0], "i4")] = _numbers(bundle["scores"][0], "i8")
        docs, terms = search.length_unit
        short, long = search.saturation
        damping = 8 * (short + (long * lengths * docs) // terms)
        for row in range(lists.num_rows):
            term = lists["term"][row].as_py()
            at, count = _numbers(lists["docs"][row], "i4"), _numbers(lists["counts"][row], "i4").astype(np.int64)
            share = search.weights[term] * (1_000_000_000 * count // (1000 * count + damping[at]))
            for item in search.members[term]:
                sums[item, at] += share
        floors = search.floors
        if len(lengths) >= search.top:
            floors = np.maximum(floors, np.partition(sums, -search.top, axis=1)[:, -search.top])
        places = np.flatnonzero((sums > 0) & (sums + search.rest[:, None] >= floors[:, None])).astype(np.int32)
        out = {"places": pa.array([places.tobytes()]), "scores": pa.array([sums.ravel()[places].tobytes()])}
        return pa.table({c: bundle[c] for c in ("segment", "ids", "lengths")} | out)

    return add


def _select(top: int):
    """The best documents of every item among a task's bundles; equal scores by doc_id, one without an id last."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            for row in range(batch.num_rows):
                places, ids = _numbers(batch["places"][row], "i4"), batch["ids"][row].values
                ids = pc.fill_null(ids, np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
                new = (places // max(len(ids), 1), _numbers(batch["scores"][row], "i8"), ids[places % max(len(ids), 1)])
                item, score, doc = (np.concatenate(pair) for pair in zip(best, new, strict=True))
                order = np.lexsort((doc, -score, item))
                starts = np.flatnonzero(np.diff(item[order], prepend=-1))
                place = ranges(np.zeros(len(starts), np.int64), np.diff(starts, append=len(order)))
                best = [x[order][place < top] for x in (item, score, doc)]
        docs = pa.array(best[2], mask=best[2] == np.iinfo(np.int64).max)
        yield pa.record_batch({"item": best[0].astype(np.int32), "doc_id": docs, "score": best[1]})

    return select


def _best(bundles: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    found = bundles.select("ids", "places", "scores").mapInArrow(_select(top), "item int, doc_id long, score long")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _search_block(docs: DataFrame, block: list[Row], top: int, owners: int, length_share: int) -> DataFrame:
    """The best documents of a block of items: ``item_id``, ``rank``, ``doc_id``, ``score``."""
    spark = docs.sparkSession
    terms = np.concatenate([np.array(i.terms, np.int64).view(np.uint64) for i in block])
    codes, which = np.unique(terms, return_inverse=True)
    holder = np.repeat(np.arange(len(block)), [len(i.terms) for i in block])
    order = np.argsort(which, kind="stable")
    members = np.split(holder[order], np.cumsum(np.bincount(which))[:-1])
    search = Search(codes, members, len(block), top, (100 - length_share, length_share))

    index = materialize(docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(_index(codes), INDEX))
    # Both collected tables are as long as the block has terms, or a single row.
    found = index.where("term is not null").groupBy("term").agg(F.sum(F.length("docs") / 4).cast("long").alias("n")).collect()
    read = _lengths(index).first()
    n_docs, search.length_unit = read.docs or 0, (read.docs or 0, max(read.terms or 0, 1))
    frequency = np.zeros(len(codes), np.int64)
    for row in found:
        frequency[row.term] = row.n
    search.weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * f + 1))) for f in frequency.tolist()], np.int64)
    # Owners get equal shares of the lists, the rarest terms first.
    rare = np.argsort(frequency, kind="stable")
    owner = np.empty(len(codes), np.int64)
    share = np.cumsum(frequency[rare]) - frequency[rare]
    owner[rare] = share * owners // max(int(frequency.sum()), 1)
    owned = spark.createDataFrame(list(enumerate(owner.tolist())), "term int, owner int")
    lists = index.where("term is not null").join(F.broadcast(owned), "term").select(F.col("segment").alias("lies_in"), "term", "docs", "counts", "owner")

    search.floors = np.zeros(len(block), np.int64)
    bundles = index.where("term is null").selectExpr("segment", "ids", "lengths", "cast(null as binary) places", "cast(null as binary) scores")
    for number in range(owners):
        later = search.weights * CEILING * (owner > number)
        search.rest = np.bincount(holder, later[which], len(block)).astype(np.int64)
        here = lists.where(F.col("owner") == number).drop("owner")
        bundles = materialize(bundles.groupBy("segment").cogroup(here.groupBy("lies_in")).applyInArrow(_add_owner(search), BUNDLE))
        if number < owners - 1:
            for row in _best(bundles, top).where(F.col("rank") == top).collect():  # a row per item of the block
                search.floors[row["item"]] = row.score
    names = spark.createDataFrame([(n, i.item_id) for n, i in enumerate(block)], "item int, item_id long")
    return _best(bundles, top).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def _lengths(index: DataFrame) -> DataFrame:
    """Documents with a term, and all terms with repeats."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.frombuffer(b"".join(batch["lengths"].to_pylist()), "i8")
            yield pa.record_batch({"docs": [int((lengths > 0).sum())], "terms": [int(lengths.sum())]})

    return index.where("term is null").select("lengths").mapInArrow(count, "docs long, terms long").agg(F.sum("docs").alias("docs"), F.sum("terms").alias("terms"))


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10, owners: int = 4, length_share: int = 90) -> DataFrame:
    """The ``top`` documents for every item, among all of ``docs`` (``doc_id``, ``text``).

    Terms are runs of letters and digits, only A-Z lower-cased. With N documents that have a term, L terms in
    them, and df documents with a given term, the term weighs w = floor(1000 ln((2N + 2) / (2df + 1))). Where
    it stands tf times in a document of n terms, it adds w * (10**9 tf div (1000 tf + 8m)), with
    m = 100 - length_share + length_share * n * N div L.

    Columns: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``. Only scores above 0 count, and equal ones go by
    doc_id, documents without one last. Rows of documents are ranked each, also repeated ones. Items that share an
    id are one item. Null and empty texts have no terms. Other columns are ignored.
    """
    found = [materialize(_search_block(docs, block, top, owners, length_share)) for block in item_blocks(item_terms(items).toLocalIterator())]
    out = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for part in found:
        out = out.union(part)
    return out
