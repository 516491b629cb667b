"""Find every long window of a corpus that also occurs earlier.

The search serves windows of bytes and of words alike:

1. Every window has an anchor, its smallest short gram by fingerprint. Equal windows
   have equal anchors. Neighbouring windows with one anchor form a context.
2. Contexts meet by anchor. Of equal contexts only the first matters further; the others
   are repeats from end to end. An anchor whose contexts are all equal is done with.
3. What remains are the borders of repeated passages. Their contents are fetched,
   gathered by anchor and given to a solver that finds equal windows among them.

Equal contexts are merged within each map task first, so a passage with any
number of copies sends few rows to its anchor. An anchor with more than ``crowd``
different contexts isn't gathered at all: its windows are compared by
128-bit fingerprint with an ordinary aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import blocks, byte_values, flat, mix, ranges, span_codes, window_starts, word_codes
from tessera.session import materialize

_PLACE = np.uint64((1 << 28) - 1)
#: Text that a task looks at before it merges equal contexts, and contents that a solver gets at once.
MERGE_BYTES, SOLVE_BYTES = 8 << 20, 1 << 20
FOUND = "kind int, anchor long, context long, doc_id long, start int, windows int"
OPEN, REPEAT = 0, 1


@dataclass(frozen=True)
class Unit:
    """What texts are made of, how long a window is and what its anchor takes.

    ``within``: whether a window may repeat an earlier one of its own document.
    """

    words: bool
    window: int
    gram: int
    within: bool

    def items(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return word_codes(column) if self.words else flat(column)

    def values(self, items: np.ndarray) -> np.ndarray:
        return items if self.words else byte_values(items)

    def later(self, doc: np.ndarray, start: np.ndarray, first_doc: np.ndarray, first_start: np.ndarray) -> np.ndarray:
        """Whether an occurrence counts as a repeat of the first one."""
        return (doc > first_doc) | ((doc == first_doc) & (start > first_start) & self.within)


#: Takes the unit, the items of several contexts laid end to end, where each context begins, and the first items
#: of all windows in question; returns a number for each window that is shared by equal windows only.
Solver = Callable[[Unit, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def contexts(unit: Unit, items: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor and content fingerprint of every context, its first window and its number of windows."""
    values = unit.values(items)
    starts = window_starts(first, unit.window)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return none, none, none, none
    grams = np.arange(len(values) - unit.gram + 1)
    codes = span_codes(values, grams, grams + unit.gram)
    least = (codes & ~_PLACE) | grams.astype(np.uint64)
    reach, span = unit.window - unit.gram + 1, 1
    while span * 2 <= reach:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    anchor = (np.minimum(least[starts], least[starts + reach - span]) & _PLACE).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(starts) != 1)]))
    begins, windows = starts[new], np.diff(np.append(new, len(starts)))
    anchor = anchor[new]
    content = span_codes(values, begins, begins + windows + unit.window - 1)
    content = mix(content + (anchor - begins).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + windows.astype(np.uint64))
    return codes[anchor].view(np.int64), content.view(np.int64), begins, windows


def _merged(unit: Unit, parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Contexts of one task's texts; of equal ones all but the first are repeats already."""
    anchor, content, doc, start, windows = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.lexsort((start, doc, content, anchor))
    anchor, content, doc, start, windows = (x[order] for x in (anchor, content, doc, start, windows))
    new = np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(content) != 0)])[: len(anchor)]
    head = np.maximum.accumulate(np.where(new, np.arange(len(anchor)), 0))
    kind = unit.later(doc, start, doc[head], start[head]).astype(np.int32)
    # Repeats only pass through the shuffle: they go by their document.
    anchor = np.where(kind == REPEAT, mix(doc.astype(np.uint64)).view(np.int64), anchor)
    return pa.record_batch({"kind": kind, "anchor": anchor, "context": content, "doc_id": doc, "start": start.astype(np.int32), "windows": windows.astype(np.int32)})


def _find(unit: Unit):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for block in blocks(batches):
            items, first = unit.items(block["text"])
            anchor, content, begins, windows = contexts(unit, items, first)
            row = np.searchsorted(first, begins, "right") - 1
            parts.append((anchor, content, block["doc_id"].to_numpy()[row], begins - first[row], windows))
            size += block["text"].nbytes
            if size >= MERGE_BYTES:
                yield _merged(unit, parts)
                parts, size = [], 0
        if parts:
            yield _merged(unit, parts)

    return find


def _resolve(unit: Unit):
    """Over rows sorted by anchor, context, document and start: pass on repeats, and the contexts of anchors that have several."""

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] | None = None  # of the last anchor: what the next batch may still turn out to need
        given = False  # whether that was passed on already and only serves comparison
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = {k: batch[k].to_numpy() for k in batch.schema.names}
            before = len(held["kind"]) if held else 0
            if held:
                rows = {k: np.concatenate([held[k], rows[k]]) for k in rows}
            kind, anchor, doc, start = rows["kind"], rows["anchor"], rows["doc_id"], rows["start"]
            new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])
            new = new_anchor | np.concatenate([[True], rows["context"][1:] != rows["context"][:-1]]) | (kind == REPEAT)
            head = np.maximum.accumulate(np.where(new, np.arange(len(kind)), 0))
            repeat = (kind == REPEAT) | unit.later(doc, start, doc[head], start[head])
            group = np.cumsum(new_anchor) - 1
            several = np.bincount(group[new & ~repeat], minlength=group[-1] + 1) > 1
            several[0] |= given
            give = repeat | several[group]
            if given:
                give[:before] = False
            rows["kind"] = np.where(repeat, REPEAT, OPEN).astype(np.int32)
            yield pa.record_batch({k: v[give] for k, v in rows.items()})
            given = bool(several[-1])
            keep = head[-1:] if given else np.flatnonzero((group == group[-1]) & ~repeat)
            held = {k: v[keep] for k, v in rows.items()} if len(keep) else None
            given = given and held is not None

    return resolve


def _fetch(unit: Unit, by_window: bool):
    """Contents of the contexts of every document, or two fingerprints of each of their windows."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            items, first = unit.items(block["text"])
            counts = block["starts"].value_lengths().to_numpy()
            row = np.repeat(np.arange(block.num_rows), counts)
            anchor, start, windows = (block[k].flatten().to_numpy() for k in ("anchors", "starts", "windows"))
            doc, begins = block["doc_id"].to_numpy()[row], first[row] + start
            if by_window:
                values = unit.values(items)
                at = ranges(begins, windows)
                one = span_codes(values, at, at + unit.window).view(np.int64)
                two = span_codes(mix(values + np.uint64(1)), at, at + unit.window).view(np.int64)
                doc, start = np.repeat(doc, windows), ranges(start.astype(np.int64), windows).astype(np.int32)
                yield pa.record_batch({"one": one, "two": two, "doc_id": doc, "start": start})
                continue
            lengths = windows + unit.window - 1
            data = np.ascontiguousarray(items[ranges(begins, lengths)])
            offsets = (np.concatenate([[0], np.cumsum(lengths)]) * items.itemsize).astype(np.int32)
            content = pa.BinaryArray.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
            yield pa.record_batch({"anchor": anchor, "doc_id": doc, "start": start, "windows": windows, "content": content})

    return fetch


def _solve(unit: Unit, solver: Solver):
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0

        def solved() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).combine_chunks()
            data, first = flat(rows["content"].chunk(0))
            items = data.view(np.uint64) if unit.words else data
            doc, start, windows = (rows[k].to_numpy() for k in ("doc_id", "start", "windows"))
            first = first // items.itemsize
            at = ranges(first[:-1], windows)
            row = np.repeat(np.arange(len(doc)), windows)
            place = start[row] + at - first[row]
            group = solver(unit, items, first, at)
            order = np.lexsort((place, doc[row], group))
            group, row, place = group[order], row[order], place[order]
            new = np.concatenate([[True], group[1:] != group[:-1]])
            head = np.maximum.accumulate(np.where(new, np.arange(len(group)), 0))
            repeat = unit.later(doc[row], place, doc[row[head]], place[head])
            row, place = row[repeat], place[repeat]
            order = np.lexsort((place, row))
            row, place = row[order], place[order]
            new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (np.diff(place) != 1)])[: len(row)])
            return pa.record_batch({"doc_id": doc[row[new]], "start": place[new].astype(np.int32), "windows": np.diff(np.append(new, len(row))).astype(np.int32)})

        for batch in batches:
            anchor = batch["anchor"].to_numpy()
            if not len(anchor):
                continue
            last = held[-1]["anchor"][-1].as_py() if held else None
            cuts = np.flatnonzero(np.concatenate([[last is not None and anchor[0] != last], anchor[1:] != anchor[:-1]]))
            at = 0
            for cut in cuts.tolist():
                if size + (cut - at) * 2 * unit.window * (8 if unit.words else 1) > SOLVE_BYTES:
                    if cut > at:
                        held.append(batch.slice(at, cut - at))
                    yield solved()
                    held, size, at = [], 0, cut
            if len(anchor) > at:
                held.append(batch.slice(at))
                size += (len(anchor) - at) * 2 * unit.window * (8 if unit.words else 1)
        if held:
            yield solved()

    return solve


def repeated_spans(docs: DataFrame, unit: Unit, solver: Solver, crowd: int = 200_000) -> DataFrame:
    """For every document with repeats: ``doc_id`` and ``spans``, a list of (start, end) in items, in no order.

    Together the spans cover exactly the items that lie in a window which also occurs
    earlier. ``docs`` has ``doc_id`` (long) and ``text``; rows where either is null take no part, and
    rows that share a doc_id count as one place, so a repeated row isn't a repeat of itself.
    """
    docs = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    sides = ["anchor", "context", "doc_id", "start"]
    found = docs.mapInArrow(_find(unit), FOUND).repartition("anchor").sortWithinPartitions(*sides)
    found = materialize(found.mapInArrow(_resolve(unit), FOUND))
    opened = found.where(F.col("kind") == OPEN).select("anchor", "doc_id", "start", "windows")
    crowded = materialize(opened.groupBy("anchor").count().where(F.col("count") > crowd).select("anchor"))

    def fetched(some: DataFrame, by_window: bool, schema: str) -> DataFrame:
        lists = some.groupBy(F.col("doc_id").alias("doc")).agg(F.collect_list(F.struct("anchor", "start", "windows")).alias("x"))
        lists = lists.select("doc", F.col("x.anchor").alias("anchors"), F.col("x.start").alias("starts"), F.col("x.windows").alias("windows"))
        return docs.join(lists, F.col("doc_id") == F.col("doc")).drop("doc").mapInArrow(_fetch(unit, by_window), schema)

    spans = "doc_id long, start int, windows int"
    ordinary = opened
    repeats = found.where(F.col("kind") == REPEAT).select("doc_id", "start", "windows")
    if crowded.limit(1).count():
        ordinary = opened.join(crowded, "anchor", "left_anti")
        windows = fetched(opened.join(crowded, "anchor", "left_semi"), True, "one long, two long, doc_id long, start int")
        place = F.struct("doc_id", "start")
        firsts = windows.groupBy("one", "two").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
        later = (place > F.col("first")) if unit.within else (F.col("doc_id") > F.col("first.doc_id"))
        repeats = repeats.union(windows.join(firsts, ["one", "two"]).where(later).select("doc_id", "start", F.lit(1)))
    contents = fetched(ordinary, False, "anchor long, doc_id long, start int, windows int, content binary")
    solved = contents.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_solve(unit, solver), spans)
    span = F.struct("start", (F.col("start") + F.col("windows") + (unit.window - 1)).alias("end"))
    return repeats.union(solved).groupBy("doc_id").agg(F.collect_list(span).alias("spans"))


def with_spans(docs: DataFrame, unit: Unit, solver: Solver, crowd: int) -> DataFrame:
    """``doc_id``, ``text`` and ``spans`` (null: none) of all documents.

    Texts are joined twice, with what is to be looked up in them and with the outcome. Both
    joins take the same rows and columns, so Spark shuffles the texts once. A cast that
    changes nothing would make the two sides differ.
    """
    kinds = dict(docs.dtypes)
    docs = docs.select(*[c if kinds[c] == kind else F.col(c).cast(kind).alias(c) for c, kind in (("doc_id", "bigint"), ("text", "string"))])
    whole = "doc_id is not null and text is not null"
    spans = repeated_spans(docs, unit, solver, crowd).withColumnRenamed("doc_id", "doc")
    cut = docs.where(whole).join(spans, F.col("doc_id") == F.col("doc"), "left").select("doc_id", "text", "spans")
    return cut.union(docs.where(f"not ({whole})").select("doc_id", "text", F.lit(None).cast(cut.schema["spans"].dataType)))


def covered(spans: pa.Array, first: np.ndarray) -> np.ndarray:
    """For items of several rows, laid end to end from ``first``: whether a span of their row covers them."""
    counts = np.nan_to_num(spans.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    row = np.repeat(np.arange(len(spans)), counts)
    both = spans.flatten()
    change = np.zeros(int(first[-1]) + 1, np.int64)
    np.add.at(change, np.minimum(first[row] + both.field(0).to_numpy(), first[row + 1]), 1)
    np.add.at(change, np.minimum(first[row] + both.field(1).to_numpy(), first[row + 1]), -1)
    return np.cumsum(change[:-1]) > 0
