"""Remove byte strings that occur earlier in the corpus, found with suffix arrays.

Shards of text that may repeat (see ``repeats``) are sorted by induced sorting. Neighbours in a
suffix array whose common prefix, taken in text order, is as long as a window hold the same string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.repeats import Unit, covered, with_spans
from tessera.llm.suffix_array import equal_ahead, suffix_array
from tessera.llm.text import blocks, flat

RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def equal_windows(unit: Unit, items: np.ndarray, first: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Number the windows that begin at ``starts`` so that equal strings share a number."""
    lengths = np.diff(first)
    context = np.repeat(np.arange(len(lengths)), lengths)
    moved = np.arange(len(items)) + context
    text = np.ones(len(items) + len(lengths) + 1, np.int64)  # a 1 closes each context, a 0 the whole
    text[moved] = items.astype(np.int64) + 2
    text[-1] = 0
    number = np.full(len(text), -1)
    number[moved[starts]] = np.arange(len(starts))
    order = suffix_array(text, 258)
    order = order[number[order] >= 0]
    # Permuted common prefixes: compare each window with its predecessor by place in the text.
    before = np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    places = np.flatnonzero(before >= 0)
    same = np.zeros(len(text), bool)
    same[places] = equal_ahead(np.maximum(text - 2, 0).astype(np.uint8), places, before[places], unit.window)
    group = np.empty(len(starts), np.int64)
    group[number[order]] = np.cumsum(~same[order])
    return group


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        data, rows = flat(block["text"])
        gone = covered(block["spans"], rows)
        total = np.concatenate([[0], np.cumsum(gone)])[rows]
        edge = np.zeros(len(data) + 1, bool)
        edge[rows] = True
        begins = gone & (edge[:-1] | ~np.concatenate([[False], gone[:-1]]))
        offsets = (rows - total).astype(np.int32)
        kept = pa.BinaryArray.from_buffers(pa.binary(), len(rows) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data[~gone])])
        spans = np.diff(np.concatenate([[0], np.cumsum(begins)])[rows])
        yield pa.record_batch({"doc_id": block["doc_id"], "n_bytes": np.diff(rows), "n_removed": np.diff(total), "n_spans": spans, "kept": kept})


def remove_repeated_bytes(docs: DataFrame, window: int = 100, gram: int = 24, crowd: int = 200_000) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept`` (the other bytes).

    A byte is removed when a string of ``window`` bytes covers it that also starts earlier: in a
    document with a smaller doc_id, or before in the same one. Strings may overlap, lie within one text
    and are judged on the input.

    A null text is empty. Rows with a null doc_id are kept whole and
    make nothing else a repeat; rows that share a doc_id count as one document. Other columns are ignored.
    """
    return with_spans(docs, Unit(False, window, gram, True), equal_windows, crowd).mapInArrow(_cut, RESULT)
