"""Remove passages of words that occur in an earlier document, found with suffix trees.

The suffixes of text that may repeat (see ``repeats``) are split by prefixes, each as long as it takes
for its group to fit in memory. Below each prefix grows a subtree: its nodes
split by the words that follow, and the internal nodes as deep as a window are the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.repeats import Unit, covered, with_spans
from tessera.llm.text import blocks, flat, span_codes, word_spans

RESULT = "doc_id long, n_words long, n_removed long, kept string"
GROUP = 1 << 15


def prefix_groups(items: np.ndarray, starts: np.ndarray, depth: int, size: int = GROUP) -> Iterator[np.ndarray]:
    """Indexes of the suffixes, parted by prefix into groups of about ``size``.

    A prefix grows by one word wherever more suffixes than that share it; rare prefixes go together.
    """
    waiting, bundle, held = [(0, np.arange(len(starts)))], [], 0
    while waiting:
        length, some = waiting.pop()
        if len(some) > size and length < depth:
            words = items[starts[some] + length]
            order = np.argsort(words, kind="stable")
            cuts = np.flatnonzero(words[order][1:] != words[order][:-1]) + 1
            waiting += [(length + 1, x) for x in np.split(some[order], cuts)]
            continue
        bundle.append(some)
        held += len(some)
        if held >= size:
            yield np.concatenate(bundle)
            bundle, held = [], 0
    if held:
        yield np.concatenate(bundle)


def deep_nodes(unit: Unit, items: np.ndarray, first: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Number the windows that begin at ``starts`` by the node of the suffix tree, as deep as a window, that they lie below."""
    node = np.arange(len(starts))  # a suffix without company is a leaf of its own
    for some in prefix_groups(items, starts, unit.window):
        below = np.zeros(len(some), np.int64)
        length, step = 0, 4
        while length < unit.window and len(some):
            until = min(length + step, unit.window)
            words = span_codes(items, starts[some] + length, starts[some] + until)
            order = np.lexsort((words, below))
            some, words, below = some[order], words[order], below[order]
            new = np.concatenate([[True], (words[1:] != words[:-1]) | (below[1:] != below[:-1])])
            below = np.cumsum(new)
            alone = new & np.append(new[1:], True)
            some, below = some[~alone], below[~alone]
            length, step = until, step * 2
        if len(some):
            heads = np.concatenate([[True], below[1:] != below[:-1]])
            node[some] = some[np.maximum.accumulate(np.where(heads, np.arange(len(some)), 0))]
    return node


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        data, rows = flat(block["text"])
        starts, ends, first = word_spans(data, rows)
        gone = covered(block["spans"], first)
        raw = data.tobytes()
        kept = []
        for low, high in zip(first, first[1:], strict=False):
            stay = np.flatnonzero(~gone[low:high]) + low
            kept.append(b" ".join([raw[a:b] for a, b in zip(starts[stay].tolist(), ends[stay].tolist(), strict=True)]).decode())
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[first])
        yield pa.record_batch({"doc_id": block["doc_id"], "n_words": np.diff(first), "n_removed": removed, "kept": pa.array(kept, pa.string())})


def remove_repeated_passages(docs: DataFrame, window: int = 50, gram: int = 8, crowd: int = 200_000) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the other words, joined by single spaces).

    A word is removed when it lies in ``window`` consecutive words that also stand, unchanged, in a document with a
    smaller doc_id. Windows are judged on the input.

    A null text has no words. Rows with a null doc_id are kept whole and make nothing else a
    repeat; rows that share a doc_id count as one document. Other columns are ignored.
    """
    return with_spans(docs, Unit(True, window, gram, False), deep_nodes, crowd).mapInArrow(_cut, RESULT)
