"""Turn documents into fill-in-the-middle examples.

A text is cut into prefix, middle and suffix at two ranks among its units: code
points, or whatever a pattern matches. An indexable skip list over the units finds
both cuts. Each link of a lane carries how many units and how many code points it
passes, so descending from the express lanes adds up the exact place of any unit.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import blocks

SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
#: Links of a lane that one link of the lane above spans.
SPAN = 16


class SkipList:
    """Units of a text, reached by rank over lanes of ever longer links."""

    def __init__(self, chars: np.ndarray):
        """``chars`` holds the code points of each unit."""
        lanes = [(np.ones(len(chars), np.int32), chars)]
        while len(lanes[-1][0]) > SPAN:
            starts = np.arange(0, len(lanes[-1][0]), SPAN)
            lanes.append(tuple(np.add.reduceat(widths, starts) for widths in lanes[-1]))
        self.lanes = lanes

    def code_points_before(self, unit: int) -> int:
        """Code points before the unit of this rank; its number of units gives the whole text."""
        link = passed = place = 0
        for units, chars in reversed(self.lanes):
            link *= SPAN
            while link < len(units) and passed + units[link] <= unit:
                passed += int(units[link])
                place += int(chars[link])
                link += 1
        return place


def unit_widths(text: str, unit: re.Pattern | None) -> np.ndarray:
    """Code points of each unit; text that no match covers belongs to the unit before it, or is the first."""
    if unit is None:
        return np.ones(len(text), np.int32)
    return np.diff(np.unique([0, *(m.start() for m in unit.finditer(text)), len(text)])).astype(np.int32)


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20, unit: str | None = None) -> DataFrame:
    """One example per row of ``docs`` (``doc_id``, ``text``).

    Cuts and form follow from a hash of ``seed`` and doc_id, so every run gives the same examples.
    ``plain_percent`` of the texts stay as they are (``plain``), and so do empty ones and those that hold a
    mark. ``suffix_first_percent`` of the others begin with the suffix (``spm``), the rest with the prefix (``psm``).
    ``unit`` is a pattern; cuts fall only before its matches, by default before any code point.

    Columns: ``doc_id``, ``n`` (units), ``form``, ``prefix_chars`` and ``middle_chars`` (code points, null if
    plain), ``output``. A null text counts as empty, a null doc_id hashes as an empty string, repeated rows
    give equal examples, and other columns are ignored.
    """
    pattern = re.compile(unit) if unit else None

    def example(doc_id: int | None, text: str) -> tuple:
        digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        first, second, chance, order = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
        units = SkipList(unit_widths(text, pattern))
        n = len(units.lanes[0][0])
        if not text or any(mark in text for mark in MARKS) or chance % 100 >= 100 - plain_percent:
            return n, "plain", None, None, text
        start, end = (units.code_points_before(rank) for rank in sorted((first % (n + 1), second % (n + 1))))
        prefix, middle, suffix = text[:start], text[start:end], text[end:]
        if order % 100 < suffix_first_percent:
            return n, "spm", start, end - start, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
        return n, "psm", start, end - start, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size=4 << 20):
            rows = [example(i, t or "") for i, t in zip(block["doc_id"].to_pylist(), block["text"].to_pylist(), strict=True)]
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.record_batch([block["doc_id"], *columns], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(convert, SCHEMA)


def restored(output: str = "output", form: str = "form") -> Column:
    """The text an example was made of."""
    between = lambda start, end: F.substring_index(F.substring_index(output, end, 1), start, -1)
    middle = F.substring_index(output, MIDDLE, -1)
    return (
        F.when(F.col(form) == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
        .when(F.col(form) == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
        .otherwise(F.col(output))
    )
