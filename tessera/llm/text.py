"""Words and fingerprints of Arrow text columns, computed with numpy inside tasks.

Texts are handled as UTF-8 bytes. A word is a run of bytes other than space and
0x09-0x0D, so words never split a character. Fingerprints are 64-bit; equal
sequences always have equal fingerprints, and different ones differ but for a
chance of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BLOCK_BYTES = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < count:
        size = max(count, BLOCK_BYTES + 1)
        inverse = np.uint64(pow(int(_BASE), -1, 2**64))
        for name, base in (("up", _BASE), ("down", inverse)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_codes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprint of ``values[start:end]`` for every pair of starts and ends."""
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``size`` bytes of text each; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column in one array, and where each row begins; null counts as empty."""
    column = pc.fill_null(column, "" if not pa.types.is_binary(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def word_spans(
    data: np.ndarray, rows: np.ndarray, cuts: np.ndarray | None = None, gaps: np.ndarray = SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for every row the index of its first word (with the total at the end).

    ``cuts`` are further positions where a word ends and the next one begins; ``gaps`` tells
    for every byte whether it lies between words.
    """
    inside = ~gaps[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[rows] = True
    if cuts is not None:
        edge[cuts] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, rows)


def word_codes(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint of every word of a text column, and the index of each row's first word."""
    data, rows = flat(column)
    if lower:
        data = LOWER[data]
    starts, ends, first = word_spans(data, rows)
    return span_codes(_BYTE_VALUES[data], starts, ends), first


def byte_values(data: np.ndarray) -> np.ndarray:
    """A fixed random 64-bit value for every byte, as input of ``span_codes``."""
    return _BYTE_VALUES[data]


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """Positions where ``size`` items of one row follow."""
    lengths = np.maximum(np.diff(first) - size + 1, 0)
    return ranges(first[:-1], lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` of every given length, one after another."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - before, lengths)
