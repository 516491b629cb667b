"""Suffix arrays by induced sorting, in numpy.

Every suffix is smaller (S) or larger (L) than the next one. The leftmost of each run of
smaller suffixes are sorted first, by recursion on the string of their names, and the
order of all others follows from them in two linear scans. A scan handles many buckets at once: as long as no
suffix is placed by another one of the same stretch of buckets, the stretch is one array operation.
"""

from __future__ import annotations

import numpy as np

from tessera.llm.text import mix, ranges, span_codes


def _place(sa: np.ndarray, text: np.ndarray, heads: np.ndarray, suffixes: np.ndarray) -> None:
    """Append suffixes, in their order, to the filled part of their buckets."""
    bucket = text[suffixes]
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    begins = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
    counts = np.diff(np.append(begins, len(bucket)))
    sa[np.repeat(heads[bucket[begins]] - begins, counts) + np.arange(len(bucket))] = suffixes[order]
    heads[bucket[begins]] += counts


def _stretches(text: np.ndarray, moving: np.ndarray, size: int) -> list[int]:
    """Bounds between buckets such that no suffix is placed from within its own stretch, other than from its own bucket."""
    if size <= 300:
        return [*range(size + 1)]
    target = np.flatnonzero(moving[:-1] & (text[:-1] != text[1:]))
    source = text[target + 1]
    target = text[target]
    order = np.argsort(target * size + source)
    last = np.flatnonzero(np.append(target[order][1:] != target[order][:-1], True)) if len(order) else order
    nearest = np.full(size, -1)
    nearest[target[order][last]] = source[order][last]
    bounds, at, step = [0], 1, 256
    while at < size:
        late = nearest[at : at + step] >= bounds[-1]
        if late.any():
            at += int(late.argmax())
            bounds.append(at)
            at += 1
        else:
            at += step
    return [*bounds, size]


def _induce(text: np.ndarray, moving: np.ndarray, sa: np.ndarray, begins: np.ndarray) -> None:
    """Place all ``moving`` suffixes from left to right, each by the one after it; the others are in place."""
    heads = begins[:-1].copy()
    bounds = _stretches(text, moving, len(heads))
    for low, high in zip(bounds, bounds[1:], strict=False):
        if begins[low] == begins[high]:
            continue
        fresh = sa[ranges(begins[low:high], heads[low:high] - begins[low:high])]
        while len(fresh := fresh[fresh > 0]):  # runs of one character place each other
            fresh = fresh[text[fresh - 1] == text[fresh]] - 1
            if not len(fresh):
                break
            _place(sa, text, heads, fresh)
        ready = sa[begins[low] : begins[high]]
        ready = ready[ready > 0]
        before = ready - 1
        before = before[moving[before] & (text[before] != text[ready])]
        if len(before):
            _place(sa, text, heads, before)


def _sorted_from(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray, size: int) -> np.ndarray:
    """All suffixes in the order that the given order of the leftmost smaller ones implies."""
    count = np.bincount(text, minlength=size)
    begins = np.concatenate([[0], np.cumsum(count)])
    sa = np.full(len(text), -1)
    _place(sa, text, begins[1:] - np.bincount(text[leftmost], minlength=size), leftmost)
    _induce(text, ~smaller, sa, begins)
    sa[(sa >= 0) & smaller[sa]] = -1
    # Seen from the other end, the smaller suffixes are placed the same way.
    turned = sa[::-1].copy()
    _induce(size - 1 - text, smaller, turned, len(text) - begins[::-1])
    sa = turned[::-1].copy()
    sa[0] = len(text) - 1
    return sa


def suffix_array(text: np.ndarray, size: int) -> np.ndarray:
    """Order of all suffixes of ``text``: integers from 0 to ``size`` - 1, of which the last is the only 0."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    text = text.astype(np.int64)
    step = text[1:] - text[:-1]
    decided = np.append(np.where(step != 0, np.arange(len(step)), len(step)), len(step))
    decided = np.minimum.accumulate(decided[::-1])[::-1]
    smaller = np.append(step > 0, True)[decided]
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    sa = _sorted_from(text, smaller, leftmost, size)
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[leftmost] = True
    found = sa[is_leftmost[sa]]
    # Name the substrings between leftmost smaller suffixes by rank; equal ones share a name.
    ends = np.full(len(text), len(text))
    ends[leftmost[:-1]] = leftmost[1:] + 1
    codes = span_codes(mix(text.astype(np.uint64) + np.uint64(1)), found, ends[found])
    names = np.cumsum(np.concatenate([[0], codes[1:] != codes[:-1]]))
    if names[-1] + 1 < len(found):
        rank = np.empty(len(text), np.int64)
        rank[found] = names
        found = leftmost[suffix_array(rank[leftmost], int(names[-1]) + 1)]
    return _sorted_from(text, smaller, found, size)


def equal_ahead(data: np.ndarray, a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
    """Whether the common prefix of the suffixes ``a[i]`` and ``b[i]`` has ``depth`` (8 at least) bytes or more."""
    eight = np.lib.stride_tricks.as_strided(np.append(data, np.zeros(8, np.uint8))[: len(data) // 8 * 8 + 8].view(np.uint64)[:1], (max(len(data) - 7, 0),), (1,))
    left = np.arange(len(a))
    for offset in [*range(0, depth - 7, 8), depth - 8]:
        left = left[eight[a[left] + offset] == eight[b[left] + offset]]
    same = np.zeros(len(a), bool)
    same[left] = True
    return same
