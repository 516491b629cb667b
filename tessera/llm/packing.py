"""Pack tokenised documents into training windows of near-equal fill.

Documents are tokenised whole, closed with an end token and cut into pieces. A
piece as long as a window is a window of its own. The others are dealt by
Karmarkar-Karp multiway differencing: of all partial partitions, the two with
the largest imbalance are merged so that the fullest window of one meets the
emptiest of the other. Should a window exceed its capacity, the partition is
made anew with one window more.

No row moves between tasks: each task packs the documents it reads, a group of
pieces at a time, so memory is bounded and a lost task is simply run again with
the same result.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tessera.llm.text import LOWER, SPACE, blocks, flat, ranges, word_spans

SCHEMA = "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"
END_TOKEN = 1
#: Words whose ids a task remembers; beyond it the memory starts afresh.
REMEMBERED_WORDS = 1_000_000
_PLAIN = re.compile("[a-zA-ZÀ-ÖØ-öø-į]+")
_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = True
_STOP = np.zeros(256, bool)
_STOP[[*b".,;:!?"]] = True


class WordTokenizer:
    """Token ids by word, for a tokenizer that never joins text across white space.

    Equal words have equal ids, so each distinct word is tokenised once. For a
    tokenizer that lower-cases and splits letters from marks, words are told
    apart the same way first, and plain Latin words go straight to its model, with
    the normaliser and byte alphabet applied by character. All others take the
    whole tokenizer.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.tokenizer = Tokenizer.from_str(file.read())
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        self.letters = self._letters(path)

    def _letters(self, path: str) -> dict[int, str] | None:
        """Each plain letter as the model spells it, or None where the tokenizer has another make-up."""
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        normal = [x["type"] for x in (parts.get("normalizer") or {}).get("normalizers", [])]
        before = [x["type"] for x in (parts.get("pre_tokenizer") or {}).get("pretokenizers", [])]
        if normal != ["NFC", "Replace", "Lowercase"] or before != ["Split", "ByteLevel"] or parts.get("post_processor"):
            return None
        found = {}
        for code in [*range(65, 91), *range(97, 123), *range(0xC0, 0x130)]:
            if code not in (0xD7, 0xF7):
                lower = self.tokenizer.normalizer.normalize_str(chr(code))
                found[code] = "".join(x for x, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(lower))
        return found

    def ids(self, word: str) -> bytes:
        """The word's ids as little-endian unsigned 32-bit numbers."""
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= REMEMBERED_WORDS:
                self.known.clear()
            if self.letters and _PLAIN.fullmatch(word):
                ids = [x.id for x in self.model.tokenize(word.translate(self.letters))]
            else:
                ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            found = self.known[word] = array("I", ids).tobytes()
        return found

    def column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text begins."""
        data, rows = flat(texts)
        cuts = None
        if self.letters and b"<|" not in data.tobytes():  # else a special token may stand there, which is told by its case
            data = LOWER[data]
            cuts = np.flatnonzero(_ASCII_LETTER[data[:-1]] & _STOP[data[1:]]) + 1
        starts, ends, first = word_spans(data, rows, cuts)
        if not len(starts):
            return np.zeros(0, "<u4"), np.zeros(len(rows), np.int64)
        offsets = np.zeros(len(starts) + 1, np.int32)
        np.cumsum(ends - starts, out=offsets[1:])
        packed = data[~SPACE[data]]
        words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(packed)).dictionary_encode()
        spelled = [self.ids(x) for x in words.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, spelled), np.int64, len(spelled)) // 4
        pool = np.frombuffer(b"".join(spelled), "<u4")
        codes = words.indices.to_numpy(zero_copy_only=False)
        each = sizes[codes]
        ids = pool[ranges((np.cumsum(sizes) - sizes)[codes], each)]
        return ids, np.concatenate([[0], np.cumsum(each)])[first]


@lru_cache(1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a path, kept with its known words for later tasks of the same process."""
    return WordTokenizer(path)


def differencing(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Window of each item, by Karmarkar-Karp multiway differencing."""
    sums = [np.concatenate([[s], np.zeros(windows - 1, np.int64)]) for s in sizes.tolist()]
    merges: list[tuple[int, int, np.ndarray]] = []
    heap = [(-int(s), i) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, left = heapq.heappop(heap)
        _, right = heapq.heappop(heap)
        both = sums[left] + sums[right][::-1]
        order = np.argsort(-both, kind="stable")
        sums[left] = sums[right] = None
        sums.append(both[order])
        merges.append((left, right, order))
        heapq.heappush(heap, (-int(sums[-1][0] - sums[-1][-1]), len(sums) - 1))
    # Walk back from the last merge: where does each partial partition's n-th window end up?
    place: dict[int, np.ndarray] = {heap[0][1]: np.arange(windows)}
    for node in range(len(sums) - 1, len(sizes) - 1, -1):
        left, right, order = merges[node - len(sizes)]
        own = np.empty(windows, np.int64)
        own[order] = place.pop(node)
        place[left], place[right] = own, own[::-1]
    return np.array([place[i][0] for i in range(len(sizes))])


def fill_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Window of each item, in as few windows as differencing keeps within capacity."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        found = differencing(sizes, windows)
        if np.bincount(found, sizes, windows).max() <= capacity:
            return found
        windows += 1


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, piece: int = 512, group: int = 640) -> DataFrame:
    """Pieces of all documents with their place in windows of ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    What remains of a document after whole windows is cut into pieces of at most
    ``piece`` tokens, and ``group`` pieces at a time are packed together. Each id
    of a document lies in exactly one piece.

    A null or empty text consists of the end token alone. Repeated rows are
    packed once each, and a null doc_id is kept. Other columns are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        sequence = TaskContext.get().partitionId() << 36
        waiting: list[dict[str, np.ndarray | list]] = []
        count = 0

        def packed(parts: list[dict]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            length = np.concatenate([x["length"] for x in parts])
            window = np.empty(len(length), np.int64)
            full = length == capacity
            window[full] = np.arange(full.sum())
            rest = np.flatnonzero(~full)
            used = int(full.sum())
            for i in range(0, len(rest), group):
                some = rest[i : i + group]
                window[some] = used + fill_windows(length[some], capacity)
                used = int(window[some].max()) + 1
            order = np.argsort(window, kind="stable")
            ends = np.cumsum(length[order])
            offset = np.empty(len(length), np.int64)
            begins = ends - length[order]
            new = np.concatenate([[True], np.diff(window[order]) > 0])
            offset[order] = begins - np.maximum.accumulate(np.where(new, begins, 0))
            columns = {k: np.concatenate([x[k] for x in parts]) for k in ("start", "doc_tokens")}
            yield pa.record_batch(
                {
                    "doc_id": pa.concat_arrays([x["doc_id"] for x in parts]),
                    "start": columns["start"],
                    "length": length,
                    "tokens": pa.concat_arrays([x["tokens"] for x in parts]),
                    "doc_tokens": columns["doc_tokens"],
                    "sequence_id": sequence + window,
                    "offset": offset,
                }
            )
            sequence += used

        for block in blocks(batches, size=4 << 20):
            ids, first = words.column(block["text"])
            sizes = np.diff(first) + 1
            closed = np.full(len(ids) + len(sizes), END_TOKEN, "<u4")
            begins = np.cumsum(sizes) - sizes
            closed[ranges(begins, sizes - 1)] = ids
            whole = sizes // capacity
            cuts = -(-(sizes % capacity) // piece)
            number = ranges(np.zeros(len(sizes), np.int64), whole + cuts)
            doc = np.repeat(np.arange(len(sizes)), whole + cuts)
            past = np.maximum(number - whole[doc], 0)
            start = np.minimum(number, whole[doc]) * capacity + past * piece
            length = np.minimum(np.where(number < whole[doc], capacity, piece), sizes[doc] - start)
            at = np.concatenate([[0], np.cumsum(length)]) * 4
            tokens = pa.BinaryArray.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(closed)])
            waiting.append({"doc_id": pc.take(block["doc_id"], pa.array(doc)), "start": start, "length": length, "tokens": tokens, "doc_tokens": sizes[doc]})
            count += len(length)
            if count >= group:
                yield from packed(waiting)
                waiting, count = [], 0
        if waiting:
            yield from packed(waiting)

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(pack, SCHEMA)
