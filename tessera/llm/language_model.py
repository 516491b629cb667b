"""Log-probability of whole documents under a recurrent language model trained on the corpus.

Word counts cover all training documents and grow with them. A gated recurrent unit reads the words
before each token and predicts its class; within the class, words follow their
counts. Words outside the model's vocabulary form a class too, so every word has a probability.
The unit is trained by truncated backpropagation on all training documents, and its state is carried
from window to window, in training and in scoring. In each round, every partition learns from
its share, starting from the same weights; their average starts the next round.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import blocks, word_codes
from tessera.session import materialize

#: Stands for the end of a text in word tables.
END = np.int64(-0x7E57_C0DE_0E2D)
COUNTED = "code long, n long"
#: Vectors are summed in so many slices, each by one task.
SLICES = 128
SLICE = "slice int, vector binary"
SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, counts double, model double, n_rare long, rare array<long>"


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the words of several megabytes of text at a time."""
    held, size = [], 0
    for block in blocks(batches):
        held.append(word_codes(block["text"], lower=True)[0].view(np.int64))
        held.append(np.full(block.num_rows, END))
        size += len(held[-2])
        if size > 2_000_000:
            code, n = np.unique(np.concatenate(held), return_counts=True)
            yield pa.record_batch({"code": code, "n": n})
            held, size = [], 0
    if held:
        code, n = np.unique(np.concatenate(held), return_counts=True)
        yield pa.record_batch({"code": code, "n": n})


class Vocabulary:
    """Counts of the most frequent words, of which the first ``modelled`` are known to the model by number."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, modelled: int):
        order = np.lexsort((codes, -counts))
        codes, counts = codes[order], counts[order]
        if END in codes[modelled:]:  # the end token is always modelled
            at = int(np.flatnonzero(codes == END)[0])
            codes, counts = (np.concatenate([x[at : at + 1], np.delete(x, at)]) for x in (codes, counts))
        self.modelled = min(modelled, len(codes))
        order = np.argsort(codes)
        self.codes, self.number, self.counts = codes[order], order, counts[order]
        self.by_number = counts
        self.end = int(np.flatnonzero(codes == END)[0]) if END in codes else self.modelled

    def look_up(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Model number of every word (``modelled`` for all others), and its count (0 if not among the frequent)."""
        if not len(self.codes):
            return np.full(len(codes), self.modelled), np.zeros(len(codes), np.int64)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        same = self.codes[at] == codes
        return np.where(same, np.minimum(self.number[at], self.modelled), self.modelled), np.where(same, self.counts[at], 0)


def _slices(vector: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"slice": pa.array(range(SLICES), pa.int32()), "vector": [x.astype(np.float32).tobytes() for x in np.array_split(vector, SLICES)]})


def _sum(slices: DataFrame, size: int) -> np.ndarray:
    """Sum of vectors of ``size`` numbers that tasks gave in slices, added up in tasks as well."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, vector in zip(batch["slice"].to_pylist(), batch["vector"], strict=True):
                sums[number] = sums.get(number, 0) + np.frombuffer(vector.as_buffer(), np.float32).astype(np.float64)
        if sums:
            yield pa.record_batch({"slice": pa.array(list(sums), pa.int32()), "vector": [x.astype(np.float32).tobytes() for x in sums.values()]})

    rows = sorted(slices.repartition("slice").mapInArrow(add, SLICE).collect())
    return np.concatenate([np.frombuffer(r["vector"], np.float32) for r in rows]) if rows else np.zeros(size, np.float32)


def _neighbours(company: np.ndarray):
    """Sum up, for every word, the vectors of the three words before and after it."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = np.zeros(company.shape)
        for stream in _streams(batches):
            at = np.arange(len(stream))
            low, high = np.maximum(at - 3, 0), np.minimum(at + 4, len(stream))
            for i in range(company.shape[1]):
                own = company[stream, i]
                sums = np.concatenate([[0.0], np.cumsum(own)])
                vectors[:, i] += np.bincount(stream, sums[high] - sums[low] - own, len(company))
        yield _slices(vectors.ravel())

    return gather


def word_classes(numbers: DataFrame, seen: np.ndarray, classes: int, seed: int = 1) -> np.ndarray:
    """Group words that keep the same company: k-means on random projections of their neighbours."""
    company = np.random.default_rng(seed).standard_normal((len(seen), 24)) / np.sqrt(seen + 1)[:, None]
    vectors = _sum(numbers.mapInArrow(_neighbours(company), SLICE), company.size).reshape(company.shape).astype(np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9
    centres = vectors[np.argsort(-seen, kind="stable")[: classes]]
    for _ in range(12):
        found = np.argmax(vectors @ centres.T, axis=1)
        centres = np.stack([np.bincount(found, vectors[:, i], len(centres)) for i in range(24)], 1)
        centres /= np.linalg.norm(centres, axis=1, keepdims=True) + 1e-9
    return found


def _squash(x: np.ndarray) -> np.ndarray:
    """Softsign, in place: between -1 and 1 like the hyperbolic tangent, without its exponentials."""
    size = np.abs(x)
    size += 1
    x /= size
    return x


def _slope(squashed: np.ndarray) -> np.ndarray:
    """Derivative of the softsign, from its result."""
    rest = np.abs(squashed)
    np.subtract(1, rest, out=rest)
    rest *= rest
    return rest


class RecurrentModel:
    """A gated recurrent unit over words with a softmax over classes. Its gates and states are softsigns."""

    def __init__(self, words: int, classes: int, hidden: int = 24, seed: int = 2):
        random = np.random.default_rng(seed)
        normal = lambda *shape: (random.standard_normal(shape) * 0.1).astype(np.float32)
        self.hidden = hidden
        self.parts = {"words": normal(words, hidden), "given": normal(hidden, 3 * hidden), "state": normal(hidden, 3 * hidden), "out": normal(hidden, classes), "bias": np.zeros(classes, np.float32)}
        self.squares = {k: np.full_like(v, 1e-6) for k, v in self.parts.items()}

    def step(self, word: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """State after the words, the squashed gates (update and reset, from -1 to 1), the fresh state and what the old one gave to it."""
        h = self.hidden
        given, own = self.parts["words"].take(word, axis=0) @ self.parts["given"], state @ self.parts["state"]
        gates = _squash(given[:, : 2 * h] + own[:, : 2 * h])
        own = own[:, 2 * h :].copy()
        fresh = gates[:, h:] * own
        fresh += own
        fresh *= 0.5
        fresh += given[:, 2 * h :]
        _squash(fresh)
        after = state - fresh
        after *= 0.5
        after += after * gates[:, :h]
        after += fresh
        return after, gates, fresh, own

    def likelihoods(self, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A number for every class in proportion to its probability, and their sums. Scores stay within 40, so that none overflows."""
        scores = state @ self.parts["out"]
        scores += self.parts["bias"]
        np.clip(scores, -40, 40, out=scores)
        np.exp(scores, out=scores)
        return scores, scores @ np.ones(scores.shape[1], np.float32)

    def learn(self, words: np.ndarray, targets: np.ndarray, begins: np.ndarray, state: np.ndarray, rate: float) -> np.ndarray:
        """One window (steps x streams) of truncated backpropagation; returns the state to carry on."""
        h, past = self.hidden, []
        slopes = {k: np.zeros_like(v) for k, v in self.parts.items() if k != "words"}
        streams = np.arange(words.shape[1])
        for word, target, begin in zip(words, targets, begins, strict=True):
            if begin.any():
                state = np.where(begin[:, None], np.float32(0), state)
            after, *rest = self.step(word, state)
            # What each class was expected too much, while the numbers are still in the processor's cache.
            wrong, sums = self.likelihoods(after)
            wrong /= sums[:, None]
            wrong[streams, target] -= 1
            slopes["out"] += after.T @ wrong
            slopes["bias"] += np.ones(len(wrong), np.float32) @ wrong
            past.append((state, *rest, wrong @ self.parts["out"].T))
            state = after
        back = np.zeros_like(state)
        inputs = np.empty((*words.shape, h), np.float32)
        through = np.empty((len(streams), 3 * h), np.float32)
        for t in range(len(words) - 1, -1, -1):
            before, gates, fresh, own, from_classes = past[t]
            back += from_classes
            opened = 0.5 + 0.5 * gates
            d_fresh = back * (1 - opened[:, :h])
            d_fresh *= _slope(fresh)
            d_gates = np.concatenate([back * (before - fresh), d_fresh * own], 1)
            d_gates *= _slope(gates)
            through[:, : 2 * h], through[:, 2 * h :] = d_gates * 0.5, d_fresh
            slopes["given"] += self.parts["words"].take(words[t], axis=0).T @ through
            inputs[t] = through @ self.parts["given"].T
            through[:, 2 * h :] *= opened[:, h:]
            slopes["state"] += before.T @ through
            back *= opened[:, :h]
            back += through @ self.parts["state"].T
            if begins[t].any():
                back[begins[t]] = 0
        order = np.argsort(words, axis=None, kind="stable")
        used, first = np.unique(words.ravel()[order], return_index=True)
        by_word = np.add.reduceat(inputs.reshape(-1, h).take(order, axis=0), first)
        for name, slope, rows in [("words", by_word, used), *((k, v, slice(None)) for k, v in slopes.items())]:
            slope = slope / words.shape[1]
            self.squares[name][rows] += slope**2
            self.parts[name][rows] -= rate * slope / np.sqrt(self.squares[name][rows])
        return state


def fit(model: RecurrentModel, tokens: np.ndarray, end: int, classes: np.ndarray, window: int = 32, rate: float = 0.2) -> None:
    """Train the model on texts given as word numbers, each closed by ``end``, read in many streams side by side."""
    streams = min(max(len(tokens) // 2048, 64), 512, len(tokens))
    tokens = np.concatenate([np.full(1, end), tokens, np.full(-len(tokens) % streams, end)])
    word = tokens[:-1].reshape(streams, -1).T
    target = classes[tokens[1:]].reshape(streams, -1).T
    state = np.zeros((streams, model.hidden), np.float32)
    for t in range(0, len(word), window):
        some = slice(t, t + window)
        state = model.learn(word[some], target[some], word[some] == end, state, rate)


def _learn(model: RecurrentModel, classes: np.ndarray, end: int, part: int, parts: int, gather: int = 2_000_000):
    """Train on one of ``parts`` of a partition; gives weights and squares times the tokens they learned from, and these."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, held = np.zeros(len(classes)), []
        for stream in _streams(batches):
            held.append(np.array_split(stream, parts)[part])
            seen += np.bincount(held[-1], minlength=len(classes))
            if sum(map(len, held)) > gather:
                fit(model, np.concatenate(held), end, classes)
                held = []
        if sum(map(len, held)):
            fit(model, np.concatenate(held), end, classes)
        if seen.any():
            times = np.concatenate([np.repeat(seen, model.hidden), np.full(sum(v.size for k, v in model.parts.items() if k != "words"), seen.sum())])
            yield _slices(np.concatenate([times * _flat(model.parts), times * _flat(model.squares), times]))

    return learn


def _flat(parts: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([x.ravel() for x in parts.values()])


def train(numbers: DataFrame, tokens: int, end: int, classes: np.ndarray, share: int = 1_000_000, rounds: int = 4) -> RecurrentModel:
    """Fit the model to all texts once, in up to ``rounds`` rounds of at least ``share`` tokens."""
    model = RecurrentModel(len(classes), int(classes.max()) + 1)
    parts = min(rounds, -(-tokens // share))
    for part in range(parts):
        size = _flat(model.parts).size
        weights, squares, times = _sum(numbers.mapInArrow(_learn(model, classes, end, part, parts), SLICE), 3 * size).reshape(3, size)
        for kept, sums in ((model.parts, weights), (model.squares, squares)):
            average = np.where(times > 0, sums / np.maximum(times, 1), _flat(kept))
            ends = np.cumsum([x.size for x in kept.values()])[:-1]
            kept |= {k: x.reshape(kept[k].shape) for k, x in zip(kept, np.split(average, ends), strict=True)}
    return model


def log_likelihood(model: RecurrentModel, classes: np.ndarray, end: int, tokens: np.ndarray, first: np.ndarray, together: int = 1024) -> np.ndarray:
    """Natural log-probability of the classes of every text. Texts of like length are read side by side, each from start to end."""
    found = np.zeros(len(first) - 1)
    order = np.argsort(first[:-1] - first[1:], kind="stable")
    for some in np.split(order, range(together, len(order), together)):
        begins, lengths = first[some], first[some + 1] - first[some]
        total = np.zeros(len(some))
        state = np.zeros((len(some), model.hidden), np.float32)
        word = np.full(len(some), end)
        # How many texts have a word at each step.
        active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), "left").tolist()
        for t, n in enumerate(active):
            state = model.step(word[:n], state[:n])[0]
            word = tokens[begins[:n] + t]
            likelihoods, sums = model.likelihoods(state)
            total[:n] += np.log(likelihoods[np.arange(n), classes[word]] / sums)
        found[some] = total
    return found


def _numbers(vocabulary: Vocabulary):
    """Word numbers of many texts in a row, each text closed by the end token."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            codes, first = word_codes(block["text"], lower=True)
            found = np.insert(vocabulary.look_up(codes.view(np.int64))[0], first[1:], vocabulary.end)
            yield pa.record_batch({"words": pa.array([found.astype(np.int32).tobytes()], pa.binary())})

    return number


def _streams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for words in batch["words"]:
            yield np.frombuffer(words.as_buffer(), np.int32)


def _score(vocabulary: Vocabulary, classes: np.ndarray, model: RecurrentModel, gather: int = 6_000_000):
    size = np.bincount(classes[: vocabulary.modelled], vocabulary.by_number[: vocabulary.modelled], int(classes.max()) + 1)
    within = np.zeros(len(classes))  # the class of all other words is settled by their counts
    within[: vocabulary.modelled] = np.log10(vocabulary.by_number[: vocabulary.modelled] / size[classes[: vocabulary.modelled]])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []

        def scored() -> pa.RecordBatch:
            tokens = np.concatenate([x["tokens"] for x in held])
            first = np.concatenate([[0], np.cumsum(np.concatenate([x["n_tokens"] for x in held]))])
            seen = log_likelihood(model, classes, vocabulary.end, tokens, first) / math.log(10)
            sums = np.concatenate([[0.0], np.cumsum(within[tokens])])
            columns = {k: np.concatenate([x[k] for x in held]) for k in ("n_tokens", "n_known", "counts", "rare_counts", "n_rare")}
            columns["model"] = seen + sums[first[1:]] - sums[first[:-1]] + columns.pop("rare_counts")
            columns |= {k: pa.concat_arrays([x[k] for x in held]) for k in ("doc_id", "held_out", "rare")}
            return pa.record_batch({k.split()[0]: columns[k.split()[0]] for k in SCORED.split(", ")})

        for block in blocks(batches):
            codes, first = word_codes(block["text"], lower=True)
            rows = block.num_rows
            tokens = np.insert(codes.view(np.int64), first[1:], END)
            first = first + np.arange(rows + 1)
            number, count = vocabulary.look_up(tokens)
            row = np.repeat(np.arange(rows), np.diff(first))
            logs = np.log10(count + 1.0)
            other, unknown = number == vocabulary.modelled, count == 0
            offsets = np.concatenate([[0], np.cumsum(np.bincount(row[unknown], minlength=rows))]).astype(np.int32)
            held.append(
                {
                    "doc_id": block["doc_id"], "held_out": block["held_out"], "tokens": number.astype(np.int32), "n_tokens": np.diff(first),
                    "n_known": np.bincount(row[~unknown], minlength=rows), "counts": np.bincount(row, logs, rows),
                    "rare_counts": np.bincount(row[other], logs[other], rows), "n_rare": np.bincount(row[other], minlength=rows),
                    "rare": pa.ListArray.from_arrays(offsets, pa.array(tokens[unknown])),
                }
            )
            if sum(len(x["tokens"]) for x in held) > gather:
                yield scored()
                held = []
        if held:
            yield scored()

    return score


def score_documents(
    docs: DataFrame, held_out: str = "crc32(cast(cast(doc_id as string) as binary)) % 7 = 2", modelled: int = 8000, frequent: int = 150_000, n_classes: int = 63
) -> DataFrame:
    """One row per document with its log10 probability, by word counts alone and by the model.

    Columns: ``doc_id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (those that occur in training documents),
    ``train_tokens``, ``base_score`` (each token has probability (count + 1) / (tokens + distinct tokens + 1), the last 1 for unknown ones) and ``score``.

    Documents for which ``held_out`` is true are scored only. All others are counted and train the recurrent unit. Counts of at most ``frequent`` words are
    sent to the tasks, the others are joined.

    A null or empty text is the end token alone. A null doc_id is kept and never held out. Repeated rows are
    counted and scored once each. Other columns are ignored.
    """
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text", f"coalesce({held_out}, false) held_out")
    training = docs.where("not held_out").select("doc_id", "text")
    counts = materialize(training.select("text").mapInArrow(_counts, COUNTED).groupBy("code").agg(F.sum("n").alias("n")))
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # The smallest count that at most `frequent` words reach, from counts in steps of about 1 %: some thousand rows at most.
    steps = counts.groupBy(F.floor(F.log2("n") * 64).alias("step")).agg(F.count("*").alias("words"), F.min("n").alias("least"), F.max("n").alias("most"))
    reach, least = 0, 0
    for step in sorted(steps.collect(), reverse=True):
        if (reach := reach + step.words) > frequent:
            least = step.most + 1
            break
        least = step.least
    known = counts.where(F.col("n") >= least).toPandas()
    vocabulary = Vocabulary(known["code"].to_numpy(np.int64), known["n"].to_numpy(np.int64), modelled)
    # A small corpus is learned in few tasks, as each needs a fair share to learn from.
    numbers = materialize(training.select("text").coalesce(max(1, tokens // 2_000_000)).mapInArrow(_numbers(vocabulary), "words binary"))
    seen = vocabulary.by_number[: vocabulary.modelled]
    classes = np.append(word_classes(numbers, np.append(seen, tokens - seen.sum()), n_classes)[: vocabulary.modelled], 0)
    classes[-1] = classes.max() + 1
    model = train(numbers, tokens, vocabulary.end, classes)
    scored = materialize(docs.mapInArrow(_score(vocabulary, classes, model), SCORED)).withColumn("row", F.monotonically_increasing_id())
    rare = scored.select("row", F.explode("rare").alias("code")).join(counts.where(F.col("n") < least), "code")
    rare = rare.groupBy("row").agg(F.count("*").alias("found"), F.sum(F.log10(F.col("n") + 1)).alias("logs"))
    logs = F.coalesce("logs", F.lit(0.0))
    others = int(vocabulary.by_number[: vocabulary.modelled].sum())
    rest = math.log10(max(tokens - others + distinct - vocabulary.modelled + 1, 1))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"), F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (F.col("counts") + logs - F.col("n_tokens") * math.log10(tokens + distinct + 1)).alias("base_score"),
        (F.col("model") + logs - F.col("n_rare") * rest).alias("score"),
    )
