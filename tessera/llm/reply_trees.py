"""Turn trees of replies into chat transcripts with a loss mask.

Messages answer one another, so a thread is a tree, and each way from its root to a
leaf is a conversation. Self-joins that double their reach each time give every
message its root, its depth and the score of the way to it. The best leaves of each tree
are kept, the same joins lead back from them to their roots, and each chosen path is
written as one transcript.

A transcript marks its turns with control strings. Where a text holds the beginning
of one, a backslash is put into it, and reading takes it out again.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize, shared_dir

START, END = "<|im_start|>", "<|im_end|>\n"
TURNS = "array<struct<role: string, text: string>>"
SPANS = "array<struct<start: long, length: long>>"
_TO_ESCAPE, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    """The text without control strings."""
    return _TO_ESCAPE.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(r"<\1|", text)


def transcript(turns: list[dict], learned: str = "assistant") -> tuple[str, list[dict]]:
    """The turns as one text, and where in it the texts of the learned role stand, in code points."""
    parts, spans, place = [], [], 0
    for turn in turns:
        role = (turn["role"] or "").replace("~", "~0").replace("\n", "~1")
        head, text = f"{START}{escape(role)}\n", escape(turn["text"] or "")
        if turn["role"] == learned:
            spans.append({"start": place + len(head), "length": len(text)})
        parts += [head, text, END]
        place += len(head) + len(text) + len(END)
    return "".join(parts), spans


def read_transcript(formatted: str) -> list[dict]:
    """The turns of a transcript."""
    turns = []
    for part in formatted.split(END)[:-1]:
        role, text = part.removeprefix(START).split("\n", 1)
        turns.append({"role": unescape(role).replace("~1", "\n").replace("~0", "~"), "text": unescape(text)})
    return turns


def _node(message: str) -> F.Column:
    """A message's key. Inside a struct, nulls equal each other."""
    return F.struct("tree_id", F.col(message).alias("message_id"))


def best_paths(replies: DataFrame, branches: int = 1) -> DataFrame:
    """Messages on the ``branches`` best paths of every tree: ``tree_id``, ``message_id``, ``leaf_id``, ``rank``, ``back``.

    ``replies`` holds ``tree_id``, ``message_id``, ``parent_id`` and ``score``. A path's score is the mean of its
    messages' scores, a null counting as 0; of equal paths, the smallest leaf goes first. ``back`` counts the
    steps from the leaf. A message without a parent, or whose parent is missing, is a root. Of rows that share
    tree and id, that with the smallest parent and score counts. Messages that answer one another
    in a circle have no root and lie on no path.
    """
    rows = replies.groupBy("tree_id", "message_id").agg(F.min(F.struct("parent_id", "score")).alias("r"))
    nodes = materialize(rows.select(_node("message_id").alias("node"), F.when(F.col("r.parent_id").isNotNull(), _node("r.parent_id")).alias("up"), F.coalesce(F.col("r.score").cast("double"), F.lit(0.0)).alias("total")))
    known = nodes.select(F.col("node").alias("parent"))
    reach = materialize(nodes.join(known, F.col("up") == F.col("parent"), "left").select("node", F.col("parent").alias("up"), "total", F.lit(1).alias("length")))
    leaves = reach.join(reach.select(F.col("up").alias("parent")), F.col("node") == F.col("parent"), "left_anti").select("node")
    # After k rounds, `up` is 2**k steps above, and `total` and `length` cover the messages up to there.
    jumps, before = [], None
    while True:
        climbing = reach.where("up is not null")
        count = climbing.count()
        if count in (0, before):  # none is left, or only circles and what hangs on them
            break
        jumps.append(climbing.select(F.col("node").alias("from"), "up"))
        before = count
        above = reach.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"), F.col("length").alias("longer"))
        further = climbing.join(above, "up").select("node", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"), (F.col("length") + F.col("longer")).alias("length"))
        reach = materialize(reach.where("up is null").unionByName(further))
    best = Window.partitionBy("node.tree_id").orderBy((F.col("total") / F.col("length")).desc(), "node.message_id")
    ends = reach.where("up is null").join(leaves, "node", "left_semi").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches)
    ends = materialize(ends.select("node", F.col("node.message_id").alias("leaf_id"), "rank", F.lit(0).alias("back"), "length"))
    path = ends.where("length = 1").drop("length")
    below = None
    for k, jump in reversed(list(enumerate(jumps))):
        # Each path joins in at the widest jump that it has room for.
        entering = ends.where((F.col("length") > 2**k) & (F.col("length") <= 2 ** (k + 1))).drop("length")
        below = entering if below is None else below.union(entering)
        both = F.array(F.struct("node", "back"), F.struct(F.col("up").alias("node"), (F.col("back") + 2**k).alias("back")))
        steps = F.explode(F.when(F.col("up").isNull(), F.slice(both, 1, 1)).otherwise(both)).alias("at")
        below = below.join(jump, F.col("node") == F.col("from"), "left").select("leaf_id", "rank", steps).select("at.node", "leaf_id", "rank", "at.back")
    path = path if below is None else path.union(below)
    return path.select("node.tree_id", "node.message_id", "leaf_id", "rank", "back")


def format_replies(messages: DataFrame, replies: DataFrame | None = None, branches: int = 1, learned: str = "assistant") -> DataFrame:
    """The best ``branches`` paths of every reply tree, each as one transcript.

    ``messages`` holds ``tree_id``, ``message_id``, ``role`` and ``text``; ``replies`` says who answers whom (see
    ``best_paths``) and may be the same table, as it is by default. Columns: ``tree_id``, ``rank``, ``leaf_id``,
    ``formatted`` and ``loss_spans``, the places of the ``learned`` role's texts.

    Null roles and texts count as empty. Rows that share tree and id stand one after another, by role and
    text, and repeated rows as often as they occur. Null ids equal each other. Other columns are ignored.
    """
    spark = messages.sparkSession
    folder = f"{shared_dir(spark)}/paths/{uuid.uuid4().hex}"
    best_paths(messages if replies is None else replies, branches).write.parquet(folder)
    path = spark.read.parquet(folder).select(_node("message_id").alias("node"), "leaf_id", "rank", "back")
    texts = messages.select("tree_id", _node("message_id").alias("own"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    turn = F.struct((-F.col("back")).alias("place"), "role", "text")
    chosen = texts.join(path, F.col("own") == F.col("node")).groupBy("tree_id", "rank", "leaf_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    kinds = {f.name: f.dataType.simpleString() for f in chosen.schema}

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            formatted, spans = zip(*(transcript(turns, learned) for turns in batch["turns"].to_pylist()), strict=True) if batch.num_rows else ((), ())
            place = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
            yield pa.record_batch(
                {"tree_id": batch["tree_id"], "rank": batch["rank"], "leaf_id": batch["leaf_id"], "formatted": pa.array(formatted, pa.string()), "loss_spans": pa.array(spans, place)}
            )

    return chosen.mapInArrow(write, f"tree_id {kinds['tree_id']}, rank int, leaf_id {kinds['leaf_id']}, formatted string, loss_spans {SPANS}")


def read_replies(transcripts: DataFrame) -> DataFrame:
    """The ``turns`` of every transcript and its learned text, in place of ``formatted`` and ``loss_spans``."""
    rest = [c for c in transcripts.columns if c not in ("formatted", "loss_spans")]
    kinds = {f.name: f.dataType.simpleString() for f in transcripts.schema}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            formatted = batch["formatted"].to_pylist()
            learned = ["".join(unescape(t[s["start"] : s["start"] + s["length"]]) for s in spans) for t, spans in zip(formatted, batch["loss_spans"].to_pylist(), strict=True)]
            columns = {c: batch[c] for c in rest}
            yield pa.record_batch(columns | {"turns": pa.array(map(read_transcript, formatted), turn), "learned": pa.array(learned, pa.string())})

    return transcripts.mapInArrow(read, ", ".join(f"`{c}` {kinds[c]}" for c in rest) + f", turns {TURNS}, learned string")


def chain(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Plain conversations (``conv_id``, ``turn``, ``role``, ``text``) as trees with a single branch: messages and replies.

    A message's id is a hash of its turn, role and text. Each turn answers the one before it;
    those that share a number follow one another by role.
    """
    said = conversations.select(F.col("conv_id").alias("tree_id"), "turn", F.xxhash64("turn", "role", "text").alias("message_id"), "role", "text")
    order = Window.partitionBy("tree_id").orderBy(F.col("turn").asc_nulls_last(), "role", "message_id")
    turns = said.select("tree_id", "turn", "role", "message_id").distinct()
    return said.select("tree_id", "message_id", "role", "text"), turns.select(
        "tree_id", "message_id", F.lag("message_id").over(order).alias("parent_id"), F.lit(0.0).alias("score")
    )
