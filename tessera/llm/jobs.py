"""Corpus jobs: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    decontamination,
    fill_in_middle,
    language_model,
    line_spread,
    near_duplicates,
    packing,
    quality_rules,
    ranked_search,
    repeated_bytes,
    repeated_passages,
    reply_trees,
    web_archive,
)

WORD_TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in documents, also re-parameterised."""
    return decontamination.benchmark_leaks(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def remove_repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier."""
    cut = repeated_bytes.remove_repeated_bytes(_table(spark, sf_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one holds."""
    cut = repeated_passages.remove_repeated_passages(_table(spark, sf_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))


def remove_spread_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents freed of lines that recur on ten sites or more."""
    return line_spread.remove_spread_lines(_table(spark, sf_dir, "documents"))


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every document by word counts and by a recurrent language model."""
    return language_model.score_documents(_table(spark, sf_dir, "documents"))


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document, and whether it is kept."""
    return quality_rules.judge_documents(_table(spark, sf_dir, "documents"))


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and list its records."""
    folder = web_archive.write_archive(_table(spark, sf_dir, "pages"))
    return web_archive.read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Component of near-duplicates of every document."""
    return near_duplicates.near_duplicates(_table(spark, sf_dir, "documents"))


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in windows of 2,048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    pieces = packing.pack_documents(_table(spark, sf_dir, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def fill_in_middle_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Form, cuts and digests of a fill-in-the-middle example for every document."""
    examples = fill_in_middle.fill_in_middle(_table(spark, sf_dir, "documents"))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2(fill_in_middle.restored(), 256).alias("restored_sha256")
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def rank_for_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents nearest to every benchmark item by its terms."""
    return ranked_search.rank_documents(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Turns and learned text of every conversation, read back from its transcript."""
    transcripts = reply_trees.format_replies(*reply_trees.chain(conversations))
    back = reply_trees.read_replies(transcripts.withColumn("formatted_chars", F.length("formatted").cast("long")))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars",
    )
