"""From raw documents to packed training windows, in five stages.

Every stage but the last returns the columns of ``documents``; each result is written
as Parquet in the shared folder and read again by the next stage, so a stage that
is lost or changed can be run anew from its predecessor.

In every filtering stage, a document without a doc_id takes a negative one from its text, so that it can
be told from others and stays or goes by its own text. Null texts count as empty.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import benchmark_leaks
from tessera.llm.jobs import WORD_TOKENIZER
from tessera.llm.line_spread import remove_spread_lines
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.packing import pack_documents
from tessera.llm.quality_rules import judge_documents
from tessera.session import shared_dir


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose doc_id isn't among the rejected ones."""
    rejected = rejected.select(F.col("doc_id").alias("__rejected")).distinct()
    return docs.join(rejected, F.col("doc_id") == F.col("__rejected"), "left_anti")


def _identified(docs: DataFrame) -> DataFrame:
    """The documents, each with a doc_id."""
    own = -F.lit(1) - F.shiftrightunsigned(F.xxhash64("text"), 1)
    return docs.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), own))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or are outliers of their language and source.

    Repeated rows are judged alike; of rows that share a doc_id, all go if one is rejected.
    """
    docs = _identified(docs)
    return _without(docs, judge_documents(docs).where("not kept"))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that recur across sites, and documents of which nothing is left.

    Repeated rows lose the same lines, and rows that share a doc_id each their own.
    """
    docs = _identified(docs)
    freed = remove_spread_lines(docs).where("n_removed_lines = 0 or text rlike '[^ \\\\t-\\\\r]'")
    length = F.when(F.col("n_removed_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return freed.withColumn("n_chars", length).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id of every group of near-duplicates, and of repeated rows one."""
    docs = _identified(docs)
    kept = _without(docs, near_duplicates(docs).where("component_id <> doc_id"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    return kept.select("doc_id", F.xxhash64("text").alias("text_hash"), row).dropDuplicates(["doc_id", "text_hash"]).select("row.*")


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items, also with other numbers, names or units.

    Repeated rows go together, as do rows that share a doc_id.
    """
    docs = _identified(docs)
    return _without(docs, benchmark_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training windows of 2,048 tokens, each row once."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_common_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_leaked_benchmarks),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the packed pieces."""
    folder = f"{shared_dir(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
