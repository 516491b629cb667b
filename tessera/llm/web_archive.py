"""A content-addressed web archive: exact record headers in one table, every payload once in another.

A payload is stored under its SHA-256 digest. Records name it in their WARC headers, and
a record whose payload an earlier one already holds becomes a ``revisit`` that
refers to it. Reading verifies each stored payload against its digest and joins
headers and payloads back together.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import materialize, shared_dir

#: Shorter payloads are not worth a reference; each of their records is a response.
LEAST_SHARED_BYTES = 100


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def _headers(date: str) -> Column:
    """The record's WARC header block, with its closing empty line."""
    revisit = F.col("refers_to").isNotNull()
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.coalesce(_record_id(F.col("page_id")), F.concat(F.lit("<urn:uuid:"), F.expr("uuid()"), F.lit(">")))),
        line("WARC-Date", F.lit(date)),
        F.when(F.col("url").isNotNull(), line("WARC-Target-URI", F.regexp_replace("url", "[\r\n]", ""))).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(revisit, line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(""),
        F.when(revisit, line("WARC-Refers-To", _record_id(F.col("refers_to")))).otherwise(""),
        line("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("n_bytes")).cast("string")),
        F.lit("\r\n"),
    )


def write_archive(pages: DataFrame, folder: str | None = None, date: str = "1970-01-01T00:00:00Z") -> str:
    """Archive one record per row of ``pages`` (``page_id``, ``url``, ``html``) and return the archive's folder.

    ``folder`` must not exist yet; by default a new one under the shared folder. ``date``
    is written as the capture date of all records.

    A null html is an empty payload, a null url leaves the header out. A null page_id can't be
    referred to, so such a row is always a response, under a random record id. Repeated rows are archived once each, and rows of
    one page_id may differ. Other columns are ignored.
    """
    spark = pages.sparkSession
    folder = folder or f"{shared_dir(spark)}/archives/{uuid.uuid4().hex}"
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    records = materialize(pages.select("page_id", "url", F.sha2("payload", 256).alias("digest"), F.length("payload").cast("long").alias("n_bytes")))
    first = records.groupBy("digest").agg(F.min("page_id").alias("first"))
    earlier = (F.col("n_bytes") >= LEAST_SHARED_BYTES) & (F.col("page_id") > F.col("first"))
    records = records.join(first, "digest").withColumn("refers_to", F.when(earlier, F.col("first")))
    records.select("page_id", _headers(date).alias("headers"), F.unhex("digest").alias("digest")).write.parquet(f"{folder}/records")
    stored = pages.select(F.unhex(F.sha2("payload", 256)).alias("digest"), "payload").dropDuplicates(["digest"])
    stored.write.option("compression", "zstd").parquet(f"{folder}/payloads")
    return folder


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive with its full payload.

    Columns: ``page_id``, ``record_type``, ``refers_to``, ``headers`` (as written), ``payload``,
    ``payload_bytes``, ``payload_digest``. A stored payload that doesn't match its digest fails the read.
    """
    payloads = spark.read.parquet(f"{folder}/payloads")
    actual = F.sha2("payload", 256)
    checked = F.when(actual == F.lower(F.hex("digest")), actual).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.hex("digest"))))
    payloads = payloads.select("digest", "payload", F.length("payload").cast("long").alias("payload_bytes"), checked.alias("payload_digest"))
    header = lambda name, value: F.regexp_extract("headers", f"\r\n{name}: {value}\r\n", 1)
    refers_to = header("WARC-Refers-To", "<urn:page:(-?[0-9]+)>")
    return (
        spark.read.parquet(f"{folder}/records")
        .join(payloads, "digest")
        .select(
            "page_id", header("WARC-Type", "([a-z]+)").alias("record_type"), F.when(refers_to != "", refers_to.cast("long")).alias("refers_to"),
            "headers", "payload", "payload_bytes", "payload_digest",
        )
    )
