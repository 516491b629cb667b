"""Landed API response pages: read records with declared schemas, decode reports.

Each source lands its response bodies as JSON documents (one per line). A
page holds its records under a list field (``data``, ``content``,
``items``, ``rows``, ``members``, ``campaigns``, ``emails``) or is itself
the list. Reading with a declared schema skips inference, keeps types
stable from day to day, and lets Spark split the files across tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

# Field of each feed's response page that holds the records; None when the
# page is a bare list of records.
PAGE_LIST_FIELD = {
    "payments": "data",
    "shop": None,
    "blog": None,
    "forms": "content",
    "podcast": "items",
    "members": "members",
    "campaigns": "campaigns",
    "activity": "emails",
    "reports": "rows",
}


class LoadError(RuntimeError):
    """A landed page reports an API error; the load stops."""


def read_pages(
    spark: SparkSession,
    path: str,
    record_schema: StructType,
    list_field: str | None,
    status_field: str | None = None,
) -> DataFrame:
    """Records of every page under ``path``.

    A page that is cut short, or holds a value of another type than declared, makes the read fail,
    so no record is lost unseen.

    With ``status_field``, pages whose status is not 200 make the read fail
    (the forms API answers errors inside a 200 HTTP response).
    """
    if list_field is None:
        # A bare JSON list per document: Spark reads each element as a row.
        return spark.read.schema(record_schema).json(path, mode="FAILFAST")
    fields = [StructField(list_field, ArrayType(record_schema))]
    if status_field:
        fields.append(StructField(status_field, StringType()))
    pages = spark.read.schema(StructType(fields)).json(path, mode="FAILFAST")
    if status_field:
        bad = F.coalesce(F.col(status_field), F.lit("missing")) != F.lit("200")
        pages = pages.withColumn(
            "_ok", F.when(bad, F.raise_error(F.concat(F.lit("API error page, status "), F.coalesce(F.col(status_field), F.lit("missing"))))).otherwise(F.lit(True))
        ).where(F.col("_ok"))
    return pages.select(F.explode(list_field).alias("r")).select("r.*")


def stamp_load(df: DataFrame, load_id: str, key_cols: list[str]) -> DataFrame:
    """Add ``_dlt_load_id`` and a 128-bit row id from the load, the record key and the record's place in the load.

    Records that share a key, or are equal, still get ids of their own.
    """
    place = F.monotonically_increasing_id().cast("string")
    key = F.concat_ws("\u001f", F.lit(load_id), place, *[F.col(c).cast("string") for c in key_cols])
    return df.withColumn("_dlt_load_id", F.lit(load_id)).withColumn("_dlt_id", F.substring(F.sha2(key, 256), 1, 32))


# Positions of the metrics in a video report row.
VIDEO_REPORT_LAYOUT = (
    ("date", "string"),
    ("video_id", "string"),
    ("views", "long"),
    ("estimated_minutes_watched", "long"),
    ("subscribers_gained", "long"),
    ("estimated_revenue", "double"),
    ("average_view_duration", "double"),
    ("average_view_percentage", "double"),
    ("likes", "long"),
    ("comments", "long"),
    ("shares", "long"),
)

# Positions of the metrics in a channel report row.
CHANNEL_REPORT_LAYOUT = (
    ("date", "string"),
    ("views", "long"),
    ("estimated_minutes_watched", "long"),
    ("subscribers_gained", "long"),
    ("subscribers_lost", "long"),
    ("estimated_revenue", "double"),
    ("average_view_duration", "double"),
    ("average_view_percentage", "double"),
    ("likes", "long"),
    ("comments", "long"),
    ("shares", "long"),
)


def decode_report_rows(rows: DataFrame, layout, row_col: str = "row") -> DataFrame:
    """Typed columns from positional report arrays (``array<string>``).

    A value that does not parse as its type becomes NULL. Channel rows also
    get ``subscribers_net`` = gained - lost.
    """
    cols = [F.get(F.col(row_col), i).try_cast(t).alias(name) for i, (name, t) in enumerate(layout)]
    out = rows.select(*cols, *[c for c in rows.columns if c != row_col])
    names = [n for n, _ in layout]
    if "subscribers_lost" in names:
        out = out.withColumn("subscribers_net", F.col("subscribers_gained") - F.col("subscribers_lost"))
    return out


def read_report_rows(spark: SparkSession, path: str) -> DataFrame:
    """Report rows of every landed report page, one ``array<string>`` per row."""
    schema = StructType([StructField("rows", ArrayType(ArrayType(StringType())))])
    return spark.read.schema(schema).json(path, mode="FAILFAST").select(F.explode("rows").alias("row"))


def shape_video_metadata(items: DataFrame) -> DataFrame:
    """Video metadata rows from video API items.

    ``items`` holds ``id``, ``snippet`` (``title``, ``publishedAt``,
    ``channelTitle``, ``description``, ``tags`` array) and
    ``contentDetails.duration``. The publish date is the first 10
    characters of the publish time; the description is cut to 500
    characters and NULL when empty; tags are joined by commas, ``''`` when
    absent.
    """
    desc = F.substring(F.col("snippet.description"), 1, 500)
    return items.select(
        F.col("id").alias("video_id"),
        F.col("snippet.title").alias("title"),
        F.substring(F.col("snippet.publishedAt"), 1, 10).alias("publish_date"),
        F.col("snippet.channelTitle").alias("channel_title"),
        F.nullif(desc, F.lit("")).alias("description"),
        F.col("contentDetails.duration").alias("duration_iso"),
        F.coalesce(F.array_join(F.col("snippet.tags"), ","), F.lit("")).alias("tags"),
    )


def conform_types(df: DataFrame, declared: dict[str, str], sibling_suffix: str = "__v_") -> DataFrame:
    """Fit text columns to declared types; values that do not fit go to a typed sibling.

    For each ``column -> type`` in ``declared``, the column (read as text) is
    cast to ``type``. A value that does not cast is kept in
    ``<column>__v_double`` when it reads as a double, else in
    ``<column>__v_text``, so drifting sources lose nothing. Absent declared
    columns become typed NULLs.
    """
    out = df
    for name, kind in declared.items():
        if name not in df.columns:
            out = out.withColumn(name, F.lit(None).cast(kind))
            continue
        text = F.col(name).cast("string")
        typed = text.try_cast(kind)
        if kind in ("int", "bigint", "long"):  # 1.0 is a whole number too
            number = text.try_cast("double")
            typed = F.coalesce(typed, F.when(number == F.rint(number), number.try_cast(kind)))
        misfit = text.isNotNull() & typed.isNull()
        as_double = text.try_cast("double")
        drifted, sibling = F.when(misfit & as_double.isNotNull(), as_double), f"{name}{sibling_suffix}double"
        out = (
            out.withColumn(sibling, F.coalesce(drifted, F.col(sibling)) if sibling in out.columns else drifted)
            .withColumn(f"{name}{sibling_suffix}text", F.when(misfit & as_double.isNull(), text))
            .withColumn(name, typed)
        )
    return out


def as_text(kind: DataType) -> DataType:
    """The same nesting with every value as text."""
    if isinstance(kind, StructType):
        return StructType([StructField(f.name, as_text(f.dataType)) for f in kind.fields])
    return ArrayType(as_text(kind.elementType)) if isinstance(kind, ArrayType) else StringType()


def _lost(text: Column, typed: Column, kind: DataType) -> Column:
    """Whether a nested value lost something when it took its declared type."""
    if isinstance(kind, StructType):
        return reduce(Column.__or__, [_lost(text[f.name], typed[f.name], f.dataType) for f in kind.fields])
    if isinstance(kind, ArrayType):
        return F.coalesce(F.exists(F.zip_with(text, typed, lambda t, v: _lost(t, v, kind.elementType)), lambda x: x), F.lit(False))
    return text.isNotNull() & typed.isNull()


def fit_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Records read as text, in their declared types; a value of another type doesn't stop the load.

    It is kept in a sibling column, as in ``conform_types``; of a nested value, the whole text is kept in
    ``<column>__v_text``. Siblings appear only where a load needs them, which takes a pass over the pages.
    """
    plain = {f.name: f.dataType.simpleString() for f in schema.fields if not isinstance(f.dataType, (StructType, ArrayType, StringType))}
    # A source may deliver such a sibling itself; that takes its type first.
    out = conform_types(records, dict(sorted(plain.items(), reverse=True)))
    for f in schema.fields:
        if isinstance(f.dataType, (StructType, ArrayType)):
            text = F.col(f.name)
            typed, whole = F.from_json(text, f.dataType), F.from_json(text, as_text(f.dataType))
            other = ~text.startswith("[" if isinstance(f.dataType, ArrayType) else "{")
            out = out.withColumns({f.name: F.when(~other, typed), f"{f.name}__v_text": F.when(other | _lost(whole, typed, f.dataType), text)})
    siblings = [c for c in out.columns if c not in schema.names]
    used = out.agg(*[F.count(c).alias(c) for c in siblings]).first() if siblings else {}
    return out.select(*schema.names, *[c for c in siblings if used[c]])
