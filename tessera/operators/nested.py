"""Nested records: flatten structs to columns, split lists into child tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def flatten_columns(df: DataFrame, sep: str = "__") -> list[Column]:
    """Columns that turn every struct leaf into ``parent__child`` (lists stay)."""

    def walk(schema: StructType, path: list[str]) -> list[Column]:
        cols: list[Column] = []
        for field in schema.fields:
            here = path + [field.name]
            if isinstance(field.dataType, StructType):
                cols.extend(walk(field.dataType, here))
            else:
                ref = F.col(".".join(f"`{p}`" for p in here))
                cols.append(ref.alias(sep.join(here)))
        return cols

    return walk(df.schema, [])


def flatten_records(df: DataFrame, sep: str = "__") -> DataFrame:
    """One column per struct leaf, named by its path joined with ``sep``.

    A NULL struct gives NULL leaves. Done as one projection, so it fuses
    into the scan's code-generated stage.
    """
    return df.select(*flatten_columns(df, sep))


def child_id(parent_id: Column, position: Column) -> Column:
    """Stable child row id from the parent id and the 0-based position."""
    return F.substring(F.sha2(F.concat_ws("|", parent_id, position.cast("string")), 256), 1, 32)


def split_children(
    df: DataFrame,
    list_col: str,
    fields: Sequence[tuple[str, str]],
    parent_id: str = "_dlt_id",
) -> tuple[DataFrame, DataFrame]:
    """Split a list column into a child table linked by ``_dlt_parent_id``.

    Returns ``(parent, child)``. ``fields`` maps element field names to
    child column names. Empty and NULL lists give no child rows. The child
    ``_dlt_id`` depends only on the parent id and position, so reruns give
    the same ids.
    """
    parent = df.drop(list_col)
    exploded = df.select(F.col(parent_id).alias("_dlt_parent_id"), F.posexplode(list_col).alias("_pos", "_el"))
    child = exploded.select(
        "_dlt_parent_id",
        F.col("_pos").cast("int").alias("_dlt_list_idx"),
        *[F.col("_el")[src].alias(dst) for src, dst in fields],
        child_id(F.col("_dlt_parent_id"), F.col("_pos")).alias("_dlt_id"),
    )
    return parent, child


def attach_children(parent: DataFrame, child: DataFrame, parent_id: str = "_dlt_id", keep: str = "parent") -> DataFrame:
    """Rejoin a child table to its parent on ``_dlt_parent_id``.

    ``keep="parent"`` keeps parents without children (left join);
    ``keep="child"`` keeps only parents that have children (inner join).
    """
    how = "left" if keep == "parent" else "inner"
    kid = child.withColumnRenamed("_dlt_id", "_child_dlt_id")
    return parent.join(kid, parent[parent_id] == kid["_dlt_parent_id"], how)
