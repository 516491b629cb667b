"""Reusable DataFrame operators the jobs are built from."""

from tessera.operators.asof import first_match_after
from tessera.operators.dedup import keep_one, occurrence_flags
from tessera.operators.loading import (
    date_chunks,
    in_window,
    reconcile_ids,
    refresh_window,
    reject_missing_key,
    union_tagged,
    upsert,
)
from tessera.operators.nested import attach_children, flatten_records, split_children
from tessera.operators.percentiles import percentile_bands
from tessera.operators.sessions import sessionize
from tessera.operators.textmatch import match_slug_contains, match_slug_segment, url_path

__all__ = [
    "attach_children",
    "date_chunks",
    "first_match_after",
    "flatten_records",
    "in_window",
    "keep_one",
    "match_slug_contains",
    "match_slug_segment",
    "occurrence_flags",
    "percentile_bands",
    "reconcile_ids",
    "refresh_window",
    "reject_missing_key",
    "sessionize",
    "split_children",
    "union_tagged",
    "upsert",
    "url_path",
]
