"""Raw table access, landed API pages and the versioned table store."""

from tessera.sources.raw import RAW_TABLES, RawTables
from tessera.sources.store import TableStore, new_run_id

__all__ = ["RAW_TABLES", "RawTables", "TableStore", "new_run_id"]
