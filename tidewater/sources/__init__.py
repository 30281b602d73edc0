"""Readers, writers and the versioned table store."""

from tidewater.sources.files import (
    flatten_history,
    read_csv_raw,
    read_json_records,
    write_csv,
)
from tidewater.sources.raw import RAW_TABLES, read_raw, read_source_files
from tidewater.sources.store import TableStore

__all__ = [
    "flatten_history", "read_csv_raw", "read_json_records",
    "write_csv", "RAW_TABLES", "read_raw", "read_source_files", "TableStore",
]
