"""Inputs and outputs: declared layouts, readers for typed tables, CSV exports
and tab-separated record feeds, and writers for reports and typed tables."""

from cellscope.sources.layouts import SCHEMAS, EXPORT_HEADERS, REQUIRED, RECORD_FEEDS
from cellscope.sources.readers import (
    MissingColumnsError,
    conform,
    read_export,
    read_records,
    read_table,
    read_tables,
    register_views,
    table_path,
)
from cellscope.sources.writers import write_report, write_table

__all__ = [
    "SCHEMAS",
    "EXPORT_HEADERS",
    "REQUIRED",
    "RECORD_FEEDS",
    "MissingColumnsError",
    "conform",
    "read_export",
    "read_records",
    "read_table",
    "read_tables",
    "register_views",
    "table_path",
    "write_report",
    "write_table",
]
