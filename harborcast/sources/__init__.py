"""Scans and sinks."""

from harborcast.sources.tables import (
    SOURCE_TABLES,
    SourceSet,
    csv_scan,
    csv_preamble_scan,
    period_file_scan,
    write_table,
    write_json_summary,
    materialize,
    table_complete,
)

__all__ = [
    "SOURCE_TABLES",
    "SourceSet",
    "csv_scan",
    "csv_preamble_scan",
    "period_file_scan",
    "write_table",
    "write_json_summary",
    "materialize",
    "table_complete",
]
