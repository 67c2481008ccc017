"""Batch sources and sinks: CSV, text lines, inline tables and SQL views."""

from corvid.sources.files import (
    csv_scan_strings,
    csv_scan_inferred,
    text_scan,
    inline_table,
    sql_over_view,
    csv_sink_overwrite,
    csv_export_single,
    text_sink,
    as_text_columns,
)

__all__ = [
    "csv_scan_strings",
    "csv_scan_inferred",
    "text_scan",
    "inline_table",
    "sql_over_view",
    "csv_sink_overwrite",
    "csv_export_single",
    "text_sink",
    "as_text_columns",
]
