"""Readers and writers: files, folders and tables in and out of Spark."""

from ductile.sources.readers import (
    month_paths,
    read_table,
    scan_csv,
    scan_csv_directory,
    scan_csv_multiline,
    scan_csv_positional,
    scan_json_map,
    scan_month_range,
    scan_or_empty,
    scan_parquet,
    scan_text,
    sql_over_tables,
)
from ductile.sources.sinks import (
    sink_csv,
    sink_json_map,
    sink_jsonl,
    sink_text,
    table_append,
    table_replace,
)

__all__ = [
    "month_paths",
    "read_table",
    "scan_csv",
    "scan_csv_directory",
    "scan_csv_multiline",
    "scan_csv_positional",
    "scan_json_map",
    "scan_month_range",
    "scan_or_empty",
    "scan_parquet",
    "scan_text",
    "sql_over_tables",
    "sink_csv",
    "sink_json_map",
    "sink_jsonl",
    "sink_text",
    "table_append",
    "table_replace",
]
