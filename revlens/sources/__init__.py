"""Sources and sinks: table readers, JSON-line parsing, staging and exports."""

from revlens.sources.constraints import check_constraints
from revlens.sources.feeds import (
    read_json_records,
    read_table,
    scan_json_catalog,
    scan_json_feed,
    scan_landed_lines,
    scan_parquet_feed,
    scan_text_lines,
    table_path,
)
from revlens.sources.json_lines import parse_json_lines, parse_json_objects
from revlens.sources.sinks import conform_to_schema, read_jdbc, write_documents, write_jdbc, write_keyed_table
from revlens.sources.staging import checkpoint_root, run_folder, stage_table

__all__ = [
    "check_constraints",
    "checkpoint_root",
    "conform_to_schema",
    "parse_json_objects",
    "parse_json_lines",
    "read_jdbc",
    "read_json_records",
    "read_table",
    "run_folder",
    "scan_json_catalog",
    "scan_json_feed",
    "scan_landed_lines",
    "scan_parquet_feed",
    "scan_text_lines",
    "stage_table",
    "table_path",
    "write_documents",
    "write_jdbc",
    "write_keyed_table",
]
