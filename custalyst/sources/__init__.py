"""Sources: Parquet tables and landed text files."""

from custalyst.sources.tables import TABLES, read_table, stream_table, table_path
from custalyst.sources.text import (
    scan_ordered_text_lines, scan_positional_csv, scan_text_lines, scan_totals_tsv,
)

__all__ = [
    "TABLES", "read_table", "scan_ordered_text_lines", "scan_positional_csv", "scan_text_lines",
    "scan_totals_tsv", "stream_table", "table_path",
]
