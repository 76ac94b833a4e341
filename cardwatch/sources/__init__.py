"""Readers and writers: raw tables, fraud label documents, clean-table formats."""

from cardwatch.sources.tables import read_table, table_exists, read_tables
from cardwatch.sources.labels import read_label_entries, LABEL_ENTRY_COLUMNS

__all__ = ["read_table", "table_exists", "read_tables", "read_label_entries",
           "LABEL_ENTRY_COLUMNS"
           ]
