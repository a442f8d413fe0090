"""Readers for the raw inputs: Parquet tables, landed CSV rows and broker messages."""

from viewcraft.sources.tables import TABLE_SCHEMAS, read_table, table_path

__all__ = ["TABLE_SCHEMAS", "read_table", "table_path"]
