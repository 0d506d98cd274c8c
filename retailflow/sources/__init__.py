"""Readers for the shop's source tables: Parquet folders and JDBC databases."""
from retailflow.sources.tables import SourceTables, SchemaMismatch, read_source, source_row_counts

__all__ = ["SourceTables", "SchemaMismatch", "read_source", "source_row_counts"]
