"""Targets: versioned Parquet tables and JDBC upserts."""
