"""Readers and writers: Parquet tables, CSV exports, the table store and JDBC."""
