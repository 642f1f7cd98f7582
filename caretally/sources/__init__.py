"""Readers and writers for Parquet tables, CSV extracts, the warehouse, the catalog and JDBC."""
