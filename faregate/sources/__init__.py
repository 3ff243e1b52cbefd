"""Readers: Parquet tables, trip CSV files in their two dialects, JSON documents, JDBC."""
