"""Readers and writers for raw data directories, CSV, Parquet tables and relational databases."""
