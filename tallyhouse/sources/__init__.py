"""Readers and writers for Parquet tables, CSV source files and exports, and JSON Lines feeds."""
