"""Spec-driven ETL that loads source CSV files into raw and clean tables."""
