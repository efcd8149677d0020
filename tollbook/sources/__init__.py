"""Readers and writers for Parquet tables, CSV files, published releases and scratch space."""
