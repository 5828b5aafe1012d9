"""Readers and writers for Parquet and CSV tables, depot exports, JSON requests and results."""
