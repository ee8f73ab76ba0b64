"""Parquet, database and streaming sources for the case tables."""
