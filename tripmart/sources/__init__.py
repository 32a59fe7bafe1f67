"""Operational data sources: table schemas and readers for Parquet exports and databases."""
