"""Ingestion of daily drops into the raw zone, with data quality checks and reconciliation."""
