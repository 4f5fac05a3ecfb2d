"""Incremental ingestion of observation extracts."""
