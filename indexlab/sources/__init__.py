"""Readers and writers: CSV tables, extracts and snapshots, workbooks, published tables."""
