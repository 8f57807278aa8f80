"""Idempotent writers for folders, partitions, tables and batch files."""
