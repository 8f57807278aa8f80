"""Readers for monthly trip files, the zone CSV, landed JSON Lines and the ingest queue."""
