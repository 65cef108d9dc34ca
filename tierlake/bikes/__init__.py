"""Bike sharing: JSON feed ingestion, station analyses and streaming over the polled feeds."""
