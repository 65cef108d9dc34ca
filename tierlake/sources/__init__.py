"""Readers and writers for declared tables, CSV and text files, Parquet layers and merged tables."""
