"""Spark query plan utilities: size estimation, lineage truncation, execution and timing."""
