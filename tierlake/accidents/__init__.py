"""Cleaning, analyses and an injury severity model for four related road accident tables."""
