"""Disk drives: failure rates and health time series from daily readings."""
