"""Graph analysis of airports and flight routes."""
