"""Structured Streaming with file sources and idempotent sinks that tolerate batch replays."""
