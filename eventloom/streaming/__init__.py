"""Structured Streaming jobs that keep the report tables current as events arrive."""
