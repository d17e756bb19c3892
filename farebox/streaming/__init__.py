"""Incremental versions of the feed products on Structured Streaming."""
