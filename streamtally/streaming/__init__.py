"""Restart-safe Structured Streaming jobs and the changelog state table."""
