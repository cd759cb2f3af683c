"""Resumable Structured Streaming services."""
