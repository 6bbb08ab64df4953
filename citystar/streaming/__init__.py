"""Restartable incremental loads over landed day folders, built on Structured Streaming."""
