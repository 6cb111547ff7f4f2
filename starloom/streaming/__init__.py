"""Structured Streaming jobs: upserts, landing sinks and traffic analytics."""
