"""Structured Streaming versions of the change-feed jobs."""
