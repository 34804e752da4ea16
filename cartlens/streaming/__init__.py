"""Streaming versions of the counting and scoring jobs."""
