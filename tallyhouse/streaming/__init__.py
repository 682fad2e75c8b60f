"""Structured Streaming sources, sinks and triggers shared across jobs."""
