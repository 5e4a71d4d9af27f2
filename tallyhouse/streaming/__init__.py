"""Execution and state management for restartable Structured Streaming jobs."""
