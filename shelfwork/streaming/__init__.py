"""Restartable Structured Streaming jobs over file sources."""
