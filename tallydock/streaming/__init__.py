"""Named, restartable Structured Streaming jobs."""
