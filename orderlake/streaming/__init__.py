"""Structured Streaming jobs: publishing export records to the topic,
ingesting the topic into order lines, and landing arriving export files."""
