"""Structured Streaming jobs: the live matcher and the streams beside it."""
