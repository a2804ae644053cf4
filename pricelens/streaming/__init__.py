"""Resumable Structured Streaming jobs over arriving page captures."""
