"""Structured Streaming jobs over the landed topic and the feed landing folder."""
