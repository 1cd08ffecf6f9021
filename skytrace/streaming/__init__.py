"""Structured Streaming jobs over the position feed and the detail fetches."""
