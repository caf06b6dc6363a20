"""Structured Streaming jobs driven by arriving weekly extracts."""
