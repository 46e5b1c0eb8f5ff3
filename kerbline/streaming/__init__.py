"""Structured Streaming jobs that process incoming feed records."""
