"""Structured Streaming jobs: event-time windows with watermarks, processing-time word counts."""
