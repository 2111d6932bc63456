"""Structured Streaming jobs: upserts, maintained reports, line validation and arrival profiles."""
