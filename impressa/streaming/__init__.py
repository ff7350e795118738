"""Structured Streaming jobs: row features, running user profiles and request scoring."""
