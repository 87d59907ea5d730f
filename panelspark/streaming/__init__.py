"""Structured Streaming jobs: daily weather, page landing and the serving panel kept current."""
