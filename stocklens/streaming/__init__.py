"""Structured Streaming jobs that keep results current while files arrive."""
