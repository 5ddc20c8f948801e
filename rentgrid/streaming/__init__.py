"""Structured Streaming jobs over the raw listing scrapes and the landing area."""
