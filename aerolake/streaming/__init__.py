"""Structured Streaming jobs over live arrivals."""
