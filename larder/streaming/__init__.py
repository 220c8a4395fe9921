"""Structured Streaming jobs over landed ticket lines and order lines."""
