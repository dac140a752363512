"""Structured Streaming jobs over point deliveries."""
