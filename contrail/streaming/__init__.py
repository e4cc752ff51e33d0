"""Structured Streaming: decode the flight topic, land it, and keep running views of it."""
