"""Structured Streaming sources and queries over the message feed."""
