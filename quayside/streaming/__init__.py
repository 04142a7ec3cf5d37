"""Consume and publish message streams with Structured Streaming."""
