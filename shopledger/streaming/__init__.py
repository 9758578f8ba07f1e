"""Structured Streaming jobs that keep the marts and the order state current."""
