"""Produce and load stat line events, and maintain live totals with Structured Streaming."""
