"""Structured Streaming jobs. Each recovers from its checkpoint without losing or duplicating rows."""
