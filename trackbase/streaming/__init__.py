"""Structured Streaming jobs over landing folders: slices as they land, record deliveries."""
