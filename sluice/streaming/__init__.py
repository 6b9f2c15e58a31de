"""Structured Streaming jobs: available-now landing loaders and streaming reports."""
