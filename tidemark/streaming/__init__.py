"""Structured Streaming jobs over the clickstream and order feed."""
