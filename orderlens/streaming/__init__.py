"""Structured Streaming jobs that keep the order facts and their reports current."""
