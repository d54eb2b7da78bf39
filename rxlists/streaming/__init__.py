"""Structured Streaming jobs that merge incoming rows into stored tables."""
