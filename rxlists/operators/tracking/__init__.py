"""Detect new editions of a list from captured listing pages."""
