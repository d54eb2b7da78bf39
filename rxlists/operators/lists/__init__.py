"""Validation, history and cross-list analysis of the exported medicine lists."""
