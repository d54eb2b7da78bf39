"""Readers and writers for input tables, workbooks, JSON Lines and state persisted between runs."""
