"""Parsing, loading and export of the raw text feed, and the report job that runs on it."""
