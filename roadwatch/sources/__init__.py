"""Readers and writers for input tables, text feeds, CSV reports and incremental tables."""
