"""Shared helpers for feed line parsing and for time, distance and speed calculations."""
