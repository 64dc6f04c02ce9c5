"""Stopped vehicle analysis: accident alerts, underlying incidents and their impact."""
