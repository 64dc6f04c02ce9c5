"""Speeding detection and fine processing."""
