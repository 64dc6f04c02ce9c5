"""Telemetry data quality checks for invalid values, faulty units and delivery problems."""
