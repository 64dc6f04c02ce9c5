"""Reports that combine findings from multiple detectors."""
