"""Table scans, sinks and scratch locations."""
