"""Composite jobs: the reports, the ingest jobs and table maintenance."""
