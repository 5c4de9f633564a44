"""Incremental jobs that update stored results without reprocessing the full history."""
