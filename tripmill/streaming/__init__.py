"""Structured Streaming jobs that process each landed file once and resume from a checkpoint."""
