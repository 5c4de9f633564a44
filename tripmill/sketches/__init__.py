"""Approximate queries backed by sketches that are far smaller than the trip data."""
