"""Counts, averages and trends for dashboards and fleet planning."""
