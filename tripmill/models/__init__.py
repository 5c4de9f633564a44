"""Models fitted to trip data with Spark aggregations, and their holdout evaluation metrics."""
