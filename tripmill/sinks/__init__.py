"""Writers for Parquet datasets, catalog tables and incrementally updated tables."""
