"""Data quality checks and cleansing for landed files, raw reports, labels and feeds."""
