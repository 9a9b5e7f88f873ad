"""Data quality checks on the feeds that explain or flag anomalies in the report."""
