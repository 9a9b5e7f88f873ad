"""Batch jobs, grouped by domain. Adjacent ``sql`` folders hold DuckDB reference queries for the tests."""
