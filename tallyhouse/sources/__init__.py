"""Readers for the input tables, feed files and batches."""
