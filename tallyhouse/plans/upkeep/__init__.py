"""Incrementally maintained tables that tolerate interrupted loads and replayed batches."""
