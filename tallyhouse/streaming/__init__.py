"""Structured Streaming jobs whose results are independent of batch boundaries, restarts and arrival delays."""
