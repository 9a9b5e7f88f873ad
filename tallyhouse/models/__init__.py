"""Models trained on the feeds and run telemetry. Each is evaluated on held-out data."""
