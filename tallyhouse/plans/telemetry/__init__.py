"""Telemetry for monitored job runs: CPU and memory readings, run summaries and the run log."""
