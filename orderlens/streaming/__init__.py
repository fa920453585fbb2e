"""Structured Streaming jobs: orders kept current from the feeds, and the
anomaly monitor re-evaluated as orders arrive and on a clock."""
