"""Fault-tolerant streaming jobs that incrementally update features, reports and scores."""
