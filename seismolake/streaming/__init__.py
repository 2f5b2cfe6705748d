"""Structured Streaming jobs: stream curation, notification-triggered runs, current rows, alarms."""
