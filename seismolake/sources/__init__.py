"""Readers and writers at the edges of the lake: tables, the raw zone, notifications, the feed."""
