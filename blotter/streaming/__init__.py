"""Structured Streaming loads: polled extracts merged into stored sets, and folders of CSV drops appended to a table."""
