"""Structured Streaming versions of the cleansing path and the daily marts."""
