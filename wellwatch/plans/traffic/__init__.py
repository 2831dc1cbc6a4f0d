"""Metrics and reports derived from the request log."""
