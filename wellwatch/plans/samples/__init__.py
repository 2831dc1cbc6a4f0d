"""Merge, resample, summarize and audit stored time series."""
