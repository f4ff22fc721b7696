"""Cleaned time series and dashboard summaries."""
