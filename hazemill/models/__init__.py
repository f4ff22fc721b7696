"""Statistical and machine learning models.

Network-wide models are fitted from distributed aggregates or with MLlib. Per-site models
use only that site's hourly or daily time series, whose size is bounded by the date range.
"""
