"""Threshold alerts, pollution episodes and anomaly detection."""
