"""Ingestion from the site list and the remote service into the raw table."""
