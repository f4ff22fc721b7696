"""Pipelines that build the fact table and marts from the raw table."""
