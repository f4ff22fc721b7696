"""Spatial analysis of neighbouring sites, and pollution maps."""
