"""Models fitted over the whole network."""
