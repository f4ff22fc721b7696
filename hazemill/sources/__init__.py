"""I/O for source tables, the site list, the remote API and the warehouse."""
