"""Predefined jobs, grouped by domain.

Every public function in a `jobs` module takes a session and a source namespace (see
`sources.datasets.scan_source`) and returns a DataFrame. Jobs that write data also take
a `warehouse`, and create one in the session's shared directory if it is omitted. The `.sql`
files next to each module are independent DuckDB reference queries used by the tests.
"""
