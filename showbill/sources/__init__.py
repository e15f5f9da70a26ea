"""Data I/O: typed tables, the bulk feed, atomic snapshots and scratch storage."""
