"""Domain-independent utilities for distributing joins, windows and graph algorithms evenly across the cluster."""
