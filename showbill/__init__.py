"""Analytics and batch processing for a live-music booking business, on PySpark."""

from showbill.sources.tables import Tables, load_tables, write_tables

__all__ = ["Tables", "load_tables", "write_tables"]
