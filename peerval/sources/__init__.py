"""Scans of the vendor market files, analyst inputs, catalog and logged responses."""

from peerval.sources.tables import TABLES, Tables, read_csv, read_table

__all__ = ["TABLES", "Tables", "read_csv", "read_table"]
