"""Readers and writers for the rating service's tables and text exports."""

from marquee.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
