"""Readers and writers with declared schemas."""

from tidecast.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
