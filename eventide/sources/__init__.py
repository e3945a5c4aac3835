"""Readers: event tables, text lines, streams and custom sources."""

from eventide.sources.tables import read_lines, read_table, stream_table, table_path

__all__ = ["read_lines", "read_table", "stream_table", "table_path"]
