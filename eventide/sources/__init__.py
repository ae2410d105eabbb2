"""Sources and sinks: table and line readers, line parsers, topic and store writers."""

from eventide.sources.tables import read_lines, read_table, stream_table

__all__ = ["read_lines", "read_table", "stream_table"]
