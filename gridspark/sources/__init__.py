"""Table readers (batch and stream) and table sinks."""

from gridspark.sources.tables import SCHEMAS, read_table, stream_table, table_path

__all__ = ["SCHEMAS", "read_table", "stream_table", "table_path"]
