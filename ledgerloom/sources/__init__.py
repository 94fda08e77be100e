"""Raw table schemas, readers and table sinks."""

from ledgerloom.sources.tables import RAW_SCHEMAS, Tables, read_table
from ledgerloom.sources.sinks import TableSink
from ledgerloom.sources.stored import StoredTables

__all__ = ["RAW_SCHEMAS", "StoredTables", "Tables", "read_table", "TableSink"]
