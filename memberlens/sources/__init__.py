"""Input tables (declared schemas, readers) and output tables (writers)."""

from memberlens.sources.tables import SCHEMAS, SourceTables, read_table, table_path

__all__ = ["SCHEMAS", "SourceTables", "read_table", "table_path"]
