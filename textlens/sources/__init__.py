"""Table sources and sinks: declared schemas, checked reads, file formats."""

from textlens.sources.schemas import SCHEMAS
from textlens.sources.tables import read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
