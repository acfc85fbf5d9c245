"""Table sources and sinks."""

from quarry.sources.tables import read_table, read_csv, write_csv, write_parquet

__all__ = ["read_table", "read_csv", "write_csv", "write_parquet"]
