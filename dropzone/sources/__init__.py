"""Sources: the stats export (Parquet or headered CSV text) and companion tables."""

from dropzone.sources.export import (
    EXPORT_COLUMNS,
    EXPORT_SCHEMA,
    ordered_preview,
    read_export,
    read_export_csv,
    read_table,
    schema_listing,
    table_path,
    write_export_csv,
)

__all__ = [
    "EXPORT_COLUMNS", "EXPORT_SCHEMA", "ordered_preview", "read_export", "read_export_csv",
    "read_table", "schema_listing", "table_path", "write_export_csv",
]
