"""Sources and sinks: declared schemas, Parquet/CSV readers and writers, SQL."""

from marketlens.sources.schemas import RAW_SCHEMAS
from marketlens.sources.tables import (
    load_table,
    read_raw,
    run_sql,
    table_path,
    write_report,
)
from marketlens.sources.versions import merge_rows, read_versions

__all__ = ["merge_rows", "read_versions", "RAW_SCHEMAS", "load_table", "read_raw", "run_sql", "table_path", "write_report"]
