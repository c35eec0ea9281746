"""Readers and writers: Parquet extracts, CSV, JDBC, the catalog and published datasets."""

from retailflow.sources.files import (
    append_jdbc,
    export_query,
    publish_parquet,
    read_csv_table,
    read_source_table,
    register_tables,
    write_csv,
)
from retailflow.sources.tables import read_table, read_tables

__all__ = ["append_jdbc", "export_query", "publish_parquet", "read_csv_table",
           "read_source_table", "read_table", "read_tables", "register_tables", "write_csv"]
