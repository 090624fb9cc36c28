"""Input tables, declared schemas and CSV sinks."""

from stowage.sources import schemas
from stowage.sources.csv_io import (
    compact_csv,
    dated_path,
    read_csv,
    single_csv_file,
    write_csv,
    write_dated_csv,
)
from stowage.sources.tables import CatalogTables, Tables
from stowage.sources.workspace import run_dir, shared_dir

__all__ = [
    "CatalogTables",
    "Tables",
    "compact_csv",
    "dated_path",
    "read_csv",
    "run_dir",
    "schemas",
    "shared_dir",
    "single_csv_file",
    "write_csv",
    "write_dated_csv",
]
