"""Batch sources: named tables and views, Parquet folders, ingestion stamping."""

from strata.sources.tables import (
    DEFAULT_SOURCE_TABLE,
    INGESTION_COLUMN,
    ingest_stamp,
    parquet_path,
    read_ingest,
    read_parquet_table,
    register_parquet_views,
    scan_table,
)

__all__ = [
    "DEFAULT_SOURCE_TABLE",
    "INGESTION_COLUMN",
    "ingest_stamp",
    "parquet_path",
    "read_ingest",
    "read_parquet_table",
    "register_parquet_views",
    "scan_table",
]
