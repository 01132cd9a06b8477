"""Batch sources: catalog tables and views by name, Parquet folders, and the ingestion stamp."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strata.functions.rules import run_clock

# Name of the raw trip source a layer reads when the caller names none.
DEFAULT_SOURCE_TABLE = "trip_records"

INGESTION_COLUMN = "ingestion_timestamp"


def scan_table(spark: SparkSession, name: str | None = None) -> DataFrame:
    """Read a table or view by name; ``None`` or ``""`` selects the raw trip source.

    Nothing is filtered or cast: the scan is lazy, so filters and projections applied later are
    pushed into the file scan by the optimizer.
    """
    return spark.read.table(name or DEFAULT_SOURCE_TABLE)


def ingest_stamp(df: DataFrame, now: datetime | str | None = None, column: str = INGESTION_COLUMN) -> DataFrame:
    """Append the run's timestamp as ``column``, replacing a column of that name if present.

    ``current_timestamp()`` is folded to one literal per query, so every row of a run shares it.
    """
    stamped = df.drop(column) if column in df.columns else df
    return stamped.withColumn(column, run_clock(now))


def read_ingest(spark: SparkSession, source: str | None = None, now: datetime | str | None = None) -> DataFrame:
    """Scan the source by name and stamp it: the bronze layer's input."""
    return ingest_stamp(scan_table(spark, source), now)


def parquet_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``: one table of a folder of Parquet tables."""
    return spark.read.parquet(parquet_path(folder, name))


def register_parquet_views(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Expose ``<folder>/<name>.parquet`` as temporary views, so jobs can address them by name."""
    frames = {}
    for name in names:
        df = read_parquet_table(spark, folder, name)
        df.createOrReplaceTempView(name)
        frames[name] = df
    return frames
