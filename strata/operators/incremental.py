"""High-water marks: the newest timestamp of a target, and filters relative to it.

A named target is reduced to one value on the driver and put back into the plan as a literal, so
the comparison is pushed into the source scan. For a lazy DataFrame target the mark stays in the
plan as a scalar subquery instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARK = "latest_timestamp"


def latest_timestamp(df: DataFrame, column: str = "ingestion_timestamp") -> DataFrame:
    """Exactly one row: the greatest non-NULL value of ``column``, NULL for empty or all-NULL input."""
    return df.agg(F.max(column).alias(MARK))


def table_mark_micros(spark: SparkSession, table: str, column: str) -> int | None:
    """The target's mark as microseconds since the epoch; ``None`` if the table is missing or empty.

    Only a missing table counts as a first load: any other failure (a misspelt column, say)
    propagates instead of silently reloading everything. Microseconds avoid a round trip through
    a time-zone-dependent Python ``datetime``.
    """
    if not spark.catalog.tableExists(table):
        return None
    return spark.table(table).agg(F.unix_micros(F.max(column))).first()[0]


def _mark_literal(micros: int):
    return F.timestamp_micros(F.lit(micros))


def newer_than_mark(df: DataFrame, column: str, micros: int | None) -> DataFrame:
    """Rows strictly newer than the mark; all rows (NULL times included) when there is no mark."""
    if micros is None:
        return df
    return df.filter(F.col(column) > _mark_literal(micros))


def filter_incremental(
    df: DataFrame,
    target_table: str,
    timestamp_col: str = "ingestion_timestamp",
) -> DataFrame:
    """Keep rows strictly newer than the newest ``timestamp_col`` already in ``target_table``.

    Rows equal to the mark, older (late) rows and rows with a NULL time are dropped; see
    :func:`late_rows` to set them aside instead. A missing or empty target keeps every row.
    """
    micros = table_mark_micros(df.sparkSession, target_table, timestamp_col)
    return newer_than_mark(df, timestamp_col, micros)


def filter_newer_than(df: DataFrame, target: DataFrame, timestamp_col: str) -> DataFrame:
    """Lazy form of :func:`filter_incremental` for a DataFrame target: no action runs here.

    The mark is a scalar subquery (a one-row partial aggregate of the target), evaluated once
    when the query runs; no join is needed.
    """
    mark = target.agg(F.max(timestamp_col)).scalar()
    return df.filter(mark.isNull() | (F.col(timestamp_col) > mark))


def late_rows(df: DataFrame, column: str, micros: int | None, reason: str = "reason") -> DataFrame:
    """Rows a high-water-mark load would lose: a NULL time, or a time at or before the mark.

    Each row gets ``reason``: ``'no_timestamp'`` or ``'late'``. Together with
    :func:`newer_than_mark` for the same mark this partitions the input exactly. Without a mark a
    load takes every row, so nothing is late.
    """
    if micros is None:
        return df.filter(F.lit(False)).withColumn(reason, F.lit(None).cast("string"))
    ts = F.col(column)
    at_risk = df.filter(ts.isNull() | (ts <= _mark_literal(micros)))
    return at_risk.withColumn(reason, F.when(ts.isNull(), F.lit("no_timestamp")).otherwise(F.lit("late")))
