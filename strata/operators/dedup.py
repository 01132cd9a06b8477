"""Deduplication on a key and the duplicate-delivery report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.keyset import split_repeated
from strata.operators.sizing import DEFAULT_BROADCAST_BYTES, fits_broadcast
from strata.session import ensure_checkpoint_dir


def require_keys(keys: Sequence[str] | None) -> list[str]:
    """Reject a missing or empty key list: deduplicating on no columns collapses a batch to one row."""
    if not keys:
        raise ValueError("a non-empty list of key columns is required")
    return list(keys)


def dedup_keys(df: DataFrame, keys: Sequence[str], latest_by: Sequence[str | Column] | None = None) -> DataFrame:
    """Keep one whole row per key; NULL keys form one group.

    Without ``latest_by`` the survivor is any row of the group (``dropDuplicates``). With it, the
    survivor is the row that is greatest by those columns, ties broken by the remaining columns,
    so the choice is reproducible. Both forms are aggregations that combine rows map-side before
    the shuffle, so a key holding a large share of the rows costs one row per task, not a window
    over the whole group in one task.
    """
    keys = require_keys(keys)
    if not latest_by:
        return df.dropDuplicates(keys)
    order = [F.col(c) if isinstance(c, str) else c for c in latest_by]
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"__order{i}") for i, o in enumerate(order)], *[F.col(c) for c in rest])
    picked = df.groupBy(*keys).agg(F.max(packed).alias("__pick"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"__pick.{c}").alias(c) for c in df.columns])


def dedup_few(df: DataFrame, key: str, latest_by: Sequence[str | Column]) -> DataFrame:
    """:func:`dedup_keys` on one key for a table in which few rows repeat it: only these are shuffled in
    full. ``df`` is read three times, so it should be stored."""
    repeated, others = split_repeated(df, key)
    return dedup_keys(repeated, [key], latest_by).unionByName(others)


def duplicate_report(
    df: DataFrame, key: str = "trip_id", columns: Sequence[str] | None = None, max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """Keys delivered more than once: ``copies`` (rows) and ``versions`` (distinct rows).

    Two NULLs and two NaNs count as equal, as in grouping. Keys are counted first, and while those
    that repeat fit a broadcast, only their rows are compared in full; otherwise all rows are. Every
    step is an aggregation that combines rows map-side before its shuffle: exact repeats collapse before the rows move, and
    distinct versions of one key spread over tasks by their full-row hash. So a key delivered a
    huge number of times never lands in one task; the second shuffle moves only one
    ``(key, count)`` row per version and task.
    """
    columns = list(columns or df.columns)
    if key not in columns:
        raise ValueError(f"key {key!r} must be among the compared columns")
    ensure_checkpoint_dir(df.sparkSession)
    repeated = df.groupBy(F.col(key).alias("__key")).agg(F.count(F.lit(1)).alias("__n")).filter("__n >= 2").select("__key").checkpoint()
    if fits_broadcast(repeated, max_broadcast_bytes):
        df = df.join(F.broadcast(repeated), F.col(key).eqNullSafe(F.col("__key")), "left_semi")
    versions = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("__n"))
    return (
        versions.groupBy(key)
        .agg(F.sum("__n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .filter(F.col("copies") >= 2)
    )
