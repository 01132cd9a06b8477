"""Versions of published metrics, each with the publication that opened it and the one that closed it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.metrics import METRIC_COLUMNS

# Rounded means may differ by a cent when sums are added in another order.
TOLERANCE = 0.015


def _alike(old: Column, new: Column) -> Column:
    close = F.coalesce(F.abs(old.cast("double") - new.cast("double")) < TOLERANCE, F.lit(False))
    return old.eqNullSafe(new) | close


def first_versions(metrics: DataFrame, publication: int) -> DataFrame:
    """Every row of a publication as a version that it opens."""
    key, *rest = metrics.columns
    return metrics.select(key, F.lit(publication).alias("opened_by"), F.lit(None).cast("int").alias("closed_by"), *rest)


def add_publication(history: DataFrame, metrics: DataFrame, publication: int, key: str = "pickup_zip") -> DataFrame:
    """The history after one more publication of ``metrics``, which have one row per key.

    A published key closes its current versions that differ from it in any measure, and opens a new one
    unless an equal one is current. Keys that are not published keep their current versions. A NULL key
    matches nothing, so its row always opens a version. Publishing the same metrics again changes nothing.
    """
    current = F.col("closed_by").isNull()
    new = metrics.select(F.col(key).alias("__key"), *[F.col(c).alias(f"__{c}") for c in METRIC_COLUMNS])
    same = reduce(lambda a, b: a & b, [_alike(F.col(c), F.col(f"__{c}")) for c in METRIC_COLUMNS])
    matched = history.join(new, current & (F.col(key) == F.col("__key")), "left")
    closed = F.when(F.col("__key").isNotNull() & ~same, F.lit(publication)).otherwise(F.col("closed_by"))
    versions = matched.withColumn("closed_by", closed).select(*history.columns)

    standing = history.where(current).select(F.col(key).alias("__key"), *[F.col(c).alias(f"__{c}") for c in METRIC_COLUMNS])
    opened = metrics.join(standing, (F.col(key) == F.col("__key")) & same, "left_anti")
    return versions.unionByName(first_versions(opened.select(key, *[c for c in metrics.columns if c != key]), publication))
