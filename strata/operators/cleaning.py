"""Bronze to silver: drop invalid trips, derive fare per mile, stamp the update time.

All three steps are narrow (no shuffle). The two validity predicates are plain comparisons, so the
optimizer pushes them into the Parquet scan as ``PushedFilters``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from strata.functions.rules import guarded_ratio, is_positive, run_clock

FARE = "fare_amount"
DISTANCE = "trip_distance"
FARE_PER_MILE = "fare_per_mile"
UPDATED_AT = "updated_at"


def filter_positive(df: DataFrame, fare: str = FARE, distance: str = DISTANCE) -> DataFrame:
    """Keep rows whose fare and distance are both positive; NULL in either drops the row."""
    return df.filter(is_positive(fare) & is_positive(distance))


def with_fare_per_mile(df: DataFrame, fare: str = FARE, distance: str = DISTANCE, out: str = FARE_PER_MILE) -> DataFrame:
    """Add ``fare / distance`` rounded to 2 places, or 0.0 where the distance is not positive."""
    return df.withColumn(out, guarded_ratio(fare, distance))


def silver_clean(df: DataFrame, now: datetime | str | None = None) -> DataFrame:
    """The silver transform: filter, add ``fare_per_mile``, add ``updated_at``; keep every column.

    The transform needs only the columns it names and carries any others through unchanged.
    """
    cleaned = with_fare_per_mile(filter_positive(df))
    if UPDATED_AT in cleaned.columns:
        cleaned = cleaned.drop(UPDATED_AT)
    return cleaned.withColumn(UPDATED_AT, run_clock(now))
