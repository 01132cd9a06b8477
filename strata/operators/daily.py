"""Trips and revenue per zone and day, restated when late or re-sent trips arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.rules import round2

DAY = "pickup_date"
ZONE_DAY = ("pickup_zip", DAY)


def utc_date(time: str) -> Column:
    """The date of a time in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))


def trips_of_days(silver: DataFrame) -> DataFrame:
    """One row per zone, day and trip, with the trip's greatest fare; rows without a zone or time are left out."""
    placed = silver.withColumn(DAY, utc_date("pickup_datetime")).dropna(subset=list(ZONE_DAY))
    return one_fare(placed)


def one_fare(trips: DataFrame) -> DataFrame:
    return trips.groupBy("pickup_zip", "trip_id", DAY).agg(F.max("fare_amount").alias("fare_amount"))


def zone_days(trips: DataFrame) -> DataFrame:
    """Every zone's trips and revenue on the days of :func:`trips_of_days`."""
    return trips.groupBy(*ZONE_DAY).agg(F.count("*").alias("trips"), F.sum("fare_amount").alias("revenue"))


def beside_week_before(days: DataFrame) -> DataFrame:
    """Every zone's days with their figures beside those of seven days earlier, 0 where there were none,
    up to the latest day of any zone."""
    figures = ("trips", "revenue")
    own = days.select(*ZONE_DAY, *figures, *[F.lit(0).cast(t).alias(f"{c}_week_before") for c, t in zip(figures, ("long", "double"))])
    earlier = days.select(
        "pickup_zip", F.date_add(DAY, 7).alias(DAY), F.lit(0).cast("long").alias("trips"), F.lit(0.0).alias("revenue"), *[F.col(c).alias(f"{c}_week_before") for c in figures]
    )
    latest = days.agg(F.max(DAY)).scalar()
    both = own.unionByName(earlier.where(F.col(DAY) <= latest)).groupBy(*ZONE_DAY)
    return both.agg(
        F.sum("trips").alias("trips"),
        round2(F.sum("revenue")).alias("revenue"),
        F.sum("trips_week_before").alias("trips_week_before"),
        round2(F.sum("revenue_week_before")).alias("revenue_week_before"),
    )
