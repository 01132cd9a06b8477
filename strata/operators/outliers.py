"""Values far from those of their peers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.sizing import maybe_broadcast


def _finite_positive(c: str) -> Column:
    return (F.col(c) > 0) & (F.col(c) < float("inf"))


def fare_outliers(trips: DataFrame, spread: float = 3.0) -> DataFrame:
    """Trips whose fare lies more than ``spread`` interquartile ranges outside the quartiles of the fares
    of their peers: trips of the same tariff and the same whole miles. Rows whose fare or distance is
    not a finite positive number take no part.

    Fares are counted per peer group and value before they meet, so a task that finds the exact
    quartiles of a common group holds its different fares, not its trips.
    """
    peers = ["rate_code_id", "miles"]
    valid = trips.where(_finite_positive("fare_amount") & _finite_positive("trip_distance")).withColumn("miles", F.floor("trip_distance"))
    counted = valid.groupBy(*peers, "fare_amount").agg(F.count("*").alias("n"))
    quartiles = counted.groupBy(*peers).agg(F.percentile("fare_amount", [0.25, 0.75], F.col("n")).alias("q"))
    low, high = F.col("q")[0], F.col("q")[1]
    limits = quartiles.select(
        F.col("rate_code_id").alias("__rate"), F.col("miles").alias("__miles"), (low - spread * (high - low)).alias("lower_limit"), (high + spread * (high - low)).alias("upper_limit")
    )
    same = F.col("rate_code_id").eqNullSafe(F.col("__rate")) & (F.col("miles") == F.col("__miles"))
    outside = (F.col("fare_amount") < F.col("lower_limit") - 0.001) | (F.col("fare_amount") > F.col("upper_limit") + 0.001)
    found = valid.join(maybe_broadcast(limits), same).where(outside)
    return found.select("trip_id", "rate_code_id", "trip_distance", "fare_amount", "lower_limit", "upper_limit")
