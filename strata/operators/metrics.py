"""Per-group trip metrics (the gold measures) and their foldable running state.

The aggregation is one ``groupBy().agg()``: Spark combines rows map-side (partial aggregate) before
the shuffle, so a zone holding a large share of all trips still sends one row per task, not its
rows, across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.rules import round2
from strata.session import ensure_checkpoint_dir

ZONE_KEY = ("pickup_zip",)
ROUTE_KEY = ("pickup_zip", "dropoff_zip")

METRIC_COLUMNS = ("total_trips", "total_revenue", "avg_fare", "avg_fare_per_mile", "avg_trip_distance")
LAST_UPDATED = "last_updated"


# Sums in this decimal are exact, so they do not depend on the order rows are added in.
EXACT_SUM_TYPE = "decimal(38,9)"


def exact_sum(c: str) -> Column:
    """``sum(c)`` computed in decimal, so the result is the same for any partitioning and any
    order of addition. Values are taken to 9 decimal places. A group holding NaN or an infinity
    falls back to the double sum, which is NaN or infinite whatever the order."""
    x = F.col(c)
    finite = ~(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    decimal_sum = F.sum(F.when(finite, x.cast(EXACT_SUM_TYPE)))
    non_finite = F.max(F.when(x.isNotNull() & ~finite, F.lit(1)))
    return F.when(non_finite.isNotNull(), F.sum(x)).otherwise(decimal_sum.cast("double"))


def _mean_of(c: str, exact: bool) -> Column:
    if not exact:
        return F.avg(c)
    n = F.count(c)
    return F.when(n > 0, exact_sum(c) / n)


def trip_metrics(
    df: DataFrame,
    keys: Sequence[str] = ZONE_KEY,
    with_last_updated: bool = True,
    fare: str = "fare_amount",
    ratio: str = "fare_per_mile",
    distance: str = "trip_distance",
    updated_at: str = "updated_at",
    exact: bool = False,
) -> DataFrame:
    """One row per distinct key: trip count, revenue, mean fare, mean fare per mile, mean distance.

    Sums and means are rounded to 2 places after aggregating. ``avg_fare_per_mile`` is the mean of
    the already rounded per-trip ratios, not a ratio of sums. A NULL key forms one group; NaN in a
    measure makes its sum and mean NaN.

    Double sums can differ in the last bit with the order partial sums are combined in, which can
    move a value sitting on a rounding boundary by 0.01 between runs. With ``exact`` the sums are
    decimal, so reruns give identical results at some extra aggregation cost.
    """
    total = exact_sum(fare) if exact else F.sum(fare)
    aggs = [
        F.count(F.lit(1)).alias("total_trips"),
        round2(total).alias("total_revenue"),
        round2(_mean_of(fare, exact)).alias("avg_fare"),
        round2(_mean_of(ratio, exact)).alias("avg_fare_per_mile"),
        round2(_mean_of(distance, exact)).alias("avg_trip_distance"),
    ]
    if with_last_updated:
        aggs.append(F.max(updated_at).alias(LAST_UPDATED))
    return df.groupBy(*keys).agg(*aggs)


def by_revenue(df: DataFrame, keys: Sequence[str] = ZONE_KEY) -> DataFrame:
    """Total order: highest revenue first, ties broken on the key so the order is reproducible."""
    return df.orderBy(F.col("total_revenue").desc(), *[F.col(k).asc() for k in keys])


def row_numbers(df: DataFrame, order: Sequence[Column], name: str, partitions: int | None = None) -> DataFrame:
    """Number the rows 1, 2, ... in ``order`` (which should be total) without gathering them in
    one task.

    Rows are range-partitioned on the order and checkpointed with their places (every range exchange
    samples boundaries of its own, so the rows counted must be the rows numbered), sorted within each partition, and numbered by their position there
    plus the number of rows in all earlier partitions. Only one row per partition is combined
    into those offsets, so the work stays spread over ``partitions`` tasks.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    placed = ranged.withColumn("__part", F.spark_partition_id()).withColumn(
        "__pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    ).checkpoint()
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("__part")
        .agg(F.count(F.lit(1)).alias("__rows"))
        .withColumn("__offset", F.coalesce(F.sum("__rows").over(before), F.lit(0)))
        .select("__part", "__offset")
    )
    # One offset per partition: at most ``n`` rows, so broadcasting them is bounded by construction.
    numbered = placed.join(F.broadcast(offsets), "__part")
    return numbered.withColumn(name, (F.col("__offset") + F.col("__pos") + 1).cast("int")).drop("__part", "__pos", "__offset")


def with_revenue_rank(metrics: DataFrame, keys: Sequence[str] = ZONE_KEY, name: str = "revenue_rank") -> DataFrame:
    """Number metric rows 1, 2, ... by rounded revenue descending, ties by key ascending."""
    return row_numbers(metrics, [F.col("total_revenue").desc(), *[F.col(k).asc() for k in keys]], name)


# ---------------------------------------------------------------------------------------------
# Foldable state: unrounded counts and sums, so batches can be combined without a rescan.
# ---------------------------------------------------------------------------------------------

STATE_SUMS = ("fare_sum", "fare_n", "ratio_sum", "ratio_n", "distance_sum", "distance_n")


def metric_state(
    df: DataFrame,
    keys: Sequence[str] = ZONE_KEY,
    fare: str = "fare_amount",
    ratio: str = "fare_per_mile",
    distance: str = "trip_distance",
    updated_at: str = "updated_at",
) -> DataFrame:
    """Per-key partial state: row count, per-measure sum and non-NULL count, latest update."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(fare).alias("fare_sum"),
        F.count(fare).alias("fare_n"),
        F.sum(ratio).alias("ratio_sum"),
        F.count(ratio).alias("ratio_n"),
        F.sum(distance).alias("distance_sum"),
        F.count(distance).alias("distance_n"),
        F.max(updated_at).alias(LAST_UPDATED),
    )


def combine_states(states: Sequence[DataFrame], keys: Sequence[str] = ZONE_KEY) -> DataFrame:
    """Fold several states into one: counts and sums add up, the latest update is the maximum."""
    union = states[0]
    for s in states[1:]:
        union = union.unionByName(s)
    return union.groupBy(*keys).agg(
        F.sum("trips").alias("trips"),
        *[F.sum(c).alias(c) for c in STATE_SUMS],
        F.max(LAST_UPDATED).alias(LAST_UPDATED),
    )


def _mean(total: str, n: str) -> Column:
    # Matches avg(): NULL when the group has no non-NULL value. The guard avoids a zero division.
    return F.when(F.col(n) > 0, F.col(total) / F.col(n))


def metrics_from_state(state: DataFrame, keys: Sequence[str] = ZONE_KEY, with_last_updated: bool = True) -> DataFrame:
    """Turn a state into the published metrics, rounding only now."""
    cols = [
        *[F.col(k) for k in keys],
        F.col("trips").cast("bigint").alias("total_trips"),
        round2("fare_sum").alias("total_revenue"),
        round2(_mean("fare_sum", "fare_n")).alias("avg_fare"),
        round2(_mean("ratio_sum", "ratio_n")).alias("avg_fare_per_mile"),
        round2(_mean("distance_sum", "distance_n")).alias("avg_trip_distance"),
    ]
    if with_last_updated:
        cols.append(F.col(LAST_UPDATED))
    return state.select(*cols)
