"""Back-office corrections: pick the latest correction per trip and apply it to the trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.rules import is_positive, round2
from strata.operators.daily import utc_date
from strata.operators.sizing import DEFAULT_BROADCAST_BYTES, fits_broadcast, maybe_broadcast

# The trip columns a correction replaces; a NULL in the correction overwrites the trip's value.
CORRECTED_COLUMNS = ("fare_amount", "tip_amount", "tolls_amount", "total_amount", "payment_type")


def latest_corrections(
    corrections: DataFrame,
    key: str = "trip_id",
    order: str = "corrected_at",
    columns: Sequence[str] = CORRECTED_COLUMNS,
) -> DataFrame:
    """One row per non-NULL key: the correction with the greatest ``order`` value.

    A NULL time loses to any time. Ties on time are broken by the corrected values themselves, so
    the pick is reproducible. ``max`` over a struct is an ordinary aggregate: it combines rows
    map-side, so a trip with many corrections never gathers them in one task.
    """
    packed = F.struct(F.col(order).alias("__order"), *[F.col(c) for c in columns])
    latest = corrections.filter(F.col(key).isNotNull()).groupBy(key).agg(F.max(packed).alias("__pick"))
    return latest.select(key, *[F.col(f"__pick.{c}").alias(c) for c in columns])


def apply_corrections(
    trips: DataFrame,
    latest: DataFrame,
    key: str = "trip_id",
    columns: Sequence[str] = CORRECTED_COLUMNS,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Replace ``columns`` of every trip row that has a correction; other rows and columns stay.

    No row is added or removed: this is a left join on a key that is unique in ``latest``. The
    corrections are broadcast when a bounded count shows they are small; otherwise both sides are
    shuffled on the key, with the trips on the left where adaptive execution can split a hot key.
    Trips with a NULL key cannot have a correction and bypass the join.
    """
    tagged = latest.select(F.col(key).alias("__ckey"), *[F.col(c).alias(f"__c_{c}") for c in columns], F.lit(True).alias("__hit"))
    if fits_broadcast(tagged, max_broadcast_bytes):
        tagged = F.broadcast(tagged)
    joined = trips.filter(F.col(key).isNotNull()).join(tagged, F.col(key) == F.col("__ckey"), "left")
    hit = F.col("__hit").isNotNull()
    types = dict(trips.dtypes)
    corrected = joined.select(
        *[
            (F.when(hit, F.col(f"__c_{c}")).otherwise(F.col(c)).cast(types[c]) if c in columns else F.col(c)).alias(c)
            for c in trips.columns
        ]
    )
    return corrected.unionByName(trips.filter(F.col(key).isNull()))


def unmatched_corrections(
    corrections: DataFrame, trips: DataFrame, key: str = "trip_id", max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """Corrections that change nothing: a NULL key or a key naming no trip.

    The trips are far more than the corrections, so they are first reduced to corrected ones; while
    the corrected keys fit a broadcast, no trip id is shuffled but theirs.
    """
    named = corrections.select(key).filter(F.col(key).isNotNull()).distinct()
    found = trips.select(key).join(maybe_broadcast(named, max_broadcast_bytes), key, "left_semi").distinct()
    return corrections.join(found, key, "left_anti")


def corrected_keys(latest: DataFrame, trips: DataFrame, key: str = "trip_id") -> DataFrame:
    """Keys of trips that a correction actually touches."""
    return latest.select(key).join(trips.select(key), key, "left_semi")


def reason_code(c: str = "reason") -> "F.Column":
    """A reason as a code: the text before any colon, in lower case, trimmed, with blanks and dashes
    as ``_``. A note may follow the colon. A missing reason is ``'unspecified'``."""
    code = F.regexp_replace(F.lower(F.trim(F.split_part(F.col(c), F.lit(":"), F.lit(1)))), r"[\s-]+", "_")
    return F.when(F.col(c).isNull() | (code == ""), F.lit("unspecified")).otherwise(code)


def correction_audit(trips: DataFrame, corrections: DataFrame, key: str = "trip_id", max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Per reason code: ``corrections`` (rows), ``unmatched`` (no trip id, or naming no trip),
    ``applied_rows`` (trip rows whose latest correction carries this reason) and, among those,
    the rows whose fare changes and the rows the change moves into or out of silver (positive
    fare, positive distance, a pickup zone).

    Every count is a partial aggregation over a join of the trips with one row per corrected
    key, so neither a reason nor a trip is gathered in one task.
    """
    coded = corrections.withColumn("reason_code", reason_code("reason"))
    totals = coded.groupBy("reason_code").agg(F.count(F.lit(1)).alias("corrections"))
    unmatched = unmatched_corrections(coded, trips, key, max_broadcast_bytes).groupBy("reason_code").agg(F.count(F.lit(1)).alias("unmatched"))
    latest = latest_corrections(coded, key, columns=("fare_amount", "reason_code")).withColumnRenamed("fare_amount", "__new_fare")
    if fits_broadcast(latest, max_broadcast_bytes):
        latest = F.broadcast(latest)
    pairs = trips.filter(F.col(key).isNotNull()).select(key, "fare_amount", "trip_distance", "pickup_zip").join(latest, key)
    rest_ok = is_positive("trip_distance") & F.col("pickup_zip").isNotNull()
    ok_before = F.coalesce(is_positive("fare_amount") & rest_ok, F.lit(False))
    ok_after = F.coalesce(is_positive("__new_fare") & rest_ok, F.lit(False))
    applied = pairs.groupBy("reason_code").agg(
        F.count(F.lit(1)).alias("applied_rows"),
        F.count_if(~F.col("fare_amount").eqNullSafe(F.col("__new_fare"))).alias("fare_changed_rows"),
        F.count_if(~ok_before & ok_after).alias("entered_silver_rows"),
        F.count_if(ok_before & ~ok_after).alias("left_silver_rows"),
    )
    counts = ("unmatched", "applied_rows", "fare_changed_rows", "entered_silver_rows", "left_silver_rows")
    out = totals.join(unmatched, "reason_code", "left").join(applied, "reason_code", "left")
    return out.select("reason_code", F.col("corrections"), *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def revenue_restatements(trips: DataFrame, corrections: DataFrame) -> DataFrame:
    """How corrections changed each zone's trips and revenue, by the UTC day they were made.

    A correction sets the fare of every row of its trip from then on. One without a time precedes the
    others, and its day is NULL; at equal times the greatest fare applies last. A row counts while its
    fare and distance are positive and it has a zone. A day is listed where a row's state at its end
    differs from that at its start: it began or ceased to count, or changed its fare while counting.

    Corrections are reduced to the last one of each trip and day, so those of one trip are as many as days.
    """
    day_end = F.max(F.struct("corrected_at", "fare_amount"))["fare_amount"]
    known = corrections.where(F.col("trip_id").isNotNull()).withColumn("corrected_on", utc_date("corrected_at"))
    days = known.groupBy("trip_id", "corrected_on").agg(day_end.alias("after"))
    earlier = Window.partitionBy("trip_id").orderBy(F.asc_nulls_first("corrected_on"))
    steps = days.select("*", F.lag("after").over(earlier).alias("before"), (F.row_number().over(earlier) == 1).alias("first"))

    placed = trips.where(is_positive("trip_distance") & F.col("pickup_zip").isNotNull()).select("trip_id", "pickup_zip", "fare_amount")
    changed = placed.join(maybe_broadcast(steps), "trip_id").withColumn("before", F.when(F.col("first"), F.col("fare_amount")).otherwise(F.col("before")))
    counts = lambda fare: F.coalesce(is_positive(fare), F.lit(False))
    changed = changed.where((counts("before") | counts("after")) & ~F.col("before").eqNullSafe(F.col("after")))
    value = lambda fare: F.when(counts(fare), F.col(fare)).otherwise(0.0)
    return changed.groupBy("pickup_zip", "corrected_on").agg(
        F.sum(counts("after").cast("long") - counts("before").cast("long")).alias("trips_change"),
        round2(F.sum(value("after") - value("before"))).alias("revenue_change"),
    )
