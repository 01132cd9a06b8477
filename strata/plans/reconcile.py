"""Account for every delivered row after incremental loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.rules import HAS_PICKUP_ZIP, VALID_DISTANCE, VALID_FARE
from strata.plans.layers import LayerTables

OUTCOMES = ("invalid_fare", "invalid_distance", "no_pickup_zone", "already_stored", "repeated", "stored")
STAMP = "ingestion_timestamp"


class ReconciliationError(RuntimeError):
    """Rows were lost or stored too often between two layers."""


def _exact(key: str) -> list[Column]:
    """Two columns that are equal where ``key`` is, NULL included."""
    return [F.coalesce(F.col(key), F.lit("")).alias("__key"), F.col(key).isNull().alias("__null")]


def row_outcomes(bronze: DataFrame, silver: DataFrame, key: str = "trip_id") -> DataFrame:
    """``(run, outcome, row_count, fare_total)``, as far as there are such rows.

    ``silver`` holds one row per key. Loads are told apart by their stamp, which both layers keep. Of a
    load's passing rows with one key that it stored, the one with the stored fare is ``stored`` and the
    others ``repeated``. A passing row whose key silver lacks, or holds only from a later load, is ``lost``.
    """
    runs = bronze.select(STAMP).distinct().withColumn("run", F.row_number().over(Window.orderBy(STAMP)))  # one row per load
    kept = silver.select(*_exact(key), F.col("fare_amount").alias("__fare"), F.col(STAMP).alias("__stamp"))
    failed = (
        F.when(~VALID_FARE.passed(), "invalid_fare").when(~VALID_DISTANCE.passed(), "invalid_distance").when(~HAS_PICKUP_ZIP.passed(), "no_pickup_zone")
    )
    rows = bronze.select(key, "fare_amount", STAMP, failed.alias("failed"))
    counted = lambda df: df.groupBy(STAMP, "outcome").agg(F.count("*").alias("row_count"), F.sum("fare_amount").alias("fare_total"))
    invalid = counted(rows.where("failed IS NOT NULL").withColumnRenamed("failed", "outcome"))

    # One join and one grouping by the same columns, so that each layer's rows are shuffled once. NULL is a key too.
    passing = rows.where("failed IS NULL").select(*_exact(key), "fare_amount", STAMP).join(kept, ["__key", "__null"], "left")
    # Equal fares are counted and not summed, so that taking one out also works for NaN.
    same = F.col("fare_amount").eqNullSafe(F.col("__fare"))
    trips = passing.groupBy("__key", "__null", STAMP, "__stamp", "__fare").agg(
        F.count("*").alias("n"), F.count_if(same).alias("equal"), F.sum("fare_amount").alias("all"),
        F.coalesce(F.sum(F.when(~same, F.col("fare_amount"))), F.lit(0.0)).alias("rest"),
    )
    own = F.coalesce(F.col("__stamp") == F.col(STAMP), F.lit(False))
    stored = F.when(own, F.least("equal", F.lit(1))).otherwise(0)
    again = F.when(F.col("equal") > 1, F.col("rest") + (F.col("equal") - 1) * F.col("__fare")).otherwise(F.col("rest"))
    other = F.when(own, "repeated").when(F.col("__stamp") < F.col(STAMP), "already_stored").otherwise("lost")
    split = F.array(
        F.struct(F.lit("stored").alias("outcome"), stored.cast("long").alias("n"), F.when(stored == 1, F.col("__fare")).otherwise(0.0).alias("fare")),
        F.struct(other.alias("outcome"), (F.col("n") - stored).alias("n"), F.when(own, again).otherwise(F.col("all")).alias("fare")),
    )
    found = trips.select(STAMP, F.inline(split)).where("n > 0").groupBy(STAMP, "outcome").agg(F.sum("n").alias("row_count"), F.sum("fare").alias("fare_total"))
    return invalid.unionByName(found).join(F.broadcast(runs), STAMP).select("run", "outcome", "row_count", "fare_total")


def reconcile_loads(spark: SparkSession, tables: LayerTables, delivered: int | None = None) -> DataFrame:
    """One row per load and outcome, zeros included; see :func:`row_outcomes`.

    Raises :class:`ReconciliationError` when a passing row is lost, when silver, gold or reporting don't
    stand for as many trips as were stored, or when bronze doesn't hold the ``delivered`` number of rows.
    """
    found = {(r.run, r.outcome): (r.row_count, r.fare_total or 0.0) for r in row_outcomes(spark.table(tables.bronze), spark.table(tables.silver)).collect()}
    total = lambda *outcomes: sum(n for (_, outcome), (n, _) in found.items() if outcome in outcomes)
    trips = lambda table: spark.table(table).agg(F.coalesce(F.sum("total_trips"), F.lit(0))).first()[0]
    held = {"silver": spark.table(tables.silver).count(), "gold": trips(tables.gold), "reporting": trips(tables.reporting)}
    wrong = [f"{layer} stands for {n} trips, not {total('stored')}" for layer, n in held.items() if n != total("stored")]
    if total("lost"):
        wrong.append(f"{total('lost')} passing rows are not in silver")
    if delivered is not None and total("lost", *OUTCOMES) != delivered:
        wrong.append(f"bronze holds {total('lost', *OUTCOMES)} of {delivered} delivered rows")
    if wrong:
        raise ReconciliationError("; ".join(wrong))
    rows = [(run, outcome, *found.get((run, outcome), (0, 0.0))) for run in sorted({run for run, _ in found}) for outcome in OUTCOMES]
    return spark.createDataFrame(rows, "run int, outcome string, row_count long, fare_total double")
