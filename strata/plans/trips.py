"""Layouts of the trip layers: column schemas, table names, comments and properties."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampType()

# The 20 columns of a raw trip record, in delivery order.
SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", S),
        T.StructField("vendor_id", I),
        T.StructField("pickup_datetime", TS),
        T.StructField("dropoff_datetime", TS),
        T.StructField("passenger_count", I),
        T.StructField("trip_distance", D),
        T.StructField("pickup_longitude", D),
        T.StructField("pickup_latitude", D),
        T.StructField("rate_code_id", I),
        T.StructField("store_and_fwd_flag", S),
        T.StructField("dropoff_longitude", D),
        T.StructField("dropoff_latitude", D),
        T.StructField("payment_type", I),
        T.StructField("fare_amount", D),
        T.StructField("surcharge", D),
        T.StructField("tip_amount", D),
        T.StructField("tolls_amount", D),
        T.StructField("total_amount", D),
        T.StructField("pickup_zip", S),
        T.StructField("dropoff_zip", S),
    ]
)
SOURCE_COLUMNS = tuple(SOURCE_SCHEMA.fieldNames())

BRONZE_SCHEMA = T.StructType([*SOURCE_SCHEMA.fields, T.StructField("ingestion_timestamp", TS)])
SILVER_SCHEMA = T.StructType(
    [*BRONZE_SCHEMA.fields, T.StructField("fare_per_mile", D), T.StructField("updated_at", TS)]
)
GOLD_SCHEMA = T.StructType(
    [
        T.StructField("pickup_zip", S),
        T.StructField("total_trips", L),
        T.StructField("total_revenue", D),
        T.StructField("avg_fare", D),
        T.StructField("avg_fare_per_mile", D),
        T.StructField("avg_trip_distance", D),
        T.StructField("last_updated", TS),
    ]
)

# Properties every layer table carries, all set to 'true'.
LAYER_PROPERTIES = {
    "pipelines.autoOptimize.managed": "true",
    "delta.autoOptimize.optimizeWrite": "true",
    "delta.autoOptimize.autoCompact": "true",
}


@dataclass(frozen=True)
class Layer:
    name: str
    comment: str
    schema: T.StructType


# The four layer tables with their fixed comments.
BRONZE = Layer("bronze_taxi_trips", "Bronze table containing raw NYC Taxi trip data", BRONZE_SCHEMA)
SILVER = Layer("silver_taxi_trips", "Silver table with cleaned and enriched taxi trip data", SILVER_SCHEMA)
GOLD = Layer("gold_zone_metrics", "Gold table with aggregated taxi metrics by pickup zone", GOLD_SCHEMA)
REPORTING = Layer(
    "reporting_zone_metrics",
    "Reporting table with gold metrics for downstream consumption and reporting",
    GOLD_SCHEMA,
)

LAYERS = (BRONZE, SILVER, GOLD, REPORTING)
