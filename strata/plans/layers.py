"""The four layer jobs: bronze, silver, gold, reporting.

Each job writes one table and the next job reads it back by name, so a failed layer can be rerun
alone and every layer boundary cuts the lineage. A full refresh is the four jobs in order.

Every write replaces rows with ``insertInto(overwrite=True)`` into a table created once with its
comment and properties, so the metadata survives reruns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.rules import SILVER_RULES, Rule
from strata.operators.cleaning import silver_clean
from strata.operators.metrics import by_revenue, trip_metrics
from strata.operators.quality import REPORT_SCHEMA, expect, observed_counts
from strata.operators.sizing import maybe_broadcast
from strata.plans.trips import BRONZE, GOLD, LAYER_PROPERTIES, LAYERS, REPORTING, SILVER, Layer
from strata.sinks.catalog import create_table, create_table_sql, is_streaming_sink_folder, partition_columns, qualify, set_metadata, table_location
from strata.sinks.replace import replace_rows
from strata.sinks.writers import overwrite
from strata.sources.tables import read_ingest

EXPECTATION_LOG = "expectation_log"
EXPECTATION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        *REPORT_SCHEMA.fields,
        T.StructField("checked_at", T.TimestampType()),
    ]
)


@dataclass(frozen=True)
class LayerTables:
    """Qualified names of the layer tables in one database."""

    database: str | None = None

    def name(self, layer: Layer) -> str:
        return qualify(self.database, layer.name)

    @property
    def bronze(self) -> str:
        return self.name(BRONZE)

    @property
    def silver(self) -> str:
        return self.name(SILVER)

    @property
    def gold(self) -> str:
        return self.name(GOLD)

    @property
    def reporting(self) -> str:
        return self.name(REPORTING)

    @property
    def expectation_log(self) -> str:
        return qualify(self.database, EXPECTATION_LOG)


def layer_ddl(tables: LayerTables, layer: Layer) -> str:
    """The statement that creates one layer table (if absent) with its comment and properties."""
    return create_table_sql(tables.name(layer), layer.schema, layer.comment, LAYER_PROPERTIES)


def create_layer_tables(spark: SparkSession, tables: LayerTables) -> None:
    """Create the four layer tables, with comments and properties, where they do not exist yet."""
    for layer in LAYERS:
        create_table(spark, tables.name(layer), layer.schema, layer.comment, LAYER_PROPERTIES)
    create_table(spark, tables.expectation_log, EXPECTATION_LOG_SCHEMA)


def ensure_layer_metadata(spark: SparkSession, tables: LayerTables) -> None:
    """Re-attach the fixed comment and properties, e.g. to a table created by another writer."""
    for layer in LAYERS:
        if spark.catalog.tableExists(tables.name(layer)):
            set_metadata(spark, tables.name(layer), layer.comment, LAYER_PROPERTIES)


def _write_layer(spark: SparkSession, df: DataFrame, table: str, layer: Layer) -> None:
    create_table(spark, table, layer.schema, layer.comment, LAYER_PROPERTIES)
    overwrite(df, table)


def log_expectations(spark: SparkSession, tables: LayerTables, table: str, counts) -> DataFrame:
    """Append one row per rule to the expectation log; return ``(rule, passed, failed)``."""
    create_table(spark, tables.expectation_log, EXPECTATION_LOG_SCHEMA)
    rows = F.array(
        *[
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(rule).alias("rule"),
                F.lit(action).alias("action"),
                F.lit(passed).cast("bigint").alias("passed"),
                F.lit(failed).cast("bigint").alias("failed"),
            )
            for rule, action, passed, failed in counts
        ]
    )
    report = spark.range(1).select(F.inline(rows))
    report.withColumn("checked_at", F.current_timestamp()).write.insertInto(tables.expectation_log)
    return report.select("rule", "passed", "failed")


def refresh_bronze(
    spark: SparkSession,
    tables: LayerTables,
    source: str | None = None,
    now: datetime | None = None,
    rules: Sequence[Rule] = (),
) -> DataFrame | None:
    """Bronze: every source row plus ``ingestion_timestamp``. Optional rules are checked while the
    rows are written (warn rules keep every row) and their counts go to the expectation log;
    the report is returned when rules are given."""
    df = read_ingest(spark, source, now)
    if not rules:
        _write_layer(spark, df, tables.bronze, BRONZE)
        return None
    checked, obs = expect(df, rules, name=f"bronze_{id(df)}")
    _write_layer(spark, checked, tables.bronze, BRONZE)
    return log_expectations(spark, tables, tables.bronze, observed_counts(obs, rules))


def refresh_silver(
    spark: SparkSession, tables: LayerTables, now: datetime | None = None, rules: Sequence[Rule] = SILVER_RULES
) -> DataFrame:
    """Silver: clean bronze, check the expectations, drop rows failing a drop rule.

    The expectation counts are gathered during the write (no second pass) and appended to the
    expectation log; the per-rule report is returned.
    """
    cleaned = silver_clean(spark.table(tables.bronze), now)
    checked, obs = expect(cleaned, rules, name=f"silver_{id(cleaned)}")
    _write_layer(spark, checked, tables.silver, SILVER)
    return log_expectations(spark, tables, tables.silver, observed_counts(obs, rules))


def refresh_gold(spark: SparkSession, tables: LayerTables) -> None:
    """Gold: per-zone metrics of the stored silver table. Tables have no order, so none is paid
    for here; readers sort with :func:`strata.operators.metrics.by_revenue`."""
    _write_layer(spark, trip_metrics(spark.table(tables.silver)), tables.gold, GOLD)


def refresh_reporting(spark: SparkSession, tables: LayerTables) -> None:
    """Reporting: an unchanged copy of the stored gold table."""
    _write_layer(spark, spark.table(tables.gold), tables.reporting, REPORTING)


def full_refresh(
    spark: SparkSession, tables: LayerTables, source: str | None = None, now: datetime | None = None
) -> DataFrame:
    """All four layers in order; returns the silver expectation report."""
    create_layer_tables(spark, tables)
    refresh_bronze(spark, tables, source, now)
    report = refresh_silver(spark, tables, now)
    refresh_gold(spark, tables)
    refresh_reporting(spark, tables)
    return report


def erase_trips(spark: SparkSession, tables: LayerTables, requests: DataFrame, key: str = "trip_id") -> None:
    """Remove every row of the requested trips from bronze and silver and restate gold and reporting.

    Ids match exactly; NULL and unknown ids erase nothing, and erasing again changes nothing. For layers
    of full refreshes; those loaded incrementally have :func:`strata.streaming.layers.erase_loaded_trips`.
    """
    for table in (tables.bronze, tables.silver):
        if partition_columns(spark, table) or is_streaming_sink_folder(spark, table_location(spark, table)):
            raise ValueError(f"{table} is loaded incrementally; later runs would bring the trips back")
    ids = requests.select(key).filter(F.col(key).isNotNull()).distinct()
    for table in (tables.bronze, tables.silver):
        replace_rows(spark.table(table).join(maybe_broadcast(ids), key, "left_anti"), table)
    refresh_gold(spark, tables)
    refresh_reporting(spark, tables)


def gold_sorted(spark: SparkSession, tables: LayerTables) -> DataFrame:
    return by_revenue(spark.table(tables.gold))


def layer_metadata(spark: SparkSession, tables: LayerTables, keys: Sequence[str] = tuple(LAYER_PROPERTIES)) -> DataFrame:
    """``(table_name, comment, property_key, property_value)`` for each layer table and property.

    Reads catalog metadata only; no table data is scanned.
    """
    frames = []
    for layer in LAYERS:
        name = tables.name(layer)
        comment = spark.catalog.getTable(name).description
        props = spark.sql(f"SHOW TBLPROPERTIES {name}").filter(F.col("key").isin(list(keys)))
        frames.append(
            props.select(
                F.lit(layer.name).alias("table_name"),
                F.lit(comment).cast("string").alias("comment"),
                F.col("key").alias("property_key"),
                F.col("value").alias("property_value"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
