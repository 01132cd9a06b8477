"""Runnable jobs over a folder of trip tables (``<folder>/<table>.parquet``).

Each function takes ``(spark, folder)`` and returns a DataFrame. Jobs that write tables create a
fresh database for their run and return what they stored, read back by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.rules import HAS_PICKUP_ZIP, SILVER_RULES, WARN_RULES
from strata.operators import corrections as corr
from strata.operators.cleaning import filter_positive, silver_clean, with_fare_per_mile
from strata.operators.daily import DAY, beside_week_before, one_fare, trips_of_days, zone_days
from strata.operators.dedup import dedup_keys, duplicate_report
from strata.operators.history import add_publication, first_versions
from strata.operators.incremental import filter_incremental, late_rows, latest_timestamp, table_mark_micros
from strata.operators.merge import change_preview, source_conflicts
from strata.operators.metrics import ROUTE_KEY, by_revenue, trip_metrics, with_revenue_rank
from strata.operators.outliers import fare_outliers
from strata.operators.profile import approx_distinct_per_group, feed_gaps, null_profile, schema_drift_report, zone_code_variants
from strata.operators.quality import expect, observed_counts, split_invalid
from strata.operators.sizing import maybe_broadcast
from strata.plans import layers
from strata.plans.trips import BRONZE_SCHEMA, SOURCE_COLUMNS
from strata.sinks.catalog import create_table, fresh_database, qualify
from strata.sinks.replace import replace_partitions, replace_rows
from strata.sinks.writers import export_table, overwrite, write_rebalanced
from strata.sources.tables import ingest_stamp, read_parquet_table, register_parquet_views, scan_table

TRIPS = "trip_records"
ARRIVALS = "trip_arrivals"
CORRECTIONS = "trip_corrections"
SNAPSHOT = "zone_snapshot"


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_parquet_table(spark, folder, name)


def _source_view(spark: SparkSession, folder: str, name: str = TRIPS) -> str:
    register_parquet_views(spark, folder, [name])
    return name


def _run_tables(spark: SparkSession) -> layers.LayerTables:
    return layers.LayerTables(fresh_database(spark))


def silver_rows(df: DataFrame) -> DataFrame:
    """Silver rules plus the drop rule: what the silver layer stores for a batch of raw trips."""
    return silver_clean(df).filter(HAS_PICKUP_ZIP.passed())


# --- sources -----------------------------------------------------------------------------------


def scan_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw trip source by name."""
    return scan_table(spark, _source_view(spark, folder))


def stamp_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Stamp a later batch (with its extra column) with the ingestion time."""
    return ingest_stamp(_read(spark, folder, ARRIVALS))


# --- transforms --------------------------------------------------------------------------------


def positive_trips(spark: SparkSession, folder: str) -> DataFrame:
    return filter_positive(_read(spark, folder, TRIPS))


def fare_per_mile(spark: SparkSession, folder: str) -> DataFrame:
    trips = _read(spark, folder, TRIPS).select("trip_id", "fare_amount", "trip_distance")
    return with_fare_per_mile(trips)


def silver_transform(spark: SparkSession, folder: str) -> DataFrame:
    return silver_clean(_read(spark, folder, TRIPS))


def zone_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Gold measures per pickup zone over cleaned trips (NULL zone kept as a group), highest
    revenue first."""
    return by_revenue(trip_metrics(silver_clean(_read(spark, folder, TRIPS))))


def zone_revenue_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and average fare per pickup zone from raw trips, ranked by revenue."""
    return with_revenue_rank(trip_metrics(silver_rows(_read(spark, folder, TRIPS))))


def route_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Gold measures per (pickup, dropoff) zone pair; trips without a pickup zone are dropped."""
    return trip_metrics(silver_rows(_read(spark, folder, TRIPS)), keys=ROUTE_KEY, with_last_updated=False)


def trips_latest_pickup(spark: SparkSession, folder: str) -> DataFrame:
    return latest_timestamp(_read(spark, folder, TRIPS), "pickup_datetime")


def one_row_per_trip(spark: SparkSession, folder: str) -> DataFrame:
    return dedup_keys(_read(spark, folder, TRIPS), ["trip_id"])


def duplicate_trips(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_report(_read(spark, folder, TRIPS), "trip_id")


def trip_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return null_profile(_read(spark, folder, TRIPS))


def approx_trips_per_zone(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_per_group(_read(spark, folder, TRIPS), ["pickup_zip"], "trip_id", name="approx_distinct_trips")


def arrivals_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the columns of a landing batch with the bronze layout, then append the stamped
    batch to bronze only if no column changed type (new columns are added to the table)."""
    from strata.operators.profile import SchemaConflictError
    from strata.plans.trips import BRONZE, LAYER_PROPERTIES
    from strata.sinks.catalog import create_table
    from strata.sinks.writers import append_evolve

    batch = _read(spark, folder, ARRIVALS)
    report = schema_drift_report(spark, BRONZE_SCHEMA, batch.schema)
    bronze = qualify(fresh_database(spark), BRONZE.name)
    create_table(spark, bronze, BRONZE.schema, BRONZE.comment, LAYER_PROPERTIES)
    try:
        append_evolve(ingest_stamp(batch), bronze)
    except SchemaConflictError:
        pass  # a retyped column blocks the append; the report says which
    return report


# --- expectations and quarantine ---------------------------------------------------------------


def bronze_warn_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Write raw trips to bronze with the warn-only rules attached; every row is stored and the
    counts are logged with the write."""
    tables = _run_tables(spark)
    layers.refresh_bronze(spark, tables, _source_view(spark, folder), rules=WARN_RULES)
    log = spark.table(tables.expectation_log)
    return log.filter(F.col("table_name") == tables.bronze).select("rule", "passed", "failed")


def drop_missing_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a pickup zone; the number dropped is observed while the rows are stored."""
    tables = _run_tables(spark)
    kept, obs = expect(_read(spark, folder, TRIPS), [HAS_PICKUP_ZIP], name=f"zones_{tables.database}")
    target = qualify(tables.database, "trips_with_zone")
    overwrite(kept, target)
    layers.log_expectations(spark, tables, target, observed_counts(obs, [HAS_PICKUP_ZIP]))
    return spark.table(target)


def quarantine_invalid(spark: SparkSession, folder: str) -> DataFrame:
    """Split raw trips: rows passing every rule go on through the silver transform into a silver
    table; failing rows, with the rules they broke, go to a quarantine table, which is returned."""
    tables = _run_tables(spark)
    valid, invalid = split_invalid(_read(spark, folder, TRIPS), SILVER_RULES)
    overwrite(silver_clean(valid), qualify(tables.database, "silver_taxi_trips"))
    target = qualify(tables.database, "trips_quarantine")
    overwrite(invalid, target)
    return spark.table(target)


# --- high-water marks --------------------------------------------------------------------------


def arrivals_after_mark(spark: SparkSession, folder: str) -> DataFrame:
    """New arrivals strictly after the newest pickup already stored in the trips table."""
    target = _source_view(spark, folder, TRIPS)
    return filter_incremental(_read(spark, folder, ARRIVALS), target, "pickup_datetime")


def arrivals_first_load(spark: SparkSession, folder: str) -> DataFrame:
    """The same filter against a target that does not exist yet: every row passes."""
    missing = qualify(fresh_database(spark), "bronze_not_yet_created")
    return filter_incremental(_read(spark, folder, ARRIVALS), missing, "pickup_datetime")


def arrivals_late_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals a high-water-mark load would lose, stored in their own table with a reason."""
    mark = table_mark_micros(spark, _source_view(spark, folder, TRIPS), "pickup_datetime")
    late = late_rows(_read(spark, folder, ARRIVALS), "pickup_datetime", mark)
    target = qualify(fresh_database(spark), "late_trip_quarantine")
    overwrite(late, target)
    return spark.table(target)


# --- corrections -------------------------------------------------------------------------------


def corrected_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Apply each trip's latest correction; corrections naming no trip go to a quarantine table."""
    database = fresh_database(spark)
    trips, corrections = _read(spark, folder, TRIPS), _read(spark, folder, CORRECTIONS)
    overwrite(corr.unmatched_corrections(corrections, trips), qualify(database, "correction_quarantine"))
    target = qualify(database, "trips_corrected")
    overwrite(corr.apply_corrections(trips, corr.latest_corrections(corrections)), target)
    return spark.table(target)


def corrected_zone_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Gold after corrections. Gold is first published from the raw trips; then only the zones
    holding a corrected trip are recomputed from the corrected trips: their new metrics replace the
    old ones, and a zone left without valid trips goes."""
    tables = _run_tables(spark)
    layers.create_layer_tables(spark, tables)
    trips, corrections = _read(spark, folder, TRIPS), _read(spark, folder, CORRECTIONS)
    overwrite(trip_metrics(silver_rows(trips)), tables.gold)
    latest = corr.latest_corrections(corrections)
    # The zones of corrected trips, stored once as a small table of the run: the size check and
    # the join then read the same result instead of recomputing it from all trips.
    zones_table = qualify(tables.database, "corrected_zones")
    overwrite(
        trips.join(maybe_broadcast(latest.select("trip_id")), "trip_id", "left_semi").select("pickup_zip").filter(F.col("pickup_zip").isNotNull()).distinct(),
        zones_table,
    )
    touched_zones = spark.table(zones_table)
    fixed = corr.apply_corrections(trips.join(maybe_broadcast(touched_zones), "pickup_zip", "left_semi"), latest)
    untouched = spark.table(tables.gold).join(maybe_broadcast(touched_zones), "pickup_zip", "left_anti")
    replace_rows(untouched.unionByName(trip_metrics(silver_rows(fixed))), tables.gold)
    return spark.table(tables.gold)


def merge_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys where several corrections would update one stored trip: an upsert would fail."""
    return source_conflicts(_read(spark, folder, TRIPS), _read(spark, folder, CORRECTIONS), ["trip_id"])


def reporting_change_preview(spark: SparkSession, folder: str) -> DataFrame:
    """For each zone, whether publishing fresh gold over the snapshot would insert, update or keep."""
    fresh = trip_metrics(silver_rows(_read(spark, folder, TRIPS)))
    return change_preview(fresh, _read(spark, folder, SNAPSHOT))


# --- layer jobs --------------------------------------------------------------------------------


def bronze_layer(spark: SparkSession, folder: str) -> DataFrame:
    tables = _run_tables(spark)
    layers.create_layer_tables(spark, tables)
    layers.refresh_bronze(spark, tables, _source_view(spark, folder))
    return spark.table(tables.bronze)


def silver_layer(spark: SparkSession, folder: str) -> DataFrame:
    tables = _run_tables(spark)
    layers.create_layer_tables(spark, tables)
    layers.refresh_bronze(spark, tables, _source_view(spark, folder))
    layers.refresh_silver(spark, tables)
    return spark.table(tables.silver)


def gold_layer(spark: SparkSession, folder: str) -> DataFrame:
    tables = _run_tables(spark)
    layers.create_layer_tables(spark, tables)
    layers.refresh_bronze(spark, tables, _source_view(spark, folder))
    layers.refresh_silver(spark, tables)
    layers.refresh_gold(spark, tables)
    return layers.gold_sorted(spark, tables)


def reporting_layer(spark: SparkSession, folder: str) -> DataFrame:
    tables = _run_tables(spark)
    layers.full_refresh(spark, tables, _source_view(spark, folder))
    return spark.table(tables.reporting)


def refresh_all(spark: SparkSession, folder: str) -> DataFrame:
    return reporting_layer(spark, folder)


def layer_table_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Comment and properties of each layer table after a full refresh (every layer table has
    been overwritten by then, so this shows what survives a rewrite)."""
    tables = _run_tables(spark)
    layers.full_refresh(spark, tables, _source_view(spark, folder))
    return layers.layer_metadata(spark, tables)


# --- exports -----------------------------------------------------------------------------------


def export_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Export the published zone metrics, replacing whatever the export table held."""
    target = qualify(fresh_database(spark), "zone_metrics_export")
    export_table(_read(spark, folder, SNAPSHOT), target)
    return spark.table(target)


def export_silver_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Export cleaned trips partitioned by vendor (a NULL vendor gets its own partition)."""
    target = qualify(fresh_database(spark), "silver_trips_export")
    silver = silver_rows(_read(spark, folder, TRIPS))
    export_table(silver, target, partition_by=["vendor_id"])
    return spark.table(target).select(*silver.columns)


def bronze_rebalanced(spark: SparkSession, folder: str) -> DataFrame:
    """Write raw trips partitioned by vendor with file sizing, read back by name."""
    target = qualify(fresh_database(spark), "bronze_by_vendor")
    write_rebalanced(_read(spark, folder, TRIPS).select(*SOURCE_COLUMNS), target, partition_by=["vendor_id"])
    return spark.table(target).select(*SOURCE_COLUMNS)


# --- writers and incremental loads -------------------------------------------------------------


def append_with_new_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Append raw trips to a table that does not exist yet (creating it), then a later batch that
    brings an extra column (adding it); earlier rows read NULL there."""
    from strata.sinks.writers import append_evolve

    target = qualify(fresh_database(spark), "trips_appended")
    append_evolve(_read(spark, folder, TRIPS), target)
    append_evolve(_read(spark, folder, ARRIVALS), target)
    return spark.table(target)


def high_water_mark_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Two batch loads into bronze: a full first load of the trips, then the arrivals newer than
    the stored mark, deduplicated on trip id. One row of counts per run."""
    from strata.plans.incremental import load_new_rows

    target = qualify(fresh_database(spark), "bronze_incremental")
    stats = [
        load_new_rows(_read(spark, folder, TRIPS), target, "pickup_datetime", ["trip_id"]),
        load_new_rows(_read(spark, folder, ARRIVALS).select(*SOURCE_COLUMNS), target, "pickup_datetime", ["trip_id"]),
    ]
    rows = [(i + 1, s.rows_read, s.rows_new, s.rows_appended, s.mark) for i, s in enumerate(stats)]
    return spark.createDataFrame(rows, "run int, rows_read bigint, rows_new bigint, rows_appended bigint, mark timestamp")


def gold_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """Gold in its published order: highest revenue first, ties by zone, with the position as a
    column so the order survives any later shuffle (the NULL zone of unchecked silver included)."""
    return with_revenue_rank(trip_metrics(silver_clean(_read(spark, folder, TRIPS))))


def bronze_writer(spark: SparkSession, folder: str) -> DataFrame:
    """The bronze writer's two paths on one table: an append of the stamped trips (creating the
    table), then a merge of the stamped arrivals that inserts only trip ids not yet stored."""
    from strata.sinks.writers import write_bronze

    target = qualify(fresh_database(spark), "bronze_taxi_trips")
    write_bronze(ingest_stamp(_read(spark, folder, TRIPS)), target)
    write_bronze(ingest_stamp(_read(spark, folder, ARRIVALS).select(*SOURCE_COLUMNS)), target, mode="merge", merge_keys=["trip_id"])
    return spark.table(target)


def gold_writer(spark: SparkSession, folder: str) -> DataFrame:
    """The gold writer's two paths on one table: overwrite with the zone metrics of the trips,
    then a merge of the arrivals' zone metrics that replaces (not adds to) matched zones."""
    from strata.sinks.writers import write_gold

    target = qualify(fresh_database(spark), "gold_zone_metrics")
    write_gold(trip_metrics(silver_rows(_read(spark, folder, TRIPS))), target)
    write_gold(trip_metrics(silver_rows(_read(spark, folder, ARRIVALS))), target, mode="merge", merge_keys=["pickup_zip"])
    return spark.table(target)


def pickup_zone_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup zone codes that differ only by blanks or a four-digit suffix, with their row counts:
    the size of what a zone-cleaning rule would merge."""
    return zone_code_variants(_read(spark, folder, TRIPS), "pickup_zip")


def correction_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Back-office corrections per reason: how many name no trip, and how many trip rows the
    latest corrections re-price or move into or out of silver."""
    return corr.correction_audit(_read(spark, folder, TRIPS), _read(spark, folder, CORRECTIONS))


def vendor_feed_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Hours in which a vendor delivered no trips: data that never arrived, which no rule on rows
    can notice."""
    delivered = [_read(spark, folder, name).select("vendor_id", "pickup_datetime") for name in (TRIPS, ARRIVALS)]
    return feed_gaps(delivered[0].unionByName(delivered[1]))


def gold_after_silver_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Re-price stored silver trips in place by their latest corrections, rebuild the zone totals
    behind incremental gold, then go on folding new trips into them."""
    from strata.plans.incremental import fold_gold, rebuild_gold
    from strata.sinks.writers import append_evolve

    database = fresh_database(spark)
    silver, state, gold = (qualify(database, name) for name in ("silver_taxi_trips", "gold_state", "gold_zone_metrics"))
    append_evolve(silver_rows(_read(spark, folder, TRIPS).select(*SOURCE_COLUMNS)), silver)
    fold_gold(spark, silver, state, gold)

    fares = corr.latest_corrections(_read(spark, folder, CORRECTIONS), columns=["fare_amount"])
    repriced = corr.apply_corrections(spark.table(silver), fares, columns=["fare_amount"])
    replace_rows(with_fare_per_mile(filter_positive(repriced)), silver)
    rebuild_gold(spark, silver, state, gold)

    append_evolve(silver_rows(_read(spark, folder, ARRIVALS).select(*SOURCE_COLUMNS)), silver)
    fold_gold(spark, silver, state, gold)
    return spark.table(gold)


def zones_without_erased_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Erase the trips that the corrections name from every stored layer and restate the zones."""
    tables = _run_tables(spark)
    layers.full_refresh(spark, tables, _source_view(spark, folder))
    layers.erase_trips(spark, tables, _read(spark, folder, CORRECTIONS).select("trip_id"))
    return spark.table(tables.reporting)


def outlying_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Trips whose fare is far out of line with trips of the same tariff and length."""
    return fare_outliers(_read(spark, folder, TRIPS))


def restated_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """How back-office corrections changed each zone's trips and revenue day by day."""
    return corr.revenue_restatements(_read(spark, folder, TRIPS), _read(spark, folder, CORRECTIONS))


def published_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The stored history of three publications: the snapshot, gold of the trips, and gold of the trips
    and the arrivals."""
    trips, arrivals = (silver_rows(_read(spark, folder, name).select(*SOURCE_COLUMNS)) for name in (TRIPS, ARRIVALS))
    history = qualify(fresh_database(spark), "zone_metrics_history")
    first_versions(_read(spark, folder, SNAPSHOT), 1).write.saveAsTable(history)
    for publication, silver in ((2, trips), (3, trips.unionByName(arrivals))):
        replace_rows(add_publication(spark.table(history), trip_metrics(silver), publication), history)
    return spark.table(history)


def restate_days(trips: DataFrame, stored: str, days: str) -> None:
    """Add ``trips`` to the trips stored by day in ``stored`` and to the zone figures in ``days``.

    Both tables are partitioned by day, and only the days that ``trips`` touch are read and rewritten.
    """
    spark = trips.sparkSession
    if not spark.catalog.tableExists(stored):
        for df, table in ((trips.limit(0), stored), (zone_days(trips).limit(0), days)):
            create_table(spark, table, T.StructType([*[f for f in df.schema if f.name != DAY], df.schema[DAY]]), partition_by=[DAY])
    touched = [r[0] for r in trips.select(DAY).distinct().collect()]
    on_days = lambda table: spark.table(table).where(F.col(DAY).isin(touched))
    replace_partitions(one_fare(on_days(stored).unionByName(trips)), stored, [(day,) for day in touched])
    replace_partitions(zone_days(on_days(stored)), days, [(day,) for day in touched])


def zone_days_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and revenue per pickup zone and day beside those of a week earlier, after two deliveries."""
    database = fresh_database(spark)
    stored, days = qualify(database, "zone_day_trips"), qualify(database, "zone_daily_metrics")
    for name in (TRIPS, ARRIVALS):
        restate_days(trips_of_days(filter_positive(_read(spark, folder, name))), stored, days)
    return beside_week_before(spark.table(days))
