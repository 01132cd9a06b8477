"""Layer jobs end to end, the SQL forms, high-water marks and the incremental jobs."""

from __future__ import annotations

from datetime import datetime

from helpers import multiset, trip, trips_df
from pyspark.sql import functions as F

from strata.operators.cleaning import silver_clean
from strata.operators.incremental import filter_incremental, filter_newer_than, late_rows, latest_timestamp, newer_than_mark, table_mark_micros
from strata.operators.metrics import trip_metrics
from strata.plans import layers
from strata.plans.incremental import fold_gold, load_new_rows
from strata.sinks.catalog import table_comment
from strata.sinks.writers import append_evolve

# A zone with a long and a short trip, its code with a blank, a refund, and a trip without a zone or time delivered twice.
ROWS = [
    trip("long", 61.3, 18.7, "10115", pickup_datetime=datetime(2026, 3, 1, 8)),
    trip("short", 4.2, 0.6, "10115", pickup_datetime=datetime(2026, 3, 1, 8, 0, 1)),
    trip("blank", 9.9, 3.0, " 10115", pickup_datetime=datetime(2026, 3, 31, 23)),
    trip("refund", -9.9, 3.0, " 10115", pickup_datetime=datetime(2026, 3, 31, 23)),
    trip("nowhere", 7.0, 1.0, None),
    trip("nowhere", 7.0, 1.0, None),
]
METRICS = ["pickup_zip", "total_trips", "total_revenue", "avg_fare", "avg_fare_per_mile", "avg_trip_distance"]


def test_full_refresh_layers_and_metadata(spark, database):
    trips_df(spark, ROWS).createOrReplaceTempView("raw_trips_fixture")
    tables = layers.LayerTables(database)
    report = {r.rule: (r.passed, r.failed) for r in layers.full_refresh(spark, tables, "raw_trips_fixture").collect()}
    assert report == {"valid_fare": (5, 0), "valid_distance": (5, 0), "has_pickup_zip": (3, 2)}
    assert spark.table(tables.bronze).count() == 6
    assert spark.table(tables.bronze).filter("ingestion_timestamp IS NULL").count() == 0
    assert sorted(r.trip_id for r in spark.table(tables.silver).collect()) == ["blank", "long", "short"]
    gold = {r.pickup_zip: r for r in spark.table(tables.gold).collect()}
    assert gold["10115"].total_trips == 2 and gold["10115"].total_revenue == 65.5 and gold["10115"].last_updated is not None
    assert multiset(spark.table(tables.reporting).collect()) == multiset(spark.table(tables.gold).collect())
    first = multiset(spark.table(tables.reporting).select(*METRICS).collect())
    layers.full_refresh(spark, tables, "raw_trips_fixture")
    assert multiset(spark.table(tables.reporting).select(*METRICS).collect()) == first
    meta = layers.layer_metadata(spark, tables).collect()
    assert len(meta) == 12 and {r.property_value for r in meta} == {"true"}
    assert table_comment(spark, tables.silver) == "Silver table with cleaned and enriched taxi trip data"
    log = spark.table(tables.expectation_log).filter(F.col("table_name") == tables.silver)
    assert log.count() == 6  # two refreshes, three rules each


def test_latest_timestamp_ignores_nulls_and_handles_empty(spark):
    df = spark.createDataFrame([(datetime(2026, 1, 1),), (None,)], "ts timestamp")
    assert latest_timestamp(df, "ts").collect()[0][0] == datetime(2026, 1, 1)
    assert latest_timestamp(df.limit(0), "ts").collect()[0][0] is None
    assert latest_timestamp(df.filter("ts IS NULL"), "ts").count() == 1


def test_filter_incremental_missing_empty_and_strictly_newer(spark, database):
    batch = spark.createDataFrame([("a", datetime(2026, 1, 1)), ("b", datetime(2026, 1, 2)), ("c", None)], "k string, ts timestamp")
    assert filter_incremental(batch, f"{database}.missing", "ts").count() == 3
    spark.createDataFrame([], "k string, ts timestamp").write.saveAsTable(f"{database}.empty")
    assert filter_incremental(batch, f"{database}.empty", "ts").count() == 3
    spark.createDataFrame([("x", datetime(2026, 1, 1))], "k string, ts timestamp").write.saveAsTable(f"{database}.target")
    assert [r.k for r in filter_incremental(batch, f"{database}.target", "ts").collect()] == ["b"]
    assert [r.k for r in filter_newer_than(batch, spark.table(f"{database}.target"), "ts").collect()] == ["b"]
    micros = table_mark_micros(spark, f"{database}.target", "ts")
    late = {r.k: r.reason for r in late_rows(batch, "ts", micros).collect()}
    assert late == {"a": "late", "c": "no_timestamp"}
    assert sorted([*late, *[r.k for r in newer_than_mark(batch, "ts", micros).collect()]]) == ["a", "b", "c"]


def test_filter_incremental_raises_for_a_misspelt_column(spark, database):
    import pytest

    spark.createDataFrame([("x", datetime(2026, 1, 1))], "k string, ts timestamp").write.saveAsTable(f"{database}.target")
    with pytest.raises(Exception):
        filter_incremental(spark.range(1), f"{database}.target", "no_such_column")


def test_high_water_mark_load_counts(spark, database):
    t = f"{database}.bronze"
    first = spark.createDataFrame([("a", datetime(2026, 1, 1)), ("a", datetime(2026, 1, 1))], "trip_id string, ts timestamp")
    s1 = load_new_rows(first, t, "ts", ["trip_id"])
    assert (s1.rows_read, s1.rows_new, s1.rows_appended, s1.mark) == (2, 2, 2, None)
    second = spark.createDataFrame(
        [("b", datetime(2026, 1, 2)), ("b", datetime(2026, 1, 3)), ("c", datetime(2026, 1, 1)), ("d", None)], "trip_id string, ts timestamp"
    )
    s2 = load_new_rows(second, t, "ts", ["trip_id"])
    assert (s2.rows_read, s2.rows_new, s2.rows_appended, s2.mark) == (4, 2, 1, datetime(2026, 1, 1))
    assert spark.table(t).count() == 3


def test_gold_fold_equals_a_full_recompute_and_replays_add_nothing(spark, database):
    silver, state, gold = (f"{database}.{n}" for n in ("silver", "state", "gold"))
    batch1 = silver_clean(trips_df(spark, ROWS[:3]), now=datetime(2026, 4, 1)).filter("pickup_zip IS NOT NULL")
    batch2 = silver_clean(trips_df(spark, ROWS[2:] + [trip("t9", 1.0, float("nan"), "10009")]), now=datetime(2026, 4, 2)).filter("pickup_zip IS NOT NULL")
    append_evolve(batch1, silver)
    fold_gold(spark, silver, state, gold)
    append_evolve(batch2, silver)
    fold_gold(spark, silver, state, gold)
    fold_gold(spark, silver, state, gold)
    full = trip_metrics(spark.table(silver)).withColumnRenamed("last_updated", "lu")
    assert multiset(spark.table(gold).select(*METRICS).collect()) == multiset(full.select(*METRICS).collect())
    got = {r.pickup_zip: r.last_updated for r in spark.table(gold).collect()}
    assert got["10115"] == datetime(2026, 4, 1) and got[" 10115"] == datetime(2026, 4, 2)


def test_layer_ddl_text_creates_the_table_once(spark, database):
    from strata.plans.trips import BRONZE
    from strata.sinks.catalog import execute_ddl

    tables = layers.LayerTables(database)
    ddl = layers.layer_ddl(tables, BRONZE)
    assert ddl.startswith(f"CREATE TABLE IF NOT EXISTS `{database}`.`bronze_taxi_trips`")
    assert "`ingestion_timestamp` timestamp" in ddl and "'delta.autoOptimize.optimizeWrite' = 'true'" in ddl
    execute_ddl(spark, ddl)
    execute_ddl(spark, ddl)  # existing tables are left alone
    assert spark.table(tables.bronze).columns[-1] == "ingestion_timestamp"
    assert table_comment(spark, tables.bronze) == BRONZE.comment


def test_scan_table_defaults_to_the_raw_trip_source(spark):
    from strata.sources.tables import DEFAULT_SOURCE_TABLE, read_ingest, scan_table

    trips_df(spark, ROWS).createOrReplaceTempView(DEFAULT_SOURCE_TABLE)
    assert scan_table(spark, None).count() == len(ROWS)
    assert scan_table(spark, "").count() == len(ROWS)
    stamped = read_ingest(spark, None, now=datetime(2026, 5, 1))
    assert stamped.columns[-1] == "ingestion_timestamp"
    assert {r.ingestion_timestamp for r in stamped.collect()} == {datetime(2026, 5, 1)}
    spark.catalog.dropTempView(DEFAULT_SOURCE_TABLE)


def test_metadata_is_reattached_to_a_table_made_by_another_writer(spark, database):
    from strata.plans.trips import GOLD, LAYER_PROPERTIES

    tables = layers.LayerTables(database)
    spark.createDataFrame([("z", 1)], "pickup_zip string, total_trips bigint").write.saveAsTable(tables.gold)
    layers.ensure_layer_metadata(spark, tables)
    assert table_comment(spark, tables.gold) == GOLD.comment
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {tables.gold}").collect()}
    assert all(props[k] == v for k, v in LAYER_PROPERTIES.items())
