"""Stored layers that change after their first load: new deliveries, corrections in place, erasure."""

from __future__ import annotations

import os
import uuid
from datetime import datetime

import pytest
from helpers import close_multisets, duckdb_over, trip, trips_df

from strata.operators.profile import feed_gaps
from strata.plans import expected_sql as sql
from strata.plans import layers, queries

ZONE = ["pickup_zip", "total_trips", "total_revenue", "avg_fare", "avg_fare_per_mile", "avg_trip_distance"]


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job, statement",
    [
        (queries.zones_without_erased_trips, sql.ZONES_WITHOUT_ERASED_TRIPS),
        (queries.gold_after_silver_corrections, sql.GOLD_AFTER_SILVER_CORRECTIONS),
    ],
)
def test_zone_metrics_after_a_change_match_their_statement(spark, data_dir, size, job, statement):
    folder = os.path.join(data_dir, size)
    if not os.path.isdir(folder):
        pytest.skip("no such folder")
    got = job(spark, folder).select(*ZONE).collect()
    assert got and close_multisets([tuple(r) for r in got], duckdb_over(folder).execute(statement).fetchall())


def _files(spark, table):
    return sorted(spark.table(table).inputFiles())


def test_erasing_again_changes_nothing_and_leaves_no_copy(spark, database):
    tables = layers.LayerTables(database)
    trips_df(spark, [trip("a", 10.0, 2.0), trip("a", 11.0, 2.0), trip("b", 5.0, 1.0, "10002")]).createOrReplaceTempView("delivered_trips")
    layers.full_refresh(spark, tables, "delivered_trips")
    requests = spark.createDataFrame([("a",), (None,), ("unknown",)], "trip_id string")
    for _ in range(2):
        layers.erase_trips(spark, tables, requests)
        assert [r.trip_id for r in spark.table(tables.bronze).collect()] == ["b"]
        assert [r.pickup_zip for r in spark.table(tables.reporting).collect()] == ["10002"]
    assert not [t.name for t in spark.catalog.listTables(database) if t.name.startswith("__")]


def test_feed_gaps_reach_both_ends_of_the_span(spark):
    at = lambda hour: datetime(2026, 3, 1, hour, 30)
    rows = [(1, at(2)), (1, at(2)), (1, at(5)), (2, at(3)), (None, at(6)), (3, None)]
    found = feed_gaps(spark.createDataFrame(rows, "vendor_id int, pickup_datetime timestamp"))
    gaps = sorted((r.vendor_id, r.gap_start.hour, r.gap_end.hour, r.hours) for r in found.collect())
    assert gaps == [(1, 3, 5, 2), (1, 6, 7, 1), (2, 2, 3, 1), (2, 4, 7, 3)]
