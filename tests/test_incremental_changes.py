"""Incremental layers whose stored trips change: re-sent, erased, combined; and what accounts for them."""

from __future__ import annotations

import os
import uuid

import pytest
from helpers import close_multisets, duckdb_over, plan_text, trip, trips_df
from pyspark.sql import functions as F

from strata.operators.history import add_publication, first_versions
from strata.operators.merge import rows_with_keys
from strata.plans import expected_sql as sql
from strata.plans import queries
from strata.plans.layers import LayerTables, erase_trips
from strata.plans.reconcile import  row_outcomes
from strata.sinks import replace

NAN = float("nan")


def test_reconciliation_matches_the_layers_once(spark):
    rows = trips_df(spark, [trip("a", 3.0, 1.0), trip("a", 1.0, 1.0), trip(None, 2.0, 1.0), trip("", 4.0, 1.0), trip("lost", 5.0, 1.0)])
    bronze = rows.withColumn("ingestion_timestamp", F.lit("2026-01-01").cast("timestamp"))
    outcomes = row_outcomes(bronze, bronze.where("fare_amount IN (2, 3, 4)"))
    tree = plan_text(outcomes).split("\n\n")[0]
    assert tree.count("LeftOuter") == 1 and tree.count(" Inner") == 1  # the inner join numbers the runs
    assert {(r.outcome, r.row_count, r.fare_total) for r in outcomes.collect()} == {("stored", 3, 9.0), ("repeated", 1, 1.0), ("lost", 1, 5.0)}


def test_history_keeps_versions_and_publishing_again_changes_nothing(spark):
    kinds = "pickup_zip string, total_trips long, total_revenue double, avg_fare double, avg_fare_per_mile double, avg_trip_distance double, last_updated string"
    row = lambda zone, trips, fare, at, ratio=None: (zone, trips, fare, fare, ratio, NAN, at)
    first = spark.createDataFrame([row("a", 1, 1.0, "t1"), row("a", 2, 1.0, "t1"), row("b", 1, 1.0, "t1"), row(None, 1, 1.0, "t1"), row("d", 1, 1.0, "t1")], kinds)
    second = spark.createDataFrame([row("a", 1, 1.01, "t2"), row("b", 1, 1.02, "t2"), row("c", 1, 1.0, "t2"), row("d", 1, 1.0, "t2", 5.0)], kinds)
    history = first_versions(first, 1)
    for publication in (2, 3):
        history = add_publication(history, second, publication)
        got = {(r.pickup_zip, r.total_trips, r.opened_by, r.closed_by, r.last_updated) for r in history.collect()}
        assert history.count() == len(got) and got == {
            ("a", 1, 1, None, "t1"), ("a", 2, 1, 2, "t1"), ("b", 1, 1, 2, "t1"), ("b", 1, 2, None, "t2"), (None, 1, 1, None, "t1"),
            ("c", 1, 2, None, "t2"), ("d", 1, 1, 2, "t1"), ("d", 1, 2, None, "t2"),
        }


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_jobs_match_their_statements(spark, data_dir, size):
    folder = os.path.join(data_dir, size)
    if not os.path.isdir(folder):
        pytest.skip("no such folder")
    con = duckdb_over(folder)
    for job, statement in ((queries.outlying_fares, sql.FARE_OUTLIERS), (queries.restated_revenue, sql.REVENUE_RESTATEMENTS), (queries.zone_days_by_week, sql.ZONE_DAYS_BY_WEEK)):
        got = [tuple(r) for r in job(spark, folder).collect()]
        assert close_multisets(got, con.execute(statement).fetchall()), job.__name__
    current = {r.pickup_zip: r for r in queries.published_versions(spark, folder).where(F.col("closed_by").isNull()).collect()}
    for _, zone, *measures in con.execute(f"SELECT * FROM ({sql.PUBLISHED}) WHERE publication = 3").fetchall():
        stored = [current[zone][c] for c in ("total_trips", "total_revenue", "avg_fare", "avg_fare_per_mile", "avg_trip_distance")]
        assert all(abs(a - b) < 0.025 or str(a) == str(b) for a, b in zip(stored, measures))
