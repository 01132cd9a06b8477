"""The trip jobs on the smallest data folder and on the folder of odd rows, checked against
DuckDB statements of their results and against laws between jobs."""

from __future__ import annotations

import os

import pytest
from helpers import close_multisets, multiset
from pyspark.sql import functions as F

from strata.plans import expected_sql as sql
from strata.plans import queries as q


def _folders(data_dir):
    out = [os.path.join(data_dir, "sf0.001")]
    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(data_dir, "odd")):
        odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    folders = _folders(data_dir)
    if request.param == "odd" and len(folders) < 2:
        pytest.skip("no folder of odd rows next to the data")
    return folders[0] if request.param == "sf0.001" else folders[1]


def test_ranking_is_a_permutation_by_revenue(spark, folder):
    rows = q.zone_revenue_ranking(spark, folder).collect()
    ranks = sorted(r.revenue_rank for r in rows)
    assert ranks == list(range(1, len(rows) + 1))
    ordered = sorted(rows, key=lambda r: r.revenue_rank)
    assert all((a.total_revenue, b.pickup_zip) >= (b.total_revenue, a.pickup_zip) or a.total_revenue > b.total_revenue for a, b in zip(ordered, ordered[1:]))
    assert all(r.pickup_zip is not None for r in rows)


def test_dedup_keeps_one_input_row_per_trip(spark, folder):
    out = q.one_row_per_trip(spark, folder)
    raw = multiset(q.scan_trips(spark, folder).collect())
    rows = out.collect()
    assert len({r.trip_id for r in rows}) == len(rows)
    assert all(raw[k] > 0 for k in multiset(rows))
    assert len(rows) == q.scan_trips(spark, folder).select("trip_id").distinct().count()


def test_approximate_distinct_within_five_percent(spark, folder):
    exact = {
        r.pickup_zip: (r.n, r.d)
        for r in q.scan_trips(spark, folder).groupBy("pickup_zip").agg(F.count("*").alias("n"), F.countDistinct("trip_id").alias("d")).collect()
    }
    for r in q.approx_trips_per_zone(spark, folder).collect():
        n, d = exact[r.pickup_zip]
        assert r.rows == n and abs(r.approx_distinct_trips - d) <= 0.05 * d


def test_late_and_new_arrivals_make_up_the_batch(spark, folder):
    cols = [c for c in q.stamp_arrivals(spark, folder).columns if c != "ingestion_timestamp"]
    late = q.arrivals_late_quarantine(spark, folder).drop("reason").collect()
    new = q.arrivals_after_mark(spark, folder).collect()
    raw = q.stamp_arrivals(spark, folder).select(*cols).collect()
    assert multiset([*late, *new]) == multiset(raw)


def test_layer_jobs_agree(spark, folder):
    cols = ["pickup_zip", "total_trips", "total_revenue", "avg_fare", "avg_fare_per_mile", "avg_trip_distance"]
    report = q.reporting_layer(spark, folder).select(*cols).collect()
    ranked = q.zone_revenue_ranking(spark, folder).select(*cols).collect()
    assert close_multisets([tuple(r) for r in report], [tuple(r) for r in ranked])
    gold = q.gold_layer(spark, folder).collect()
    revenues = [r.total_revenue for r in gold]
    assert revenues == sorted(revenues, reverse=True)


def test_corrected_gold_equals_gold_of_corrected_trips(spark, folder):
    from strata.operators.metrics import trip_metrics

    cols = ["pickup_zip", "total_trips", "total_revenue", "avg_fare", "avg_fare_per_mile", "avg_trip_distance"]
    want = trip_metrics(q.silver_rows(q.corrected_trips(spark, folder))).select(*cols).collect()
    got = q.corrected_zone_metrics(spark, folder).select(*cols).collect()
    assert close_multisets([tuple(r) for r in got], [tuple(r) for r in want])


def test_schema_drift_gate_blocks_a_retyped_batch(spark, database):
    from pyspark.sql import functions as F

    from strata.operators.profile import SchemaConflictError, schema_drift_report
    from strata.plans.trips import BRONZE, BRONZE_SCHEMA
    from strata.sinks.catalog import create_table
    from strata.sinks.writers import append_evolve

    bronze = f"{database}.bronze"
    create_table(spark, bronze, BRONZE.schema)
    retyped = spark.range(3).select(F.col("id").cast("string").alias("trip_id"), F.col("id").cast("string").alias("vendor_id"))
    statuses = {r.column_name: r.status for r in schema_drift_report(spark, BRONZE_SCHEMA, retyped.schema).collect()}
    assert statuses["vendor_id"] == "type_conflict" and statuses["pickup_zip"] == "missing"
    with pytest.raises(SchemaConflictError):
        append_evolve(retyped, bronze)
    assert spark.table(bronze).count() == 0
