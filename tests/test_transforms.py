"""Silver cleaning, the guarded ratio and the gold measures, on small hand-built rows."""

from __future__ import annotations

import math
import random
from datetime import datetime

import pytest
from helpers import TS, multiset, plan_text, trip, trips_df

from strata.functions.rules import guarded_ratio, round2
from strata.operators.cleaning import filter_positive, silver_clean, with_fare_per_mile
from strata.operators.metrics import by_revenue, trip_metrics, with_revenue_rank
from strata.sources.tables import ingest_stamp


def test_round2_rounds_the_decimal_form_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (-1.005,), (float("nan"),), (None,), (0.125,)], "x double")
    got = [r[0] for r in df.select(round2("x")).collect()]
    assert got[:3] == [1.01, 2.68, -1.01]
    assert math.isnan(got[3]) and got[4] is None and got[5] == 0.13


def test_guarded_ratio_zero_for_non_positive_and_nan_passes(spark):
    rows = [(10.0, 4.0), (10.0, 0.0), (10.0, -1.0), (10.0, None), (None, 2.0), (-6.0, 4.0), (10.0, float("nan")), (1.0, 3.0)]
    df = spark.createDataFrame(rows, "f double, d double")
    got = [r[0] for r in df.select(guarded_ratio("f", "d")).collect()]
    assert got[:4] == [2.5, 0.0, 0.0, 0.0]
    assert got[4] is None
    assert got[5] == -1.5
    assert math.isnan(got[6])
    assert got[7] == 0.33


def test_silver_clean_keeps_every_pair_of_positive_values(spark):
    values = [None, -3.0, 0.0, 0.004, 8.1, float("nan"), float("inf")]
    pairs = {f"{i}-{j}": (fare, miles) for i, fare in enumerate(values) for j, miles in enumerate(values)}
    trips = trips_df(spark, [trip(name, *pair, None) for name, pair in pairs.items()])
    out = silver_clean(trips, now=TS)
    kept = {r.trip_id: r for r in out.collect()}
    above = lambda v: v is not None and not v <= 0  # NaN counts above every number
    assert set(kept) == {name for name, (fare, miles) in pairs.items() if above(fare) and above(miles)}
    assert kept["4-3"].fare_per_mile == 2025.0 and kept["3-4"].fare_per_mile == 0.0 and math.isnan(kept["4-5"].fare_per_mile)
    assert {r.updated_at for r in kept.values()} == {TS}
    assert out.columns == [*trips.columns, "fare_per_mile", "updated_at"]


def test_silver_clean_keeps_extra_columns_and_uses_one_clock(spark):
    df = spark.createDataFrame([("a", 10.0, 2.0, "z", "extra")], "trip_id string, fare_amount double, trip_distance double, pickup_zip string, note string")
    out = silver_clean(df)
    assert "note" in out.columns
    stamps = out.select("updated_at").distinct().collect()
    assert len(stamps) == 1 and stamps[0][0] is not None


def test_filter_positive_is_a_sub_multiset(spark):
    rows = [trip("a", 1.0, 1.0), trip("a", 1.0, 1.0), trip("b", 0.0, 1.0), trip("c", 1.0, None)]
    out = filter_positive(trips_df(spark, rows)).collect()
    assert sorted(r.trip_id for r in out) == ["a", "a"]


def test_fare_per_mile_keeps_every_row(spark):
    rows = [trip("a", 10.0, 0.0), trip("b", 10.0, 3.0)]
    out = {r.trip_id: r.fare_per_mile for r in with_fare_per_mile(trips_df(spark, rows)).collect()}
    assert out == {"a": 0.0, "b": 3.33}


def test_ingest_stamp_replaces_an_existing_column(spark):
    df = spark.createDataFrame([(1, datetime(2000, 1, 1))], "x int, ingestion_timestamp timestamp")
    out = ingest_stamp(df, now=TS)
    assert out.columns == ["x", "ingestion_timestamp"]
    assert out.first().ingestion_timestamp == TS


def _silver(spark, rows):
    schema = "pickup_zip string, fare_amount double, trip_distance double, fare_per_mile double, updated_at timestamp"
    return spark.createDataFrame(rows, schema)


def test_metrics_equal_those_of_plain_python(spark):
    rng = random.Random(11)
    zones = ["north", "north", "north", "South", None]
    rows = [(rng.choice(zones), *[rng.randint(1, 9000) / 100 for _ in range(3)], datetime(2025, 6, rng.randint(1, 30))) for _ in range(200)]
    got = {r.pickup_zip: tuple(r)[1:] for r in trip_metrics(_silver(spark, rows)).collect()}
    for zone in set(zones):
        fares, miles, ratios, times = zip(*[r[1:] for r in rows if r[0] == zone])
        want = (len(fares), sum(fares), *[sum(v) / len(v) for v in (fares, ratios, miles)], max(times))
        assert got[zone] == (want[0], *[pytest.approx(v, abs=0.0051) for v in want[1:5]], want[5])


def test_metrics_average_rounded_ratios_and_nan_spreads(spark):
    rows = [("z", 10.0, 1.0, 10.0, TS), ("z", 10.0, 9.0, 1.11, TS), ("n", 1.0, float("nan"), float("nan"), TS)]
    got = {r.pickup_zip: r for r in trip_metrics(_silver(spark, rows)).collect()}
    assert got["z"].avg_fare_per_mile == 5.56  # mean of per-trip ratios; the ratio of sums would be 2.0
    assert math.isnan(got["n"].avg_trip_distance) and math.isnan(got["n"].avg_fare_per_mile)


def test_order_and_rank_by_revenue_with_key_tiebreak(spark):
    fares = {"q": 3.0, "b": 3.0, "B": 3.0, "": 3.0, "low": 0.5, "top": 1000.0}
    metrics = trip_metrics(_silver(spark, [(zone, fare, 1.0, 1.0, TS) for zone, fare in fares.items()]))
    order = ["top", "", "B", "b", "q", "low"]
    assert [r.pickup_zip for r in by_revenue(metrics).collect()] == order
    assert {r.pickup_zip: r.revenue_rank for r in with_revenue_rank(metrics).collect()} == {zone: k + 1 for k, zone in enumerate(order)}


def test_zones_are_exact_strings(spark):
    rows = [(" 10001", 1.0, 1.0, 1.0, TS), ("10001", 1.0, 1.0, 1.0, TS), ("", 1.0, 1.0, 1.0, TS)]
    got = trip_metrics(_silver(spark, rows)).select("pickup_zip").collect()
    assert sorted(r[0] for r in got) == ["", " 10001", "10001"]


def test_silver_filter_reaches_the_parquet_scan(spark, tmp_path):
    path = str(tmp_path / "trips")
    trips_df(spark, [trip("a", 1.0, 1.0)]).write.parquet(path)
    plan = plan_text(silver_clean(spark.read.parquet(path)))
    assert "PushedFilters: [IsNotNull(fare_amount), IsNotNull(trip_distance), GreaterThan(fare_amount,0.0), GreaterThan(trip_distance,0.0)]" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_gold_reads_only_the_columns_it_needs(spark, tmp_path):
    path = str(tmp_path / "trips")
    silver_clean(trips_df(spark, [trip("a", 1.0, 1.0)])).write.parquet(path)
    plan = plan_text(trip_metrics(spark.read.parquet(path)))
    read_schema = plan[plan.index("ReadSchema: ") :].split("\n")[0]
    assert "trip_id" not in read_schema and "fare_amount" in read_schema


def test_row_numbers_follow_the_order_across_partitions(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from strata.operators.metrics import row_numbers

    # The extra column keeps the counted rows from sharing the numbered rows' exchange by chance.
    df = spark.range(50_000).selectExpr("cast(id % 97 as double) as v", "cast(id as string) as k", "id * 3 as extra").repartition(7)
    order = [F.col("v").desc(), F.col("k").asc()]
    got = {r.k: r.n for r in row_numbers(df, order, "n", partitions=5).collect()}
    want = {r.k: r.n for r in df.withColumn("n", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want


def test_exact_metrics_do_not_depend_on_partitioning(spark):
    rng = random.Random(7)
    rows = [("z", rng.choice([0.1, 0.2, 0.3, 1.005, 2.675, 10.015]) * rng.randint(1, 9), 1.0, 1.0, TS) for _ in range(3000)]
    rows += [("n", 1.0, float("nan"), 1.0, TS), ("n", 2.0, 3.0, 1.0, TS), ("i", float("inf"), 1.0, 1.0, TS)]
    df = _silver(spark, rows)
    runs = [trip_metrics(df.repartition(p), exact=True).collect() for p in (1, 3, 8)]
    assert all(multiset(r) == multiset(runs[0]) for r in runs[1:])
    exact = {r.pickup_zip: r for r in runs[0]}
    plain = {r.pickup_zip: r for r in trip_metrics(df).collect()}
    assert abs(exact["z"].total_revenue - plain["z"].total_revenue) <= 0.01
    assert abs(exact["z"].avg_fare - plain["z"].avg_fare) <= 0.01
    assert math.isnan(exact["n"].avg_trip_distance) and exact["n"].avg_fare == 1.5
    assert exact["i"].total_revenue == float("inf")
