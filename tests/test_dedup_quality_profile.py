"""Deduplication, the duplicate report, expectations, quarantine and profiles."""

from __future__ import annotations

import pytest
from helpers import multiset, trip, trips_df
from pyspark.sql import types as T

from strata.functions.rules import HAS_PICKUP_ZIP, SILVER_RULES, WARN_RULES
from strata.operators.corrections import apply_corrections, latest_corrections, unmatched_corrections
from strata.operators.dedup import dedup_keys, duplicate_report
from strata.operators.profile import (
    SchemaConflictError,
    approx_distinct_per_group,
    assert_no_type_conflict,
    null_profile,
    schema_drift,
    zone_code_variants,
)
from strata.operators.quality import expect, observed_counts, rule_counts, split_invalid
from strata.plans.trips import BRONZE_SCHEMA


def test_dedup_keeps_one_whole_input_row_per_key(spark):
    rows = [("a", 1), ("a", 2), ("b", 3), ("b", 3), (None, 4), (None, 5)]
    df = spark.createDataFrame(rows, "k string, v int")
    out = dedup_keys(df, ["k"]).collect()
    assert sorted((r.k or "") for r in out) == ["", "a", "b"]
    assert all((r.k, r.v) in rows for r in out)


def test_dedup_with_an_order_keeps_the_latest(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 2, None), ("a", 3, 9), ("b", 4, None)], "k string, v int, t int")
    got = {r.k: r.v for r in dedup_keys(df, ["k"], latest_by=["t"]).collect()}
    assert got == {"a": 3, "b": 4}


def test_dedup_rejects_empty_keys(spark):
    with pytest.raises(ValueError):
        dedup_keys(spark.range(3), [])


def test_duplicate_report_counts_copies_and_versions_with_null_and_nan_equal(spark):
    nan = float("nan")
    rows = [
        trip("a", 1.0, nan), trip("a", 1.0, nan),  # exact repeat, NaN equal to NaN
        trip("b", 1.0, 2.0), trip("b", 9.0, 2.0), trip("b", 9.0, 2.0),  # re-sent with a new fare
        trip("c", None, 1.0), trip("c", None, 1.0),  # NULLs equal
        trip("d", 1.0, 1.0),
    ]
    got = {r.trip_id: (r.copies, r.versions) for r in duplicate_report(trips_df(spark, rows)).collect()}
    assert got == {"a": (2, 1), "b": (3, 2), "c": (2, 1)}


def test_duplicate_report_combines_map_side_before_each_shuffle(spark, tmp_path):
    from helpers import plan_text

    path = str(tmp_path / "t")
    trips_df(spark, [trip("a", 1.0, 1.0)]).write.parquet(path)
    plan = plan_text(duplicate_report(spark.read.parquet(path)), "simple")
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("partial_count") == 2 and "partial_sum" in plan


def test_expectations_count_during_the_action_and_drop_only_drop_rules(spark):
    rows = [trip("a", 1.0, 1.0, "z"), trip("b", 0.0, 1.0, None), trip("c", None, -1.0, "z"), trip("d", 2.0, float("nan"), None)]
    checked, obs = expect(trips_df(spark, rows), SILVER_RULES)
    assert sorted(r.trip_id for r in checked.collect()) == ["a", "c"]
    counts = {name: (passed, failed) for name, _, passed, failed in observed_counts(obs, SILVER_RULES)}
    assert counts == {"valid_fare": (2, 2), "valid_distance": (3, 1), "has_pickup_zip": (2, 2)}


def test_rule_counts_lazy_report(spark):
    rows = [trip("a", 1.0, 1.0), trip("b", None, 0.0)]
    got = {r.rule: (r.passed, r.failed) for r in rule_counts(trips_df(spark, rows), WARN_RULES).collect()}
    assert got == {"valid_fare": (1, 1), "valid_distance": (1, 1)}


def test_split_invalid_lists_broken_rules_in_order(spark):
    rows = [trip("ok", 1.0, 1.0, "z"), trip("bad", None, 0.0, None), trip("zone", 1.0, 1.0, None)]
    valid, invalid = split_invalid(trips_df(spark, rows), SILVER_RULES)
    assert [r.trip_id for r in valid.collect()] == ["ok"]
    got = {r.trip_id: r.failed_rules for r in invalid.collect()}
    assert got == {"bad": ["valid_fare", "valid_distance", "has_pickup_zip"], "zone": ["has_pickup_zip"]}
    assert dict(invalid.dtypes)["failed_rules"] == "array<string>"


def test_null_profile_counts_nulls_not_nan_or_empty(spark):
    df = spark.createDataFrame([(None, float("nan")), ("", None), ("x", 1.0)], "s string, d double")
    got = {r.column_name: (r.null_count, r.row_count) for r in null_profile(df).collect()}
    assert got == {"s": (1, 3), "d": (1, 3)}


def test_approx_distinct_is_close_and_rows_exact(spark):
    df = spark.range(20000).selectExpr("cast(id % 3 as string) as g", "cast(id % 5000 as string) as v")
    for r in approx_distinct_per_group(df, ["g"], "v").collect():
        assert r.rows in (6666, 6667)
        assert abs(r.approx_distinct - 5000) <= 250


def test_schema_drift_and_type_conflict(spark):
    actual = T.StructType([*BRONZE_SCHEMA.fields[:19], T.StructField("DROPOFF_ZIP", T.IntegerType()), T.StructField("fee", T.DoubleType())])
    drift = {name: (exp, act, status) for name, exp, act, status in schema_drift(BRONZE_SCHEMA, actual)}
    assert drift["trip_id"] == ("string", "string", "match")
    assert drift["dropoff_zip"] == ("string", "int", "type_conflict")
    assert drift["ingestion_timestamp"] == ("timestamp", None, "missing")
    assert drift["fee"] == (None, "double", "extra")
    with pytest.raises(SchemaConflictError):
        assert_no_type_conflict(BRONZE_SCHEMA, actual)


def test_latest_correction_wins_null_time_loses_and_unmatched_are_set_aside(spark):
    from datetime import datetime

    trips = trips_df(spark, [trip("a", 10.0, 1.0), trip("a", 10.0, 1.0), trip("b", 20.0, 2.0)])
    schema = "trip_id string, fare_amount double, tip_amount double, tolls_amount double, total_amount double, payment_type int, corrected_at timestamp"
    corrections = spark.createDataFrame(
        [
            ("a", 11.0, None, None, None, 1, datetime(2026, 3, 2)),
            ("a", 12.0, 1.0, None, None, 2, datetime(2026, 3, 5)),
            ("a", 99.0, None, None, None, 3, None),
            ("x", 1.0, None, None, None, 1, datetime(2026, 3, 1)),
            (None, 1.0, None, None, None, 1, datetime(2026, 3, 1)),
        ],
        schema,
    )
    fixed = apply_corrections(trips, latest_corrections(corrections))
    got = multiset(fixed.select("trip_id", "fare_amount", "tip_amount", "payment_type").collect())
    assert got == multiset([dict(trip_id="a", fare_amount=12.0, tip_amount=1.0, payment_type=2)] * 2 + [dict(trip_id="b", fare_amount=20.0, tip_amount=None, payment_type=None)])
    assert fixed.count() == 3 and fixed.columns == trips.columns
    assert sorted((r.trip_id or "") for r in unmatched_corrections(corrections, trips).collect()) == ["", "x"]
    assert HAS_PICKUP_ZIP.name == "has_pickup_zip"


def test_zone_code_variants(spark):
    rows = [("30991",), (" 30991",), ("30991-1234",), ("30991",), ("30050",), ("",), (" ",), (None,), ("30050 ",)]
    got = {r.canonical_pickup_zip: (r.spellings, r.rows, r.variant_rows) for r in zone_code_variants(spark.createDataFrame(rows, "pickup_zip string")).collect()}
    assert got == {"30991": (3, 4, 2), "30050": (2, 2, 1), "": (2, 2, 1)}


def test_correction_audit_counts_per_reason(spark):
    from datetime import datetime

    from strata.operators.corrections import correction_audit

    trips = trips_df(spark, [trip("a", 10.0, 1.0, "z"), trip("a", 10.0, 1.0, "z"), trip("b", -5.0, 1.0, "z"), trip("c", 3.0, 1.0, "z")])
    schema = (
        "trip_id string, fare_amount double, tip_amount double, tolls_amount double, total_amount double, "
        "payment_type int, dropoff_zip string, corrected_at timestamp, reason string"
    )
    notes = "Free text-note: customer called about the route taken and asked for a partial refund of the fare"  # made up for the test
    corrections = spark.createDataFrame(
        [
            ("a", 12.0, None, None, None, 1, None, datetime(2026, 3, 2), " Fare Dispute"),
            ("b", 5.0, None, None, None, 1, None, datetime(2026, 3, 2), "fare-dispute"),
            ("c", -1.0, None, None, None, 1, None, datetime(2026, 3, 2), notes),
            ("c", 2.0, None, None, None, 1, None, datetime(2026, 3, 1), "meter fault"),
            ("x", 1.0, None, None, None, 1, None, datetime(2026, 3, 1), None),
        ],
        schema,
    )
    got = {r.reason_code: tuple(r)[1:] for r in correction_audit(trips, corrections).collect()}
    assert got == {
        "fare_dispute": (2, 0, 3, 3, 1, 0),
        "free_text_note": (1, 0, 1, 1, 0, 1),
        "meter_fault": (1, 0, 0, 0, 0, 0),
        "unspecified": (1, 1, 0, 0, 0, 0),
    }


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("max_bytes", [0, 1 << 20])
def test_only_rows_of_repeated_keys_are_compared_in_full(spark, max_bytes):
    rows = [("a", 1.0), ("a", 1.0), ("a", 2.0), ("b", 1.0), (None, 3.0), (None, 3.0), ("c", float("nan")), ("c", float("nan"))]
    report = duplicate_report(spark.createDataFrame(rows, "trip_id string, fare double"), max_broadcast_bytes=max_bytes)
    assert {tuple(r) for r in report.collect()} == {("a", 3, 2), (None, 2, 1), ("c", 2, 1)}
    assert ("LeftSemi" in _plan(report)) == (max_bytes > 0)


@pytest.mark.parametrize("max_bytes", [0, 1 << 20])
def test_unmatched_corrections_reduce_the_trips_first(spark, max_bytes):
    trips = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "trip_id string")
    corrections = spark.createDataFrame([("a", 1), ("x", 2), (None, 3), ("x", 2)], "trip_id string, n int")
    found = unmatched_corrections(corrections, trips, max_broadcast_bytes=max_bytes)
    assert sorted(r.n for r in found.collect()) == [2, 2, 3]
    assert "LeftSemi" in _plan(found)


def test_feed_gaps_need_no_window_over_all_feeds(spark):
    from datetime import datetime, timezone

    from strata.operators.profile import feed_gaps

    at = lambda hour: datetime(2026, 3, 1, hour, 30, tzinfo=timezone.utc)
    rows = [(1, at(2)), (1, at(5)), (2, at(3)), (None, at(7)), (2, None)]
    gaps = feed_gaps(spark.createDataFrame(rows, "vendor_id int, pickup_datetime timestamp"))
    found = {(r.vendor_id, r.hours) for r in gaps.collect()}
    assert found == {(1, 2), (2, 1), (2, 4)}
    assert "windowspecdefinition(1" not in _plan(gaps)
