"""Deduplication, the duplicate report and the latest-correction pick against plain models."""

from __future__ import annotations

import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.operators.corrections import latest_corrections
from strata.operators.dedup import dedup_keys, duplicate_report

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
value = st.one_of(st.none(), st.sampled_from([0.0, 1.5, float("nan")]))
rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), value, st.one_of(st.none(), st.integers(0, 3))), max_size=8)


def _norm(r):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)


@SETTINGS
@given(data=rows)
def test_duplicate_report_matches_the_model(spark, data):
    got = {r.k: (r.copies, r.versions) for r in duplicate_report(spark.createDataFrame(data, "k string, x double, y int"), "k").collect()}
    copies = Counter(r[0] for r in data)
    versions = Counter(k for k, *_ in {_norm(r) for r in data})
    assert got == {k: (n, versions[k]) for k, n in copies.items() if n >= 2}


@SETTINGS
@given(data=rows)
def test_ordered_dedup_keeps_the_greatest_row(spark, data):
    df = spark.createDataFrame(data, "k string, x double, y int")
    got = {r.k: (r.y, r.x) for r in dedup_keys(df, ["k"], latest_by=["y"]).collect()}
    for k in {r[0] for r in data}:
        group = [r for r in data if r[0] == k]
        best_y = max((r[2] for r in group if r[2] is not None), default=None)
        assert got[k][0] == best_y
        assert _norm((k, got[k][1], got[k][0])) in {_norm(r) for r in group}


@SETTINGS
@given(data=st.lists(st.tuples(st.sampled_from(["t1", "t2", None]), st.one_of(st.none(), st.integers(0, 5)), st.integers(0, 9)), max_size=8))
def test_latest_correction_is_the_newest_with_null_time_last(spark, data):
    from datetime import datetime, timedelta

    base = datetime(2026, 3, 1)
    rows = [(k, float(f), None, None, None, 1, None if d is None else base + timedelta(days=d)) for k, d, f in data]
    schema = "trip_id string, fare_amount double, tip_amount double, tolls_amount double, total_amount double, payment_type int, corrected_at timestamp"
    got = {r.trip_id: r.fare_amount for r in latest_corrections(spark.createDataFrame(rows, schema)).collect()}
    for k in {r[0] for r in data if r[0] is not None}:
        group = [r for r in data if r[0] == k]
        dated = [r for r in group if r[1] is not None]
        pool = [r for r in dated if r[1] == max(x[1] for x in dated)] if dated else group
        assert got[k] == max(float(r[2]) for r in pool)
    assert None not in got
