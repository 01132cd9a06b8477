"""Large sets of keys: only rows that may match are shuffled, and results stay those of plain joins."""

from __future__ import annotations

from helpers import multiset, plan_text, trip, trips_df
from pyspark.sql import functions as F

from strata.operators import keyset, merge
from strata.operators.dedup import dedup_few, dedup_keys

ORDER = ("fare_amount", "trip_distance", "pickup_zip")


def _trips(spark, n=2000):
    own = [trip(f"t{k}", float(k % 7), 1.0) for k in range(n)]
    again = [trip(f"t{k}", fare, 2.0) for k in range(0, n, 100) for fare in (3.0, float("nan"), None)]
    return trips_df(spark, own + again + [trip(None, 1.0, 1.0), trip(None, 5.0, 1.0)])


def test_rare_repeats_leave_the_other_rows_where_they_are(spark):
    rows = _trips(spark)
    assert multiset(dedup_few(rows, "trip_id", ORDER).collect()) == multiset(dedup_keys(rows, ["trip_id"], ORDER).collect())
    again, own = keyset.split_repeated(rows, "trip_id")
    assert "hashpartitioning(trip_id" not in plan_text(own)
    assert again.count() < 500 and again.count() + own.count() == rows.count()


def test_keys_beyond_a_broadcast_are_taken_out_exactly(spark, monkeypatch):
    rows, keys = _trips(spark), spark.range(0, 3000, 3).select(F.concat(F.lit("t"), "id").alias("id"))
    small = keyset.without_keys(rows, keys, "trip_id").collect()
    fits = keyset.fits_broadcast
    monkeypatch.setattr(keyset, "fits_broadcast", lambda df, *most: "trip_id" not in df.columns and fits(df, *most))
    large = keyset.without_keys(rows, keys, "trip_id").collect()
    assert multiset(large) == multiset(small)
    assert {r.trip_id for r in large} == {None, *(f"t{k}" for k in range(2000) if k % 3)}


def test_bits_of_a_large_set_stay_within_the_broadcast(spark):
    rows = _trips(spark)
    keys = spark.range(0, 40000, 20).select(F.concat(F.lit("t"), "id").alias("trip_id")).unionByName(
        spark.range(30000).select(F.concat(F.lit("other"), "id").alias("trip_id"))
    )
    held = {f"t{k}" for k in range(0, 2000, 20)}
    for most, strangers in ((150_000, 0.15), (50_000, 0.45)):  # the second leaves room for less than two bytes a key
        may, others = keyset.split_matching(rows, keys, most)
        assert multiset(may.collect() + others.collect()) == multiset(rows.collect())
        assert not held & {r.trip_id for r in others.collect()}
        assert may.where(~F.col("trip_id").isin(held)).count() < strangers * rows.count()


def test_rows_with_keys_beyond_a_broadcast_shuffle_only_likely_rows(spark, monkeypatch):
    rows, keys = _trips(spark), spark.range(0, 6000, 3).select(F.concat(F.lit("t"), "id").alias("id"))
    plain = merge.rows_with_keys(rows, keys, "trip_id")
    monkeypatch.setattr(merge, "fits_broadcast", lambda *_: False)
    found = merge.rows_with_keys(rows, keys, "trip_id")
    assert multiset(found.collect()) == multiset(plain.collect())
    assert {r.trip_id for r in found.collect()} == {f"t{k}" for k in range(0, 2000, 3)}
    assert "getbit" in plan_text(found) or "bit_get" in plan_text(found)
