"""Keyed merges: NULL keys never match, duplicates on either side, selective columns, conflicts."""

from __future__ import annotations

import pytest
from helpers import multiset

from strata.operators.merge import (
    MergeConflictError,
    change_preview,
    merge_insert_only,
    rows_to_insert,
    source_conflicts,
    upsert,
)

SCHEMA = "k string, x int, y int"
TARGET = [("a", 1, 10), ("b", 2, 20), ("b", 3, 30), ("d", 7, 70), (None, 4, 40)]
SOURCE = [("b", None, 21), ("c", 5, 50), ("c", 6, 60), (None, 8, 80)]
UNCHANGED = [("a", 1, 10), ("d", 7, 70), (None, 4, 40)]


@pytest.fixture
def frames(spark):
    return spark.createDataFrame(TARGET, SCHEMA), spark.createDataFrame(SOURCE, SCHEMA)


def test_insert_only_adds_unseen_keys_and_all_null_keys(frames):
    target, source = frames
    got = multiset(merge_insert_only(target, source, ["k"]).collect())
    want = multiset([dict(k=k, x=x, y=y) for k, x, y in [*TARGET, ("c", 5, 50), ("c", 6, 60), (None, 8, 80)]])
    assert got == want


# Both plan shapes: the batch broadcast, and (budget of one byte) the full outer join.
BUDGETS = [64 * 1024 * 1024, 1]


@pytest.mark.parametrize("budget", BUDGETS)
def test_upsert_overwrites_every_matched_row_with_source_values_nulls_included(frames, budget):
    target, source = frames
    got = multiset(upsert(target, source, ["k"], max_broadcast_bytes=budget).collect())
    rows = [*UNCHANGED, ("b", None, 21), ("b", None, 21), ("c", 5, 50), ("c", 6, 60), (None, 8, 80)]
    assert got == multiset([dict(k=k, x=x, y=y) for k, x, y in rows])


@pytest.mark.parametrize("budget", BUDGETS)
def test_selective_upsert_updates_and_inserts_only_chosen_columns(frames, budget):
    target, source = frames
    got = multiset(upsert(target, source, ["k"], update_columns=["y"], insert_columns=["k", "x"], max_broadcast_bytes=budget).collect())
    rows = [*UNCHANGED, ("b", 2, 21), ("b", 3, 21), ("c", 5, None), ("c", 6, None), (None, 8, None)]
    assert got == multiset([dict(k=k, x=x, y=y) for k, x, y in rows])


@pytest.mark.parametrize("budget", BUDGETS)
def test_rows_to_insert_both_plan_shapes(frames, budget):
    target, source = frames
    got = multiset(rows_to_insert(target, source, ["k"], budget).collect())
    assert got == multiset([dict(k=k, x=x, y=y) for k, x, y in [("c", 5, 50), ("c", 6, 60), (None, 8, 80)]])


def test_two_source_rows_for_one_stored_row_raise(spark, frames):
    target, _ = frames
    source = spark.createDataFrame([("b", 1, 1), ("b", 2, 2)], SCHEMA)
    with pytest.raises(MergeConflictError):
        upsert(target, source, ["k"])
    conflicts = source_conflicts(target, source, ["k"]).collect()
    assert [(r.k, r.source_rows, r.target_rows) for r in conflicts] == [("b", 2, 2)]


def test_unmatched_duplicate_source_keys_are_not_conflicts(frames):
    target, source = frames
    assert source_conflicts(target, source, ["k"]).count() == 0


def test_replaying_an_insert_only_merge_changes_nothing_for_non_null_keys(spark, frames):
    target, source = frames
    source = source.filter("k IS NOT NULL")
    once = merge_insert_only(target, source, ["k"])
    assert rows_to_insert(once, source, ["k"]).count() == 0


def test_multi_column_key_with_a_null_part_never_matches(spark):
    schema = "p string, d string, n int"
    target = spark.createDataFrame([("a", "x", 1), ("a", None, 2)], schema)
    source = spark.createDataFrame([("a", "x", 10), ("a", None, 20)], schema)
    got = multiset(upsert(target, source, ["p", "d"]).collect())
    assert got == multiset([dict(p="a", d="x", n=10), dict(p="a", d=None, n=2), dict(p="a", d=None, n=20)])


def test_empty_key_list_is_rejected(frames):
    target, source = frames
    with pytest.raises(ValueError):
        upsert(target, source, [])


def test_source_columns_missing_from_target_are_rejected(spark, frames):
    target, _ = frames
    source = spark.createDataFrame([("a", 1, 1, 1)], "k string, x int, y int, z int")
    with pytest.raises(ValueError):
        upsert(target, source, ["k"])


def test_change_preview(spark):
    old = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), (None, 4)], "pickup_zip string, total_trips bigint")
    new = spark.createDataFrame([("b", 20), ("c", 30)], "pickup_zip string, total_trips bigint")
    got = multiset(change_preview(new, old).collect())
    want = [("a", "keep", 1, None), ("b", "update", 2, 20), ("c", "insert", None, 30), (None, "keep", 3, None), (None, "keep", 4, None)]
    assert got == multiset([dict(pickup_zip=z, change=c, old_total_trips=o, new_total_trips=n) for z, c, o, n in want])


def test_small_source_is_broadcast_and_the_target_is_not_shuffled(spark, tmp_path):
    from helpers import plan_text

    path = str(tmp_path / "target")
    spark.range(1000).selectExpr("cast(id as string) as k", "cast(id as int) as x", "cast(id as int) as y").write.parquet(path)
    source = spark.createDataFrame([("5", 1, 1), ("zz", 2, 2)], SCHEMA)
    plan = plan_text(upsert(spark.read.parquet(path), source, ["k"]), "simple")
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_large_source_merges_with_left_joins_that_adaptive_execution_can_split(spark, tmp_path):
    from helpers import plan_text

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        path = str(tmp_path / "target")
        spark.range(1000).selectExpr("cast(id as string) as k", "cast(id as int) as x", "cast(id as int) as y").write.parquet(path)
        source = spark.createDataFrame([("5", 1, 1), ("zz", 2, 2)], SCHEMA)
        plan = plan_text(upsert(spark.read.parquet(path), source, ["k"], check_conflicts=False, max_broadcast_bytes=1), "simple")
        assert "FullOuter" not in plan and "BroadcastHashJoin" not in plan
        assert "SortMergeJoin [k" in plan and "LeftOuter" in plan and "LeftAnti" in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_large_batch_shuffles_only_rows_that_may_match(spark):
    from helpers import plan_text

    target = spark.range(2000).selectExpr("cast(id as string) as k", "1 as x", "1 as y").union(spark.createDataFrame([(None, 1, 1)], SCHEMA))
    source = spark.range(1900, 2100).selectExpr("cast(id as string) as k", "99 as x", "9 as y").union(spark.createDataFrame([(None, 7, 7)], SCHEMA))
    small, large = upsert(target, source, ["k"]), upsert(target, source, ["k"], max_broadcast_bytes=9_000)
    assert multiset(large.collect()) == multiset(small.collect())
    assert large.where("x = 99").count() == 200
    assert "getbit" in plan_text(large).lower() and "getbit" not in plan_text(small).lower()
