"""Keyed merges as pure DataFrame functions: ``(target, source) -> rows of the target afterwards``.

Keys match with plain ``=``, so a NULL key never matches: NULL-keyed target rows stay as they are
and NULL-keyed source rows are always inserted. Storing the result is the job of
:mod:`strata.sinks.writers`.

Plan shape, for a large target and a smaller batch:

* Rows with a NULL key never match, so they bypass the joins (NULL keys would otherwise all
  hash to one task).
* When a bounded count shows the batch fits the broadcast budget, it is broadcast: the target is
  scanned (the match test reads only its key columns) and never shuffled.
* Otherwise target rows that can't match are told by a hash of their key and stay where they are
  (:mod:`strata.operators.keyset`). The others are left-outer-joined with the batch (a key matches at
  most one batch row), and new rows come from anti-joining the batch with their distinct keys, which
  are combined map-side. Both joins have the large side on the left, where adaptive execution can
  split a key holding a large share of the rows across several tasks; a full outer join could
  not be split that way.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.dedup import require_keys
from strata.operators.keyset import split_matching
from strata.operators.sizing import DEFAULT_BROADCAST_BYTES, fits_broadcast, maybe_broadcast

_SRC = "__src_"
_HIT = "__src_hit"


def _non_null(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def _target_keys(target: DataFrame, keys: Sequence[str]) -> DataFrame:
    return target.select(*keys).filter(_non_null(keys))


# Up to so many keys are looked up one by one.
LOOKUP_KEYS = 1000


def rows_with_keys(target: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``target``'s rows whose ``key`` is in the only column of ``keys``.

    A few keys become a filter of literals that reaches the scan, where a Parquet table's statistics
    and Bloom filters tell which row groups can hold one of them; the others aren't read. Many keys
    are joined; if they don't fit a broadcast, only rows that may have one are shuffled.
    """
    wanted = keys.toDF(key).dropna().distinct()
    few = [r[0] for r in wanted.limit(LOOKUP_KEYS + 1).collect()]
    if len(few) > LOOKUP_KEYS:
        if fits_broadcast(wanted):
            return target.join(F.broadcast(wanted), key, "left_semi")
        return split_matching(target, wanted)[0].join(wanted, key, "left_semi")
    # Parquet looks for each value of a list of up to ten, and only for the range of a longer one.
    lists = [F.col(key).isin(few[k : k + 10]) for k in range(0, len(few), 10)]
    while len(lists) > 1:  # a balanced tree, as planning descends into it
        lists = [reduce(lambda a, b: a | b, lists[k : k + 2]) for k in range(0, len(lists), 2)]
    return target.where(lists[0] if lists else F.lit(False))


def rows_to_insert(target: DataFrame, source: DataFrame, keys: Sequence[str], max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Source rows whose key matches no target row; NULL keys never match, so they are included."""
    keys = require_keys(keys)
    src_keys = source.select(*keys).filter(_non_null(keys))
    # Distinct keys are never more than key rows, so counting the rows bounds the broadcast
    # without computing the distinct set twice.
    if fits_broadcast(src_keys, max_broadcast_bytes):
        matched = _target_keys(target, keys).join(F.broadcast(src_keys.distinct()), list(keys), "left_semi").distinct()
        return source.join(matched, list(keys), "left_anti")
    return source.join(_target_keys(target, keys).distinct(), list(keys), "left_anti")


def merge_insert_only(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert-only merge: target rows unchanged, plus source rows with an unseen key (all repeats)."""
    return target.unionByName(rows_to_insert(target, source, keys), allowMissingColumns=True)


def source_conflicts(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that would make an upsert ambiguous: non-NULL, present in the target, and carried by two
    or more source rows. Columns: the keys, ``source_rows`` and ``target_rows``.

    The repeated keys are found in the source first; only target rows with one of them are counted.
    """
    keys = require_keys(keys)
    src = (
        source.filter(_non_null(keys))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("source_rows"))
        .filter(F.col("source_rows") >= 2)
    )
    hit = _target_keys(target, keys).join(maybe_broadcast(src.select(*keys)), list(keys), "left_semi")
    tgt = hit.groupBy(*keys).agg(F.count(F.lit(1)).alias("target_rows"))
    return src.join(tgt, list(keys), "inner").select(*keys, "source_rows", "target_rows")


class MergeConflictError(ValueError):
    """Several source rows would update the same target row."""


def assert_no_conflicts(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> None:
    if source.filter(_non_null(keys)).groupBy(*keys).count().filter("count > 1").isEmpty():
        return
    sample = source_conflicts(target, source, keys).limit(5).collect()
    if sample:
        shown = ", ".join(str(tuple(r[k] for k in keys)) for r in sample)
        raise MergeConflictError(f"several source rows match one target row for key(s) {list(keys)}: {shown}")


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str] | None = None,
    insert_columns: Sequence[str] | None = None,
    check_conflicts: bool = True,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Keyed upsert. Matched target rows take the source value of each ``update_columns`` column
    (default: every non-key source column; a NULL in the source overwrites). Unmatched source rows
    are inserted with the ``insert_columns`` (default: all source columns), other columns NULL.
    Unmatched target rows are unchanged. The result has the target's columns in its order.

    With ``check_conflicts`` a source key that would update one target row twice raises
    :class:`MergeConflictError` before anything is computed.
    """
    keys = require_keys(keys)
    missing = [c for c in source.columns if c not in target.columns]
    update_columns = list(update_columns) if update_columns is not None else [c for c in source.columns if c not in keys]
    insert_columns = list(insert_columns) if insert_columns is not None else list(source.columns)
    unknown = [c for c in [*update_columns, *insert_columns] if c not in source.columns or c not in target.columns]
    if unknown:
        raise ValueError(f"merge columns not in both source and target: {unknown} (source-only columns: {missing})")
    if check_conflicts:
        assert_no_conflicts(target, source, keys)

    tagged = source.filter(_non_null(keys)).select(*[F.col(c).alias(_SRC + c) for c in source.columns], F.lit(True).alias(_HIT))
    near, others = target.filter(_non_null(keys)), target.filter(~_non_null(keys))
    if fits_broadcast(tagged, max_broadcast_bytes):
        tagged = F.broadcast(tagged)
    else:
        near, far = split_matching(near, source.select(*keys).filter(_non_null(keys)), max_broadcast_bytes)
        others = others.unionByName(far)
    cond = reduce(lambda a, b: a & b, [F.col(k) == F.col(_SRC + k) for k in keys])
    hit = F.col(_HIT).isNotNull()
    matchable = near.join(tagged, cond, "left")
    kept_or_updated = matchable.select(
        *[
            (F.when(hit, F.col(_SRC + c)).otherwise(F.col(c)) if c in update_columns else F.col(c)).alias(c)
            for c in target.columns
        ]
    )
    types = dict(target.dtypes)
    fresh = rows_to_insert(near, source, keys, max_broadcast_bytes)
    inserted = fresh.select(
        *[(F.col(c) if c in insert_columns else F.lit(None)).cast(types[c]).alias(c) for c in target.columns]
    )
    return kept_or_updated.unionByName(others).unionByName(inserted)


def change_preview(new: DataFrame, old: DataFrame, key: str = "pickup_zip", measure: str = "total_trips") -> DataFrame:
    """What an upsert of ``new`` into ``old`` would do, per new key and per old row.

    ``change`` is ``'insert'`` (new key absent from old), ``'update'`` (present in both) or
    ``'keep'`` (old row without a new match, NULL keys included). Both sides are metric tables
    with one row per key, so the full outer join is small.
    """
    o = old.select(F.col(key).alias("__old_key"), F.col(measure).alias(f"old_{measure}"), F.lit(True).alias("__old"))
    n = new.select(F.col(key).alias("__new_key"), F.col(measure).alias(f"new_{measure}"), F.lit(True).alias("__new"))
    j = o.join(n, F.col("__old_key") == F.col("__new_key"), "full")
    in_old, in_new = F.col("__old").isNotNull(), F.col("__new").isNotNull()
    return j.select(
        F.when(in_new, F.col("__new_key")).otherwise(F.col("__old_key")).alias(key),
        F.when(in_old & in_new, F.lit("update")).when(in_new, F.lit("insert")).otherwise(F.lit("keep")).alias("change"),
        F.col(f"old_{measure}"),
        F.col(f"new_{measure}"),
    )
