"""Merges against a plain-Python model on random small tables with NULL and repeated keys."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.operators.merge import MergeConflictError, merge_insert_only, upsert

SCHEMA = "k string, x int, y int"
row = st.tuples(st.sampled_from(["a", "b", "c", None]), st.one_of(st.none(), st.integers(0, 9)), st.integers(0, 9))
tables = st.lists(row, max_size=6)


def model_insert_only(target, source):
    stored = {k for k, _, _ in target if k is not None}
    return target + [r for r in source if r[0] is None or r[0] not in stored]


def model_upsert(target, source, update, insert):
    by_key = {}
    for r in source:
        if r[0] is not None:
            by_key.setdefault(r[0], []).append(r)
    stored = {k for k, _, _ in target if k is not None}
    if any(len(v) > 1 and k in stored for k, v in by_key.items()):
        return None  # ambiguous: the merge must refuse
    out = []
    for t in target:
        s = by_key.get(t[0]) if t[0] is not None else None
        if s:
            out.append(tuple(s[0][i] if name in update else t[i] for i, name in enumerate("kxy")))
        else:
            out.append(t)
    for r in source:
        if r[0] is None or r[0] not in stored:
            out.append(tuple(r[i] if name in insert else None for i, name in enumerate("kxy")))
    return out


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(target=tables, source=tables)
def test_insert_only_matches_the_model(spark, target, source):
    got = merge_insert_only(spark.createDataFrame(target, SCHEMA), spark.createDataFrame(source, SCHEMA), ["k"]).collect()
    assert Counter(map(tuple, got)) == Counter(model_insert_only(target, source))


@pytest.mark.parametrize("budget", [64 * 1024 * 1024, 1])
@SETTINGS
@given(target=tables, source=tables, update=st.sampled_from(["xy", "y", "x"]), insert=st.sampled_from(["kxy", "kx", "ky"]))
def test_upsert_matches_the_model(spark, budget, target, source, update, insert):
    want = model_upsert(target, source, update, insert)
    t, s = spark.createDataFrame(target, SCHEMA), spark.createDataFrame(source, SCHEMA)
    if want is None:
        with pytest.raises(MergeConflictError):
            upsert(t, s, ["k"], update_columns=list(update), insert_columns=list(insert), max_broadcast_bytes=budget)
        return
    got = upsert(t, s, ["k"], update_columns=list(update), insert_columns=list(insert), max_broadcast_bytes=budget).collect()
    assert Counter(map(tuple, got)) == Counter(want)
