"""The source mix against targets computed plainly, with sources of few and very uneven documents."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from strata.llm import mixing


def plain_targets(sizes, cycle=(1.0, 2.0, 3.0), most=3.0):
    """Share all words by weight; sources above their limit stop there, one after another."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: cycle[k % len(cycle)] for k, s in enumerate(names)}
    stopped = set()
    while True:
        free = [s for s in names if s not in stopped]
        left = sum(sizes.values()) - sum(most * sizes[s] for s in stopped)
        level = left / sum(weight[s] for s in free) if free else 0
        above = {s for s in free if level * weight[s] > most * sizes[s]}
        if not above:
            return {s: most * sizes[s] if s in stopped else level * weight[s] for s in names}
        stopped |= above


@pytest.mark.parametrize("group_rows", [100_000, 20])
def test_sources_with_few_long_documents_reach_their_targets(spark, monkeypatch, group_rows):
    monkeypatch.setattr(mixing, "GROUP_ROWS", group_rows)
    rng = random.Random(11)
    names = ["hot", "b", "c", "tiny", "\U0001f600", "￮", None]
    rows = []
    for k in range(2_000):
        source = "hot" if k % 3 == 0 else rng.choice([n for n in names if n != "tiny"])
        rows.append((k, "w " * (rng.randint(3_000, 9_000) if k % 250 == 1 else rng.randint(0, 90)), source))
    rows += [(k, "w w", "tiny") for k in (5_000, 5_000, 5_001)] + [(None, None, "tiny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mixing.mix_sources(docs.repartition(5)).collect()), key=str)

    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    source = {i: s for i, _, s in rows}
    for i, text, s in rows:
        sizes[s] += len((text or "").split())
    for r in got:
        taken[source[r.doc_id]] += r["size"] * r.copies
        target[source[r.doc_id]] = r.target
        assert 0 <= r.copies <= 3 and r.source_size == sizes[source[r.doc_id]]
    assert len(got) == len(rows) and target == pytest.approx(plain_targets(sizes))
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] for s in names)
