"""Shared lines against a brute-force version, with the line index held by tasks and sharded."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from strata.llm import line_dedup

LARGE = 2**60


def expected(rows, least_chars=40, least_docs=5):
    key = lambda line: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))
    held = defaultdict(list)
    for id, text in rows:
        for k in {key(line) for line in (text or "").split("\n")} if id is not None else ():
            held[k].append(id)
    gone = {k: max(ids) for k, ids in held.items() if len(k) >= least_chars and len(ids) >= least_docs}
    for id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if id is None or gone.get(key(line), id) == id]
        yield id, "\n".join(kept), len(lines), len(lines) - len(kept)


@pytest.mark.parametrize("index_bytes", [line_dedup.DEFAULT_BROADCAST_BYTES, 0])
def test_shared_lines_match_brute_force(spark, monkeypatch, index_bytes):
    monkeypatch.setattr(line_dedup, "SHARD_ROWS", 7)  # several shards, and copies of them
    rng = random.Random(1)
    pool = [f"Line {k} {'É' * (k % 3)}" + "x" * rng.randint(25, 50) for k in range(60)]
    texts = ["\n".join(rng.choice([str.upper, str.lower, "  {}\r".format])(rng.choice(pool)) for _ in range(rng.randint(1, 12))) for _ in range(120)]
    # Ids beyond 2**53 beside rows without one, a repeated row, blank texts and a line in every document.
    notice = "This made-up notice stands in every single document."
    rows = [(LARGE + k, f"{t}\n{notice}") for k, t in enumerate(texts)] + [(None, notice), (None, texts[0]), (7, None), (8, ""), (9, notice), (9, notice)]
    found = line_dedup.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), index_bytes=index_bytes)
    order = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted(map(tuple, found.collect()), key=order) == sorted(expected(rows), key=order)


def test_perfect_hash_gives_every_key_a_slot_of_its_own():
    for n in (0, 1, 2, 63, 5000):
        keys = np.random.default_rng(n).integers(-(2**63), 2**63 - 1, n)
        assert sorted(line_dedup.PerfectHash(keys).slots(keys)) == list(range(n))
    index = line_dedup.LineIndex(keys, np.full(n, 5), keys)
    assert (index.probe(keys)[0] == 5).all() and not index.probe(keys + 1)[0].any()
