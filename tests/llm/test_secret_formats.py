"""Credentials without a telling name are found by their format. All credentials are made up for the tests."""

from __future__ import annotations

import random
import string

import pytest

from strata.llm import secrets

BASE64 = string.ascii_letters + string.digits + "+/"


def made_up(rng, letters, size):
    return "".join(rng.choices(letters, k=size))


@pytest.mark.parametrize("named", [15, 400])
def test_unnamed_credentials_are_found_and_ordinary_tokens_left_alone(spark, named):
    rng = random.Random(named)
    words = ["international", "section", "document", "version", "windows", "release", "Chapter", "covid", "model", "report"]
    ordinary = lambda: rng.choice(["{}{}", "{}-{}", "{}_{}_final", "the-{}-of-{}"]).format(rng.choice(words), rng.randint(1, 2030))
    rows = [f"In {ordinary()} we read {ordinary()} and more." for _ in range(1_000)]
    # The table starts with one source full of hexadecimal keys; other kinds come later.
    rows = [f"key {made_up(rng, '0123456789abcdef', 40)} end" for _ in range(2_000)] + rows
    rows += [f"password = {made_up(rng, BASE64, 32)}" for _ in range(named)]
    planted = len(rows)
    rows += [f"use {made_up(rng, BASE64, 32)} to log in" for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r for r in secrets.find_secrets(docs).collect()}
    extra = {i for i, r in got.items() if len(r.spans) > len(r.base)}
    recall = sum(i in extra for i in range(planted, planted + 200)) / 200
    false_alarms = sum(i in extra for i in range(2_000, 3_000)) / 1_000
    assert recall >= 0.9 and false_alarms <= 0.02
    assert all(set(map(tuple, r.base)) <= set(map(tuple, r.spans)) for r in got.values())
