"""The rules for personal data equal their plain patterns on any text, in linear time. All data is made up."""

from __future__ import annotations

import random
import re
import time

from strata.llm import personal

PLAIN = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
}


def test_rules_equal_the_plain_patterns():
    rng = random.Random(4)
    for _ in range(30_000):
        text = "".join(rng.choices(["a", "b.c", ".", "@", "_", "-", "1", "25", "0", " ", "%", "é"], k=rng.randint(1, 25)))
        spans = personal.rule_spans(text)
        assert [s[1:] for s in spans if s[0] == "email"] == [m.span() for m in PLAIN["email"].finditer(text)], text
        valid = [m.span() for m in PLAIN["ip"].finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [s[1:] for s in spans if s[0] == "ip"] == valid, text


def test_long_runs_take_linear_time(spark):
    zeros = "0" * 5000 + ".1.1.1"
    assert ("ip", 0, 5006) in personal.rule_spans(zeros)
    texts = ["7" * 1_000_000, "a" * 1_000_000 + "@", "1." * 300_000, "a.b@" * 200_000, "+" + "(" * 500_000, zeros]
    start = time.perf_counter()
    for text in texts:
        personal.rule_spans(text)
        personal.windows(text)
    assert time.perf_counter() - start < 12
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts[:2], zeros, "write to x.y@mail.example.com"])], "doc_id long, text string")
    assert {r.doc_id: (r.n_email, r.n_ip) for r in personal.find_personal_data(docs).collect()} == {0: (0, 0), 1: (0, 0), 2: (0, 1), 3: (1, 0)}


def test_tagger_finds_rewritten_data_behind_a_source_full_of_numbers(spark):
    rng = random.Random(9)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    rows = [f"row {digits(3)} of {digits(2)} holds {digits(4)} and {digits(5)}" for _ in range(3000)]
    rows += [f"please call +{rng.randint(1, 99)} {digits(3)} {digits(3)} {digits(4)} before noon" for _ in range(400)]
    rows += [f"please call {digits(3)} {digits(3)} {digits(4)} before noon" for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").coalesce(1)
    found = {r.doc_id: len(r.spans) for r in personal.find_personal_data(docs).collect()}
    assert sum(found[i] > 0 for i in range(3400, 3500)) >= 80  # numbers without their prefix
    assert sum(found[i] > 0 for i in range(3000)) <= 30
