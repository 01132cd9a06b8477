"""Pipeline stages on rows whose ids are null or repeated."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

SHARED = "This notice stands in very many of the documents here."


def prose(rng):
    return " ".join("".join(rng.choices(["an", "ti", "the", "or", "es", "ble", "in"], k=rng.randint(1, 3))) for _ in range(60))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Forty documents: ten without an id, ten that share one, the rest with ids of their own."""
    folder, rng = str(tmp_path_factory.mktemp("corpus")), random.Random(9)
    rows = [(None if i < 10 else 7 if i < 20 else 100 + i, prose(rng), "en", "s", 0) for i in range(40)]
    spark.createDataFrame([(100 + i, 1) for i in range(20, 40)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, rows[0][1]), (2, rows[10][1])], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, rows


def run(spark, stage, folder, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return Counter((r.doc_id, r.text) for r in stage(spark, docs, folder).collect())


def test_quality_judges_every_row_alone(spark, corpus):
    folder, rows = corpus
    junk = [(key, "#$%&XYZQ " * 40, "en", "s", 0) for key in (None, 7)]
    assert run(spark, corpus_pipeline.good_text, folder, rows + junk) == Counter(r[:2] for r in rows)


def test_shared_lines_leave_one_row_each(spark, corpus):
    folder, rows = corpus
    got = run(spark, corpus_pipeline.own_lines, folder, [(k, f"{SHARED}\n{t}", *rest) for k, t, *rest in rows])
    assert Counter((k, t.removeprefix(f"{SHARED}\n")) for k, t in got.elements()) == Counter(r[:2] for r in rows)
    assert sum(SHARED in t for _, t in got.elements()) == 1


def test_near_duplicates_keep_one_row_each(spark, corpus):
    folder, rows = corpus
    assert run(spark, corpus_pipeline.one_of_each, folder, rows + rows) == Counter(r[:2] for r in rows)


def test_leaks_remove_only_their_own_rows(spark, corpus):
    folder, rows = corpus
    assert run(spark, corpus_pipeline.unseen_in_benchmark, folder, rows) == Counter(r[:2] for k, r in enumerate(rows) if k not in (0, 10))


def test_mix_takes_every_row_once_for_a_single_source(spark, corpus):
    folder, rows = corpus
    assert run(spark, corpus_pipeline.mixed_sources, folder, rows + rows[10:12] * 3) == Counter(r[:2] for r in rows + rows[10:12] * 3)


def test_extra_columns_pass_through_the_last_and_line_stages(spark, tmp_path):
    shared = "This notice stands in very many documents here."
    rows = [(k, f"{shared}\nown words {k}", "s", "x", "y") for k in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, cleaned string, copy string")
    own = corpus_pipeline.own_lines(spark, docs, str(tmp_path))
    assert {r.cleaned for r in own.collect()} == {"x"} and sum(shared in r.text for r in own.collect()) == 1
    mixed = corpus_pipeline.mixed_sources(spark, docs, str(tmp_path)).collect()
    assert [(r.copy, r.mix_copy) for r in mixed] == [("y", 1)] * 6
