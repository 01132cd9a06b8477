"""Token counts, collocations and hard negatives against brute force, on small rows and odd ones."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from strata.llm import collocations, hard_negatives, tokens

TEXTS = [
    None, "", "   \n\t\n", "Don't stop: it's 12,345.67!\r\n\r\n  next  line ", "x<|endoftext|> \n<|endoftext|>y <|endof", "éè 中文　  ​\x1c\x85 \U0001f600",
    "word " * 5000, "a" * 3000,
]


@pytest.fixture(scope="module")
def tokenizer():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")


def test_tokens_are_those_of_the_tokenizer(spark, tokenizer, monkeypatch):
    from tokenizers import Tokenizer

    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "a", "the", "'s", "1", ".", " ", "é", "<|endoftext|>", "\x1f", "中"]
    texts = TEXTS + ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(500)]
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    got = Counter(tuple(r) for r in tokens.count_tokens(docs, tokenizer).collect())
    encoder = Tokenizer.from_str(tokenizer)
    assert got == Counter((i // 2, len((t or "").encode()), len(encoder.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts))
    assert tokens.count_tokens(docs.limit(0), tokenizer).collect() == []


def test_long_texts_are_cut_between_pieces(monkeypatch):
    text = " ".join(["one,", "two\n\n", " three"] * 50)
    whole = [p for found in tokens.pieces(text) for p in found]
    monkeypatch.setattr(tokens, "SLICE", 7)
    parts = list(tokens.pieces(text))
    assert len(parts) > 20 and [p for found in parts for p in found] == whole


def test_tokenizers_that_change_texts_are_refused(spark):
    with pytest.raises(ValueError):
        tokens.count_tokens(spark.range(1), '{"pre_tokenizer": {"type": "Whitespace"}, "normalizer": null, "added_tokens": []}')


def brute_collocations(rows, least, most, longest):
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    ranked = defaultdict(list)
    for (lang, *words), a in frequent.items():
        inside = lambda p: len(p) > len(words) + 1 and any(list(p[i : i + len(words)]) == words for i in range(1, len(p)))
        if any(p[0] == lang and inside(p) and 2 * b >= a for p, b in frequent.items()):
            continue
        cuts = [(f[lang, *words[:k]], f[lang, *words[k:]]) for k in range(1, len(words))]
        score, k = min((10**6 * a * a // (l * r), k) for k, (l, r) in enumerate(cuts))
        ranked[lang].append((-score, -a, " ".join(words).encode(), *cuts[k]))
    return {(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for lang, found in ranked.items() for i, (s, a, p, l, r) in enumerate(sorted(found)[:most])}


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_collocations_equal_counting_all_phrases(spark, monkeypatch, longest):
    rng = random.Random(longest)
    monkeypatch.setattr(collocations, "SLICE", 50)
    vocabulary = ["a", "b", "C", "É", "new york", "San Jose ca", "x,", "y\n", "z.", "\t"]
    rows = [(rng.choice(["en", "en", "de", None]), " ".join(rng.choices(vocabulary, k=rng.randint(0, 40)))) for _ in range(300)]
    rows += [("en", None), (None, ""), ("und", "a b " * 20), ("en", "same same same " * 30)]
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 AS n", "2 AS f")
    got = {tuple(r) for r in collocations.mine_collocations(docs, longest=longest, least=5, most=30).collect()}
    assert got and got == brute_collocations(rows, 5, 30, longest)
    assert collocations.mine_collocations(docs.limit(0)).collect() == []


def test_shards_may_be_many(spark, monkeypatch):
    """An index of several shards finds the same intervals as one text."""
    ids = collocations.WordIds()
    text = np.concatenate([collocations.word_ids(t, ids) for t in ("a b a b c", "b a b. a b", "c c c c")])
    index = collocations.PhraseIndex(collocations.transform(text, 3), len(ids.words))
    words = np.array(ids.words, object)
    everything = np.full(collocations.FILTER_BITS // 64, -1, np.int64)
    found = dict(zip(*collocations.shard_phrases(index, words, "en", 3, everything)))
    assert found == {"a b a": 1, "b a b": 2, "a b c": 1, "c c c": 2}


def brute_negatives(rows, positives, negatives):
    rows = [(i, l, np.floor(256 * np.array(v)).astype(np.int64)) for i, l, v in rows if None not in (i, l, v) and None not in v and np.isfinite(v).all()]
    out = []
    for i, l, v in rows:
        if i % 5:
            continue
        scored = sorted((-int(v @ w), j, m) for j, m, w in rows if len(w) == len(v))
        for p, j, _ in [s for s in scored if s[2] == l and s[1] != i][:positives]:
            fit = [s for s in scored if s[2] != l and 50 * -p <= 100 * -s[0] <= 95 * -p][:negatives]
            out += [(i, j, k + 1, s[1], -p, -s[0]) for k, s in enumerate(fit)]
    return sorted(out)


def test_hard_negatives_equal_scoring_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TILE_VALUES", 64)
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", 20)
    monkeypatch.setattr(hard_negatives, "SHARD_TILES", 3)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 8))
    rows = [(i, int(rng.integers(4)), [float(x) for x in (centres[i % 4] + 0.4 * rng.normal(size=8)) * (1 + i % 3)]) for i in range(400)]
    rows += [(400 + i, i % 2, [1.0] * 8) for i in range(40)]  # copies: ties
    rows += [(500, 1, [0.0] * 8), (505, None, [1.0] * 8), (510, 1, None), (515, 1, [None] * 8), (520, 1, [float("nan")] * 8), (525, 2, [float("inf")] * 8)]
    rows += [(530, 1, [1.0, 2.0]), (535, 1, [2.0, 2.0]), (540, 2, [1.0, 1.5]), (545, 1, []), (550, 1, [3e5] * 8), (551, 1, [3e5] * 8), (552, 3, [2e5] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").selectExpr("*", "1 AS row", "2 AS score")
    mined = hard_negatives.mine_hard_negatives(vectors, vectors.vec_id % 5 == 0)
    want = brute_negatives(rows, 5, 3)
    assert len(want) > 200 and sorted(tuple(r) for r in mined.collect()) == want
    for few in (vectors.limit(0), vectors.where("label = 1")):
        assert hard_negatives.mine_hard_negatives(few, few.vec_id % 5 == 0).collect() == []


def test_score_bounds_hold():
    rng = np.random.default_rng(1)
    vectors, tile = np.floor(50 * rng.normal(size=(60, 6))), np.floor(50 * (rng.normal(size=6) + 0.1 * rng.normal(size=(40, 6))))
    references = [*tile[:2], *vectors[:3]]
    low, high = hard_negatives.score_bounds(vectors, hard_negatives.angles(vectors, references), tile, hard_negatives.angles(tile, references))
    exact = vectors @ tile.T
    assert (low <= exact.min(axis=1)).all() and (exact.max(axis=1) <= high).all()
    assert (high - low).mean() < 2 * (np.linalg.norm(vectors, axis=1) * np.linalg.norm(tile, axis=1).max()).mean()
