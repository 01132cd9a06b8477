"""Score texts for toxicity with a subsequence string kernel and a support vector machine.

The kernel compares two words by the four-letter subsequences they share, each worth less the more
its letters are spread, so an insult is still close to itself with letters inserted, dropped or set
apart by marks. Word borders take part as letters. Nyström landmarks make the kernel a finite feature map, in
which a linear SVM is trained. Its decision is a weighted sum over subsequences, so it folds into one
table of fixed size, and scoring a text means adding up table entries over every place of it.

Labels are given for whole texts. The training examples are their words: those that labelled toxic
texts hold in far more places than chance allows count as toxic, those of other texts do not. In a second
round the clean words that look most toxic to the first model are added.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DECAY, REACH = 0.7, 6
GAPS = [(0, *rest) for rest in itertools.combinations(range(1, REACH + 1), 3)]
_SLICE_CHARS = 500_000
_LONGEST = 64


def _letter(code: int) -> int:
    """1 to 26 for a to z in either case, 27 to 31 for other letters, 0 for space, -1 for marks."""
    c = chr(code).lower()[0]
    c = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}.get(c, c)
    if "a" <= c <= "z":
        return ord(c) - 96
    return 0 if c.isspace() else 27 + ord(c) % 5 if c.isalpha() else -1


_LETTERS = np.array([_letter(code) for code in range(0x3000)], np.int8)


# Codes as text that reads back as the same codes; 27 to 31 become letters with those remainders.
_SPELLED = bytes([32, *range(97, 123), *(next(c for c in range(0xE0, 0xF7) if c % 5 == k) for k in range(5)), *range(224)])


def letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of all texts with single zeros between words, and each text's first place.

    Marks inside words are left out, and single letters in a row are read as one word.
    """
    joined = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(joined < len(_LETTERS), _LETTERS[np.minimum(joined, len(_LETTERS) - 1)], 27 + joined % 5).astype(np.int64)
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    border = np.zeros(len(codes), bool)
    border[begins] = True
    kept = codes >= 0
    place = np.flatnonzero(kept)
    codes, border = codes[place], border[place]
    kept = np.ones(len(codes), bool)
    kept[1:] = (codes[1:] > 0) | (codes[:-1] > 0) | border[1:]
    codes, border, place = codes[kept], border[kept], place[kept]
    # A space between two single letters goes, unless a text ends there.
    gap = np.flatnonzero((codes == 0) & ~border)
    gap = gap[(gap > 1) & (gap < len(codes) - 2)]
    spelled = gap[(codes[gap - 2] == 0) & (codes[gap - 1] > 0) & (codes[gap + 1] > 0) & (codes[gap + 2] == 0)]
    kept = np.ones(len(codes), bool)
    kept[spelled] = False
    codes, place = codes[kept], place[kept]
    return codes, np.searchsorted(place, begins)


def _subsequences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For every gap pattern: the places where it fits in one word, the subsequences there, their worth."""
    padded = np.concatenate([codes, np.zeros(REACH + 1, np.int64)])
    size = len(codes)
    ends = np.where(padded == 0, np.arange(len(padded)), len(padded))
    ends = np.minimum.accumulate(ends[::-1])[::-1][1 : size + 1]  # the border after each place
    room = ends - np.arange(size)
    for gaps in GAPS:
        at = np.flatnonzero(room >= gaps[-1])
        key = codes[at]
        for gap in gaps[1:]:
            key = key * 32 + padded[at + gap]
        yield at, key, DECAY ** gaps[-1]


def _norm(length: np.ndarray) -> np.ndarray:
    """The kernel's norm of a word with ``length`` distinct letters, its borders included."""
    sizes = np.arange(length.max(initial=0) + 1)
    total = sum(np.maximum(0, sizes + 2 - gaps[-1]) * DECAY ** (2 * gaps[-1]) for gaps in GAPS)
    return np.sqrt(np.maximum(total, 1e-9))[length]


def _features(words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The subsequences of every word and their weights, scaled to length 1."""
    found = []
    for word in words:
        parts = [(keys, np.full(len(keys), worth)) for _, keys, worth in _subsequences(letters([word])[0])]
        keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        weights = np.bincount(place, np.concatenate([w for _, w in parts]), minlength=len(keys))
        found.append((keys.astype(np.int32), (weights / (np.linalg.norm(weights) or 1.0)).astype(np.float32)))
    return found


@dataclass
class KernelMachine:
    """Subsequence weights and offset of the folded decision, and the calibration of text scores."""

    weights: np.ndarray
    offset: float
    calibration: tuple[float, float, float] = (4.0, 0.5, -1.0)

    @classmethod
    def train(cls, toxic: dict[str, float], clean: list[str], landmarks: int = 400, penalty: float = 1e-4, rounds: int = 400, seed: int = 3) -> KernelMachine:
        """A linear SVM on the landmarks' Nyström features, squared hinge loss, balanced classes.

        ``toxic`` gives each word its weight; half of the landmarks are the weightiest.
        """
        rng = np.random.default_rng(seed)
        words = sorted(toxic, key=lambda w: (-toxic[w], w)) + clean
        features = _features(words)
        marks = [*range(min(len(toxic), landmarks // 2)), *(len(toxic) + rng.permutation(len(clean))[: landmarks // 2])]
        # The landmarks' features, one row per subsequence; the last row stands for all others.
        keys = np.unique(np.concatenate([features[m][0] for m in marks]))
        base = np.zeros((len(keys) + 1, len(marks)), np.float32)
        for column, m in enumerate(marks):
            base[np.searchsorted(keys, features[m][0]), column] = features[m][1]
        kernel = np.zeros((len(words), len(marks)), np.float32)
        for i, (own, weights) in enumerate(features):
            at = np.searchsorted(keys, own)
            at[keys[np.minimum(at, len(keys) - 1)] != own] = len(keys)
            kernel[i] = weights @ base[at]
        values, vectors = np.linalg.eigh(kernel[marks].astype(np.float64))
        good = values > 1e-6
        root = vectors[:, good] / np.sqrt(values[good])
        mapped = kernel @ root
        y = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
        worth = np.array([toxic[w] for w in words[: len(toxic)]])
        share = np.concatenate([0.5 * worth / worth.sum(), np.full(len(clean), 0.5 / len(clean))])
        w, b, speed, m, v = np.zeros(mapped.shape[1]), 0.0, 0.05, 0.0, 0.0
        for step in range(1, rounds + 1):
            slack = np.maximum(0, 1 - y * (mapped @ w + b)) * y * share
            grad = np.append(penalty * w - 2 * mapped.T @ slack, -2 * slack.sum())
            m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad * grad
            move = speed * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
            w, b = w - move[:-1], b - move[-1]
        weights = np.zeros(32**4, np.float32)
        weights[keys] = base[:-1] @ (root @ w)
        return cls(weights, float(b))

    def word_margins(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The decision for every word of all texts in order, and the number of words before each text."""
        codes, begins = letters(texts)
        sums = np.zeros(len(codes))
        for at, keys, worth in _subsequences(codes):
            sums[at] += self.weights[keys] * worth
        borders = np.flatnonzero(codes == 0)
        lengths = np.diff(borders) - 1
        # A word's border before it starts subsequences too, so its sum runs from border to border.
        margins = np.add.reduceat(sums, borders)[:-1] / _norm(np.minimum(lengths, 4096)) + self.offset
        margins[lengths < 3] = -1.0
        return margins, np.searchsorted(borders, begins)

    def text_features(self, texts: list[str]) -> np.ndarray:
        """The highest word margin of each text and how many of its words are clearly on the toxic side."""
        found = np.tile([-1.0, 0.0], (len(texts), 1))
        start = size = 0
        for stop, t in enumerate(texts, 1):
            size += len(t)
            if size >= _SLICE_CHARS or stop == len(texts):
                margins, before = self.word_margins(texts[start:stop])
                for k, (a, b) in enumerate(zip(before, before[1:])):
                    if b > a:
                        found[start + k] = margins[a:b].max(), (margins[a:b] > 0.5).sum()
                start, size = stop, 0
        return found

    def scores(self, features: np.ndarray) -> np.ndarray:
        top, many, bias = self.calibration
        return 1 / (1 + np.exp(-np.clip(top * np.clip(features[:, 0], -2, 2) + many * np.log1p(features[:, 1]) + bias, -30, 30)))

    def calibrate(self, features: np.ndarray, toxic: np.ndarray) -> None:
        """Fit the logistic curve from text features to the share of toxic labels (Newton's method)."""
        x = np.stack([np.clip(features[:, 0], -2, 2), np.log1p(features[:, 1]), np.ones(len(features))], axis=1)
        w = np.zeros(3)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(3), x.T @ (toxic - p) - 1e-3 * w)
        self.calibration = tuple(map(float, w))


def learn_toxicity(docs: DataFrame, labels: DataFrame, id: str, text: str, max_documents: int = 20_000, max_words: int = 4_000) -> KernelMachine | None:
    """A model from at most ``max_documents`` labelled documents and ``max_words`` words of a kind.

    ``labels`` has the columns ``id`` and ``toxic``. Without toxic and clean examples there is no model.
    """
    chosen = labels.where("toxic IS NOT NULL").orderBy(F.xxhash64("id"), "id").limit(max_documents)
    read = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id").select("text", "toxic").checkpoint()

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for t, toxic in zip(batch["text"], batch["toxic"]):
                codes, _ = letters([t or ""])
                spelled = codes.astype(np.uint8).tobytes().translate(_SPELLED).decode("latin-1").split()
                rows += [(w, zlib.crc32(before.encode()), int(toxic)) for before, w in set(zip(["", *spelled], spelled)) if 3 <= len(w) <= _LONGEST]
            yield pd.DataFrame(rows, columns=["word", "before", "toxic"])

    # Words are counted once for each word before them, so copies of a text add no evidence.
    places = read.mapInPandas(words, "word string, before long, toxic int").distinct()
    counted = places.groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).checkpoint()
    total = counted.agg(F.sum("bad") / F.sum("n"), F.count("*")).first()
    if not total[1] or total[0] in (0, 1):
        return None
    # The excess over what the overall share explains, in standard deviations, and a clear majority.
    excess = (F.col("bad") - total[0] * F.col("n")) / F.sqrt(total[0] * F.col("n"))
    toxic = {r.word: r.bad**0.5 for r in counted.where((excess > 5) & (F.col("bad") >= 3) & (F.col("bad") > 0.6 * F.col("n"))).orderBy(excess.desc(), "word").limit(max_words).collect()}
    innocent = counted.where((F.col("bad") <= total[0] * F.col("n")) | (excess < 1))
    clean = [r.word for r in innocent.orderBy(F.xxhash64("word")).limit(max_words).collect()]
    if not toxic or not clean:
        return None
    model = KernelMachine.train(toxic, clean)

    def margins(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["word"]].assign(margin=model.text_features(list(batch["word"]))[:, 0])

    hard = innocent.where("n - bad >= 1").select("word").mapInPandas(margins, "word string, margin double").where("margin > -0.7")
    clean += [r.word for r in hard.orderBy(F.desc("margin"), "word").limit(max_words).collect()]
    model = KernelMachine.train(toxic, list(dict.fromkeys(clean)))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = model.text_features([t or "" for t in batch["text"]])
            yield pd.DataFrame({"top": found[:, 0], "many": found[:, 1], "toxic": batch["toxic"]})

    seen = read.mapInPandas(features, "top double, many double, toxic int").toPandas()
    model.calibrate(seen[["top", "many"]].to_numpy(), seen["toxic"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and a toxicity ``score`` from 0 to 1 for every document, learned from ``labels``.

    ``labels`` has the columns ``id`` and ``toxic`` (0 or 1) and holds only what may be learned from.
    A null text scores like an empty one. Without usable labels every score is 0. Repeated ids keep a
    row each.
    """
    model = learn_toxicity(docs, labels, id, text)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = model.scores(model.text_features([t or "" for t in batch["text"]])) if model else 0.0
            yield batch[["id"]].assign(score=found)

    read = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return read.mapInPandas(scan, f"id {read.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id)
