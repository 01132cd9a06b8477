"""Phrases whose words occur together more often than apart.

Texts are indexed in shards where they are read. A shard's FM-index holds the word before every
place of its texts, with the places sorted by the words that follow (the Burrows-Wheeler transform).
All places that begin with a phrase are neighbours, so a phrase is an interval and its length is the
phrase's count; the index gives the intervals of all phrases one word longer, to the left or the right.

Phrases grow word by word. After each length the shards' counts are summed, and only phrases that are
frequent in the whole corpus grow on: a phrase occurs no more often than its parts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_WORDS = 400_000  # a shard closes with the text in which it reaches this length
SLICE = 1_000_000  # characters of a text that are cut into words at a time
FILTER_BITS = 1 << 26
ROWS = 100_000  # phrases handed to Spark at a time

WORD = re.compile(r"[.,;:!?\n-\r]|[^ \t.,;:!?\n-\r]+")
GAP = re.compile(r"[ \t.,;:!?\n-\r]")


class WordIds(dict):
    """Numbers words from 1 in the order they are first asked for; what ends a phrase is 0."""

    def __init__(self) -> None:
        super().__init__(dict.fromkeys(".,;:!?\n\x0b\x0c\r", 0))
        self.words = [""]

    def __missing__(self, word: str) -> int:
        self[word] = n = len(self.words)
        self.words.append(word)
        return n


def word_ids(text: str, ids: WordIds) -> np.ndarray:
    """The text's words in lower case as numbers, with 0 between its pieces and at the end."""
    text = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")  # A-Z alone
    start, parts = 0, []
    while start < len(text):
        cut = GAP.search(text, start + SLICE)
        end = cut.start() if cut else len(text)
        parts.append(np.fromiter(map(ids.__getitem__, WORD.findall(text[start:end])), np.int32))
        start = end
    return np.concatenate([*parts, np.zeros(1, np.int32)])


def transform(text: np.ndarray, depth: int) -> np.ndarray:
    """The word before every place of the text, with the places sorted by the next ``depth`` words."""
    order = np.lexsort([np.roll(text, -k) for k in reversed(range(depth))])
    return text[order - 1]


class PhraseIndex:
    """The intervals of phrases of up to ``depth`` words in one shard."""

    def __init__(self, before: np.ndarray, n_words: int) -> None:
        self.before, self.n_words = before, n_words
        self.counts = np.bincount(before, minlength=n_words)
        self.lows = np.cumsum(self.counts) - self.counts
        # From a place to the next one in the text, and to the one before it.
        self.next = np.argsort(before, kind="stable")
        self.previous = np.empty_like(self.next)
        self.previous[self.next] = np.arange(len(before))

    def _grown(self, low: np.ndarray, size: np.ndarray, word_at) -> tuple[np.ndarray, ...]:
        """For every interval and word at its places: the interval's number, the word, the first place, and how many."""
        which = np.repeat(np.arange(len(low)), size)
        places = np.arange(len(which)) + np.repeat(low - (np.cumsum(size) - size), size)
        keys = which * self.n_words + word_at(places)
        order = np.argsort(keys, kind="stable")
        keys, places = keys[order], places[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        which, word = np.divmod(keys[first], self.n_words)
        inside = word > 0
        return which[inside], word[inside], places[first][inside], np.diff(first, append=len(keys))[inside]

    def to_left(self, low: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """The phrases with one more word in front: which phrase, the word, and their intervals."""
        which, word, first, count = self._grown(low, size, lambda places: self.before[places])
        return which, word, self.previous[first], count

    def to_right(self, low: np.ndarray, size: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
        """The phrases with one more word behind their ``length`` words, likewise."""

        def after(places: np.ndarray) -> np.ndarray:
            for _ in range(length):
                places = self.next[places]
            return np.searchsorted(self.lows, places, "right") - 1

        return self._grown(low, size, after)


def phrase_filter(frequent: DataFrame) -> Broadcast:
    """A Bloom filter of fixed size over ``(lang, phrase)``: it passes all of them and few others."""
    hashed = frequent.select(F.xxhash64("lang", "phrase").alias("h"))
    bit = F.explode(F.array(F.col("h"), F.shiftrightunsigned("h", 32))).alias("bit")
    bits = hashed.select(bit).select(F.col("bit").bitwiseAND(FILTER_BITS - 1).alias("bit"))
    cells = bits.groupBy(F.shiftright("bit", 6).alias("cell")).agg(F.expr("bit_or(shiftleft(1L, CAST(bit & 63 AS INT)))").alias("mask")).toArrow()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[cells["cell"].to_numpy()] = cells["mask"].to_numpy()
    return frequent.sparkSession.sparkContext.broadcast(table)


def passes(table: np.ndarray, lang: str, phrases: list[str]) -> np.ndarray:
    """Which phrases may be in the filter."""
    seed = xxhash.xxh64_intdigest(lang, 42)
    hashes = np.fromiter((xxhash.xxh64_intdigest(p, seed) for p in phrases), np.uint64, len(phrases))
    found = np.ones(len(phrases), bool)
    for bits in (hashes, hashes >> np.uint64(32)):
        bits = (bits & np.uint64(FILTER_BITS - 1)).astype(np.int64)
        found &= (table[bits >> 6] >> (bits & 63)) & 1 == 1
    return found


def shard_phrases(index: PhraseIndex, words: np.ndarray, lang: str, length: int, table: np.ndarray | None) -> tuple[list[str], np.ndarray]:
    """The shard's phrases of ``length`` words whose shorter parts pass the filter, and their counts."""
    ids = np.flatnonzero(index.counts[1:])[:, None] + 1
    low, size = index.lows[ids[:, 0]], index.counts[ids[:, 0]]
    texts = list(words[ids[:, 0]])
    for k in range(1, length):
        known = passes(table, lang, texts)
        ids, low, size = ids[known], low[known], size[known]
        which, word, low, size = index.to_left(low, size) if k % 2 else index.to_right(low, size, k)
        ids = np.column_stack([word, ids[which]] if k % 2 else [ids[which], word])
        # The other part of the phrase, without the word at the far end, must have passed too.
        part, firsts = _numbered(ids[:, :-1] if k % 2 else ids[:, 1:], index.n_words)
        shorter = ids[firsts][:, :-1] if k % 2 else ids[firsts][:, 1:]
        known = passes(table, lang, _texts(words, shorter))[part]
        ids, low, size = ids[known], low[known], size[known]
        texts = _texts(words, ids)
    return texts, size


def _numbered(ids: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The number of every row's phrase, and a row for every number."""
    firsts, number = np.zeros(0, np.int64), np.zeros(len(ids), np.int64)
    for column in ids.T:
        _, firsts, number = np.unique(number * n_words + column, return_index=True, return_inverse=True)
    return number, firsts


def _texts(words: np.ndarray, ids: np.ndarray) -> list[str]:
    return list(map(" ".join, zip(*(words[column] for column in ids.T))))


def index_texts(texts: DataFrame, depth: int) -> DataFrame:
    """One row per shard of ``(lang, text)``: its words, how many it counts, and its transform."""

    def closed(lang: str, ids: WordIds, texts: list[np.ndarray]) -> pd.DataFrame:
        text = np.concatenate(texts)
        before = transform(text, depth).tobytes()
        return pd.DataFrame({"lang": [lang], "words": ["\n".join(ids.words)], "n": [np.count_nonzero(text)], "before": [before]})

    def indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shards: dict[str, tuple[WordIds, list[np.ndarray]]] = {}
        sizes: Counter[str] = Counter()
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                ids, texts = shards.setdefault(lang, (WordIds(), []))
                texts.append(word_ids(text, ids))
                sizes[lang] += len(texts[-1])
                if sizes[lang] >= SHARD_WORDS:
                    del sizes[lang]
                    yield closed(lang, *shards.pop(lang))
        for lang, shard in shards.items():
            yield closed(lang, *shard)

    return texts.mapInPandas(indexed, "lang string, words string, n long, before binary")


def count_phrases(index: DataFrame, length: int, known: Broadcast | None = None) -> DataFrame:
    """``(lang, phrase, f)`` for the phrases of ``length`` words whose parts pass the filter ``known``."""

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, words, before in zip(batch["lang"], batch["words"], batch["before"]):
                words = np.array(words.split("\n"), object)
                shard = PhraseIndex(np.frombuffer(before, np.int32), len(words))
                texts, counts = shard_phrases(shard, words, lang, length, known.value if known else None)
                for k in range(0, len(texts), ROWS):
                    yield pd.DataFrame({"lang": lang, "phrase": texts[k : k + ROWS], "f": counts[k : k + ROWS]})

    return index.mapInPandas(listed, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


# Exact for counts of up to 14 digits.
SCORE = "CAST(1000000 * CAST(a AS DECIMAL(14, 0)) * CAST(a AS DECIMAL(14, 0)) div (CAST(l AS DECIMAL(14, 0)) * CAST(r AS DECIMAL(14, 0))) AS long)"


def mine_collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 3, least: int = 10, most: int = 2000, covered: float = 0.5
) -> DataFrame:
    """The ``most`` best phrases of 2 to ``longest`` words in every language, with ``rank`` from 1.

    Words are what lies between blanks, with A-Z in lower case; phrases don't cross ``.,;:!?`` or line
    ends. A phrase occurs ``a`` times, at least ``least``. Cut in two, its parts occur ``l`` and ``r``
    times; its ``score`` is a million times a * a / (l * r), for the cut where that is lowest, the first
    of equal ones. Phrases of which a longer one takes at least the share ``covered`` are left out. ``n``
    is the language's number of words. Equal scores go by ``a``, then by phrase.

    A null text is empty, and a null language is ``und``. Repeated rows count each; an empty table gives
    an empty result.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    index = index_texts(texts, longest).checkpoint()
    levels, known = [], None
    for length in range(1, longest + 1):
        level = count_phrases(index, length, known).where(F.col("f") >= least).withColumn("length", F.lit(length)).checkpoint()
        levels.append(level)
        frequent = reduce(DataFrame.unionByName, levels)
        known = phrase_filter(frequent) if length < longest else None

    words = F.split("phrase", " ")
    candidates = frequent.where("length > 1").select("lang", "phrase", "length", F.col("f").alias("a"))
    cut = candidates.select("*", words.alias("words"), F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    cut = cut.withColumn("first", F.array_join(F.slice("words", F.lit(1), F.col("k")), " "))
    cut = cut.withColumn("rest", F.array_join(F.slice("words", F.col("k") + 1, F.col("length") - F.col("k")), " "))
    first = frequent.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    rest = frequent.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    cuts = cut.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).withColumn("score", F.expr(SCORE))
    scored = cuts.groupBy("lang", "phrase", "length", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    start, size = F.col("start"), F.col("size")
    parts = candidates.where("length > 2").select("lang", "a", "length", words.alias("words"), F.explode(F.sequence(F.lit(2), F.col("length") - 1)).alias("size"))
    parts = parts.select("*", F.explode(F.sequence(F.lit(1), F.col("length") - size + 1)).alias("start"))
    parts = parts.groupBy("lang", F.array_join(F.slice("words", start, size), " ").alias("phrase")).agg(F.max("a").alias("longer"))
    own = scored.join(parts, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") < covered * F.col("a")))

    # The best of each part of a language first, so that no task ranks all phrases of a common one.
    order = (F.desc("cut.score"), F.desc("a"), "phrase")
    for part in (F.pmod(F.xxhash64("phrase"), F.lit(64)), F.lit(0)):
        best = Window.partitionBy("lang", part).orderBy(*order)
        own = own.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    totals = index.groupBy("lang").agg(F.sum("n").alias("n"))
    return own.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
