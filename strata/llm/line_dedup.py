"""Drop lines that many documents share, keeping each in one document.

Lines are counted by hash. Those that enough documents hold go into shards; each shard indexes its
lines with a minimal perfect hash, which gives every key a slot of its own without storing the keys,
next to compact arrays of fingerprints, document counts and keepers. Documents probe the arrays with
the hashes of their lines and learn which ones to drop. While all arrays together are small, every
task holds them and no line is shuffled or joined; beyond that, the hashes travel to their shard.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.sizing import DEFAULT_BROADCAST_BYTES, fits_broadcast, maybe_broadcast

BLANKS = " \t\n\x0b\x0c\r"
SHARD_ROWS = 1_000_000


def line_hashes(text: str | None, least_chars: int) -> list[int]:
    """A hash for every line whose key has at least ``least_chars`` characters, 0 for the others."""
    found = []
    for line in (text or "").split("\n"):
        key = line.strip(BLANKS) if len(line) >= least_chars else ""
        # Bytes are lower-cased in A-Z alone.
        hashed = xxhash.xxh3_64_intdigest(key.encode("utf-8", "surrogatepass").lower()) if len(key) >= least_chars else 0
        found.append(hashed - (1 << 64) if hashed >> 63 else hashed)
    return found


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A well-spread 64-bit hash of integer keys."""
    x = keys.view(np.uint64) ^ np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """A minimal perfect hash: distinct keys get distinct slots from 0 to their number.

    Each level is a bit array twice as long as its keys. Keys alone in their bit are placed there;
    the rest go on to the next level. A slot is the number of set bits before the key's own, so a key
    costs about five bits, running totals included.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        placed = 0
        while len(keys):
            width = 2 * len(keys)
            at = (_mixed(keys, len(self.levels)) % np.uint64(width)).astype(np.int64)
            alone = np.bincount(at, minlength=width) == 1
            words = np.packbits(np.pad(alone, (0, -width % 64)), bitorder="little").view("<u8")
            held = np.bitwise_count(words).astype(np.int64)
            self.levels.append((width, words, (placed + np.cumsum(held) - held).astype(np.uint32)))
            placed += int(held.sum())
            keys = keys[~alone[at]]

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of every key; a key that was not indexed gets any slot or -1."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for k, (width, words, before) in enumerate(self.levels):
            at = _mixed(keys[left], k) % np.uint64(width)
            word, bit = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            hit = (words[word] >> bit & np.uint64(1)).astype(bool)
            lower = words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[hit]] = (before[word] + np.bitwise_count(lower))[hit]
            left = left[~hit]
        return found


class LineIndex:
    """Fingerprints, document counts and keepers of one shard's lines, by their perfect-hash slots."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, keepers: np.ndarray) -> None:
        self.hash = PerfectHash(hashes)
        slots = self.hash.slots(hashes)
        self.fingerprints, self.counts, self.keepers = (np.zeros(len(hashes), np.int64) for _ in range(3))
        self.fingerprints[slots], self.counts[slots], self.keepers[slots] = hashes, counts, keepers

    def stored(self) -> bytes:
        """The index as plain arrays, to be ``restored`` in another task."""
        return pickle.dumps((self.hash.levels, self.fingerprints, self.counts, self.keepers))

    @classmethod
    def restored(cls, stored: bytes) -> LineIndex:
        index, index.hash = cls.__new__(cls), PerfectHash.__new__(PerfectHash)
        index.hash.levels, index.fingerprints, index.counts, index.keepers = pickle.loads(stored)
        return index

    def probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Document count and keeper of every line; count 0 where the line is not indexed."""
        slots = self.hash.slots(hashes)
        known = (slots >= 0) & (self.fingerprints[slots] == hashes)
        return np.where(known, self.counts[slots], 0), self.keepers[slots]

    def shared(self, hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Whether each line is indexed and another document than ``ids`` keeps it."""
        counts, keepers = self.probe(hashes)
        return (counts > 0) & (keepers != ids)


def _without(text: str | None, gone: np.ndarray) -> tuple[str, int, int]:
    """The text without the lines marked in ``gone``, its lines before, and how many went."""
    lines = (text or "").split("\n")
    kept = [line for line, g in zip(lines, gone) if not g] if gone.any() else lines
    return "\n".join(kept), len(lines), len(lines) - len(kept)


def _line_index(held: DataFrame, least_docs: int) -> tuple[DataFrame, int]:
    """``(shard, arrays)``: a stored ``LineIndex`` of every shard, and the number of shards."""
    counted = held.groupBy("line").agg(F.count("*").alias("docs"), F.max("id").alias("keeper")).where(F.col("docs") >= least_docs).checkpoint()
    shards = counted.count() // SHARD_ROWS + 1

    def build(lines: pd.DataFrame) -> pd.DataFrame:
        index = LineIndex(*(lines[c].to_numpy(np.int64) for c in ("line", "docs", "keeper")))
        return pd.DataFrame({"shard": lines["shard"].iloc[:1], "arrays": [index.stored()]})

    sharded = counted.withColumn("shard", F.pmod("line", F.lit(shards)))
    return sharded.groupBy("shard").applyInPandas(build, "shard long, arrays binary").checkpoint(), shards


def _probe_in_place(read: DataFrame, index: DataFrame, shards: int, least_chars: int, schema: str) -> DataFrame:
    """Every task holds all arrays and looks up the lines of the documents it reads."""
    arrays = read.sparkSession.sparkContext.broadcast({row.shard: bytes(row.arrays) for row in index.toLocalIterator()})

    def cleaned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        indexes = {shard: LineIndex.restored(stored) for shard, stored in arrays.value.items()}
        for batch in batches:
            found = [line_hashes(t, least_chars) for t in batch["text"]]
            sizes = np.array([len(lines) for lines in found], np.int64)
            hashes = np.fromiter((h for lines in found for h in lines), np.int64, sizes.sum())
            ids, gone = np.repeat(batch["id"].to_numpy(np.int64), sizes), np.zeros(len(hashes), bool)
            asked = (hashes != 0) & np.repeat(batch["named"].to_numpy(bool), sizes)
            for shard, lines in indexes.items():
                at = np.flatnonzero(asked & (hashes % shards == shard))
                gone[at] = lines.shared(hashes[at], ids[at])
            rows = [_without(t, part) for t, part in zip(batch["text"], np.split(gone, np.cumsum(sizes)[:-1]))]
            yield pd.concat([batch[["id", "named"]], pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"], index=batch.index)], axis=1)

    return read.mapInPandas(cleaned, schema)


def _probe_by_shard(read: DataFrame, held: DataFrame, index: DataFrame, shards: int, least_chars: int, schema: str) -> DataFrame:
    """The hashes of the documents' lines travel to the shard whose arrays know them."""
    held = held.withColumn("shard", F.pmod("line", F.lit(shards))).checkpoint()
    # A shard with many questions, as a line in very many documents brings, is copied and they are split.
    loads = maybe_broadcast(held.groupBy("shard").agg((F.floor(F.count("*") / SHARD_ROWS) + 1).alias("copies")).checkpoint())
    asked = held.join(loads, "shard").select("shard", F.pmod(F.xxhash64("id"), "copies").alias("copy"), "id", "line")
    copied = index.join(loads, "shard").select(F.col("shard").alias("_shard"), F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("_copy"), "arrays")

    def probe(questions: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        if stored.empty or questions.empty:
            return questions.loc[[], ["id", "line"]]
        gone = LineIndex.restored(stored["arrays"].iloc[0]).shared(questions["line"].to_numpy(np.int64), questions["id"].to_numpy(np.int64))
        return questions.loc[gone, ["id", "line"]]

    found = asked.groupBy("shard", "copy").cogroup(copied.groupBy("_shard", "_copy")).applyInPandas(probe, "id long, line long")
    drops = found.groupBy("id").agg(F.collect_set("line").alias("drops")).withColumn("named", F.lit(True)).checkpoint()

    def cleaned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for t, drops in zip(batch["text"], batch["drops"]):
                gone = frozenset(drops if drops is not None else ())
                rows.append(_without(t, np.array([h in gone for h in line_hashes(t, least_chars)])))
            yield pd.concat([batch[["id", "named"]], pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"], index=batch.index)], axis=1)

    return read.join(maybe_broadcast(drops), ["id", "named"], "left").mapInPandas(cleaned, schema)


def drop_shared_lines(
    docs: DataFrame, id: str = "doc_id", text: str = "text", least_chars: int = 40, least_docs: int = 5, index_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """``id``, ``text`` without shared lines, ``n_lines`` before and ``n_dropped`` of every document.

    A line counts by its key: stripped of ASCII white space and with A-Z lower-cased. Keys of at
    least ``least_chars`` characters that ``least_docs`` or more documents hold are dropped
    everywhere but in the largest ``id``, an integer. Other lines stay as they are. A null text is
    one empty line. Rows that repeat an id count as documents of their own and fare alike; a row
    without an id keeps its lines and doesn't count. An empty table gives an empty result.

    The arrays are held by every task while they take at most ``index_bytes``; the result is the same beyond.
    """
    # Nulls would turn a batch's ids into floating-point numbers, which round large ones.
    key = F.col(id).cast("long")
    read = docs.select(F.coalesce(key, F.lit(0).cast("long")).alias("id"), key.isNotNull().alias("named"), F.col(text).alias("text"))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(key, h) for key, t in zip(batch["id"], batch["text"]) for h in set(line_hashes(t, least_chars)) - {0}]
            yield pd.DataFrame(found, columns=["id", "line"]).astype("int64")

    held = read.where(F.col("named") & (F.length("text") >= least_chars)).mapInPandas(hashed, "id long, line long")
    index, shards = _line_index(held, least_docs)
    schema = "id long, named boolean, text string, n_lines long, n_dropped long"
    if fits_broadcast(index, index_bytes):
        cleaned = _probe_in_place(read, index, shards, least_chars, schema)
    else:
        cleaned = _probe_by_shard(read, held, index, shards, least_chars, schema)
    return cleaned.select(F.when(F.col("named"), F.col("id")).alias(id), "text", "n_lines", "n_dropped")
