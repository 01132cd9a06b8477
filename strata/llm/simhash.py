"""Near-duplicate documents: SimHash fingerprints, linked by meet-in-the-middle ball hashing.

Two fingerprints that differ in few bits have a common variant half-way between them. So every
distinct fingerprint emits its variants within half the distance, the variants are shuffled, and
fingerprints that meet on a variant are linked. Nothing is compared pairwise and nothing depends on
how the fingerprints are spread; a crowded variant links its members to one of them.

An odd distance has no exact middle. Fingerprints at distance 3 differ in parity, so only those of
even parity need variants two bits away; and of three differing bits, two always lie in the same
32-bit half. Such variants leave the other half as it is, so they are shuffled by that half, all in
one row, and spelled out where they meet the one-bit variants of the odd fingerprints.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components

MAX_DISTANCE = 3
SHARD_PRINTS = 50_000
BITS = [1 << i for i in range(64)]


def fingerprint(text: str | None, width: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's ``width``-word shingles, as a signed integer.

    A-Z are lower-cased and words are split at ASCII white space. A bit is set if it is set in over
    half of the shingles' XXH64 hashes, repeats included. A text shorter than a shingle is one
    shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    hashed = xxhash.xxh64_intdigest
    if len(words) <= width:
        hashes = [hashed(b" ".join(words), seed)]
    else:
        joined = b" ".join(words)
        ends = list(itertools.accumulate(len(w) + 1 for w in words))
        starts = [0, *ends]
        hashes = [hashed(joined[a : b - 1], seed) for a, b in zip(starts, ends[width - 1 :])]
    return _majority(np.array(hashes, np.uint64))


def _majority(hashes: np.ndarray) -> int:
    """Bits set in over half of the hashes."""
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id: str, text: str, width: int = 3, seed: int = 42) -> DataFrame:
    """``(id, fingerprint)`` of every document."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "fingerprint": [fingerprint(t, width, seed) for t in batch["text"]]})

    read = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return read.mapInPandas(scan, f"id {read.schema['id'].dataType.simpleString()}, fingerprint long")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _flips(masks: list[int]) -> Column:
    return F.explode(F.array(*(F.lit(_signed(m)) for m in masks)))


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints at most 3 bits apart that connect all such pairs.

    Not every pair is listed, but any two fingerprints within the distance are joined by a path of
    listed pairs.
    """
    near = prints.select("fingerprint", _flips([0, *BITS]).alias("flip")).select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant"))
    near = near.repartition("variant")  # shuffled once, for the groups and for their members
    # All fingerprints within one bit of a variant are within two bits of each other.
    meeting = near.groupBy("variant").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("z"))
    close = near.join(meeting.where("a != z").select("variant", "a").hint("shuffle_hash"), "variant").select("a", F.col("fingerprint").alias("b"))
    links = close.union(_odd_links(prints)).where("a != b").distinct()
    return links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE)


def _odd_links(prints: DataFrame) -> DataFrame:
    """Pairs of an odd and an even fingerprint that share a variant one and two bits away.

    Shards deal the variants by one of their halves, the upper one in even shards. An odd fingerprint
    goes to its own half's shard and to those of the half's one-bit variants, an even one to its own.
    """
    shards = prints.count() // SHARD_PRINTS + prints.sparkSession.sparkContext.defaultParallelism
    odd, even = [], []
    for side, half in enumerate((BITS[32:], BITS[:32])):
        kept = F.col("fingerprint").bitwiseXOR(F.col("flip")).bitwiseAND(F.lit(_signed(sum(half))))
        shard = (F.pmod(F.xxhash64(kept), F.lit(shards)) * 2 + side).alias("shard")
        parity = F.bit_count("fingerprint") % 2
        odd.append(prints.where(parity == 1).select("fingerprint", _flips([0, *half]).alias("flip")).select(shard, "fingerprint", "flip"))
        even.append(prints.where(parity == 0).select("fingerprint", F.lit(0).cast("long").alias("flip")).select(shard, "fingerprint"))
    ones, twos = odd[0].union(odd[1]), even[0].union(even[1])
    return ones.groupBy("shard").cogroup(twos.groupBy("shard")).applyInPandas(_meet, "a long, b long")


def _meet(ones: pd.DataFrame, twos: pd.DataFrame) -> pd.DataFrame:
    """Look up every two-bit variant of ``twos`` among the one-bit variants of ``ones``."""
    if ones.empty or twos.empty:
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    free = np.array(BITS[:32] if ones["shard"].iloc[0] % 2 == 0 else BITS[32:], np.uint64).view(np.int64)
    prints, flips = ones["fingerprint"].to_numpy(np.int64), ones["flip"].to_numpy(np.int64)
    own, moved = prints[flips == 0], flips != 0
    variants = np.concatenate([(own[:, None] ^ free).ravel(), prints[moved] ^ flips[moved]])
    order = np.argsort(variants)
    variants, owners = variants[order], np.concatenate([np.repeat(own, len(free)), prints[moved]])[order]
    even, found = np.sort(twos["fingerprint"].to_numpy(np.int64)), []
    for i, j in itertools.combinations(free, 2):
        wanted = even ^ (i | j)
        at = np.minimum(np.searchsorted(variants, wanted), len(variants) - 1)
        hit = variants[at] == wanted
        if hit.any():
            found.append(np.stack([owners[at[hit]], even[hit]], axis=1))
    pairs = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
    return pd.DataFrame(pairs, columns=["a", "b"]).drop_duplicates()


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", width: int = 3) -> DataFrame:
    """``id``, ``fingerprint`` and ``component_id`` of every document.

    Documents whose fingerprints differ in at most 3 bits are linked; ``component_id`` is the least
    id reachable over links, a document's own included. Null and empty texts have fingerprint 0 and
    are linked like any others. Equal texts share a fingerprint and enter the search once. An empty
    table gives an empty result.
    """
    prints = fingerprints(docs, id, text, width).checkpoint()
    groups = prints.groupBy("fingerprint").agg(F.min("id").alias("least")).checkpoint()
    parts = connected_components(fingerprint_links(groups.select("fingerprint")))
    placed = groups.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    placed = placed.withColumn("component", F.coalesce("component", "fingerprint"))
    roots = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    heads = placed.join(roots, "component").select("fingerprint", "component_id")
    return prints.join(heads, "fingerprint").select(F.col("id").alias(id), "fingerprint", "component_id")
