"""Find benchmark passages in documents, also where they were edited.

Edits can't touch everything: cut an item into more parts than half its allowed edits, and one part
has at most one edit, so one half of that part is unchanged. Every position of every document is
looked up among the halves; where the bytes next to a hit agree with the other half but for one
edit, the exact edit distance to the whole item decides. No item within the allowed edits is missed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4_000_000
_SLICE_BYTES = 1_000_000
LEAST_BYTES = 12


def normalized(text: str | None) -> bytes:
    """Lower-cased UTF-8 with single spaces."""
    return " ".join((text or "").lower().split()).encode("utf-8", "replace")


def within_one_edit(expected: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether each row of ``expected`` is at most one edit from a start of the same row of ``text``.

    Rows of ``text`` are one byte longer.
    """
    same = expected == text[:, :-1]
    after = np.arange(expected.shape[1]) >= np.where(same.all(1), expected.shape[1], same.argmin(1))[:, None]
    inserted = (expected == text[:, 1:]) | ~after
    deleted = (expected[:, 1:] == text[:, :-2]) | ~after[:, :-1]
    return ((~same).sum(1) <= 1) | inserted.all(1) | deleted.all(1)


def best_match(item: bytes, text: bytes) -> tuple[int, int]:
    """Least edits that turn some passage of ``text`` into ``item``, and where that passage ends.

    Myers' bit-parallel algorithm on one large integer.
    """
    size, masks = len(item), defaultdict(int)
    for i, c in enumerate(item):
        masks[c] |= 1 << i
    full, top = (1 << size) - 1, 1 << (size - 1)
    plus, minus, edits, best = full, 0, size, (size, 0)
    for end, c in enumerate(text, 1):
        match = masks.get(c, 0)
        zero = (((match & plus) + plus) ^ plus) | match | minus
        up, down = minus | ~(zero | plus) & full, plus & zero
        edits += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(zero | up) & full, up & zero
        best = min(best, (edits, end))
    return best


class Seeds:
    """Strings of ``width`` bytes from the items, each next to ``width`` bytes that may hold one edit."""

    def __init__(self, width: int, seeds: list[tuple[bytes, bytes, int, int, int]]) -> None:
        self.width, self.mask = width, np.uint64((1 << 8 * width) - 1)
        keys = np.frombuffer(b"".join(seed.ljust(8, b"\0") for seed, *_ in seeds), "<u8")
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.beside = np.frombuffer(b"".join(beside for _, beside, *_ in seeds), np.uint8).reshape(-1, width)[order]
        self.sides, self.items, self.offsets = np.array([rest for _, _, *rest in seeds], np.int64)[order].T
        self.shift = np.uint64(64 - max(16, len(seeds).bit_length() + 4))
        self.flags = np.zeros(1 << 64 - int(self.shift), bool)
        self.flags[self._slots(self.keys)] = True

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def hits(self, data: np.ndarray, eights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place, item and offset in it of every seed that fits with the bytes beside it.

        ``eights`` holds the 8 bytes from each place on as a number.
        """
        keys = eights & self.mask
        at = np.flatnonzero(self.flags[self._slots(keys)])
        first, last = (np.searchsorted(self.keys, keys[at], side) for side in ("left", "right"))
        n = last - first
        seed = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        at, sides = np.repeat(at, n), self.sides[seed]
        outward = np.where(sides > 0, at + self.width, at - 1)[:, None] + sides[:, None] * np.arange(self.width + 1)
        fits = within_one_edit(self.beside[seed], data[outward])
        return at[fits], self.items[seed[fits]], self.offsets[seed[fits]]


class ItemIndex:
    """Seeds of one bounded block of benchmark items."""

    def __init__(self, items: list[tuple[object, bytes]], edit_share: float) -> None:
        self.items = items
        self.slack = np.array([int(edit_share * len(text)) + 1 for _, text in items], np.int64)
        seeds = defaultdict(list)
        for k, (_, text) in enumerate(items):
            if len(text) < LEAST_BYTES:
                continue
            parts = (int(self.slack[k]) + 1) // 2
            for part in range(parts):
                start, stop = len(text) * part // parts, len(text) * (part + 1) // parts
                middle = (start + stop) // 2
                width = min(8, middle - start)
                left, right = text[middle - width : middle], text[middle : middle + width]
                seeds[width] += [(left, right, 1, k, middle - width), (right, left[::-1], -1, k, middle)]
        self.seeds = [Seeds(width, found) for width, found in seeds.items()]

    def find(self, texts: list[bytes]) -> list[tuple[int, int, int, bytes]]:
        """``(text, item, edits, passage)`` for every text and item it holds within the edit share."""
        pad = bytes(16)
        joined = pad + b"".join(t + pad for t in texts)
        data, eights = np.frombuffer(joined, np.uint8), np.ndarray(len(joined) - 16, "<u8", joined, strides=(1,))
        begins = np.cumsum([len(pad), *(len(t) + len(pad) for t in texts)])
        found: dict[tuple[int, int], tuple[int, bytes]] = {}
        for seeds in self.seeds:
            at, items, offsets = seeds.hits(data, eights)
            docs = np.searchsorted(begins, at, side="right") - 1
            # Starts less than ``slack`` apart share a region.
            regions = np.unique(np.stack([docs, items, (at - begins[docs] - offsets) // self.slack[items]]), axis=1)
            for doc, k, region in regions.T.tolist():
                text, item, slack = texts[doc], self.items[k][1], int(self.slack[k])
                if found.get((doc, k), (1,))[0] == 0:
                    continue
                start = region * slack
                part = text[max(0, start - slack) : max(0, start + len(item) + 2 * slack)]
                exact = part.find(item)
                edits, end = (0, exact + len(item)) if exact >= 0 else best_match(item, part)
                if edits < found.get((doc, k), (slack,))[0]:
                    found[doc, k] = edits, part[max(0, end - len(item)) : end]
        return [(doc, k, edits, passage) for (doc, k), (edits, passage) in found.items()]


def find_leaks(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", edit_share: float = 0.1) -> DataFrame:
    """``id``, ``item_id``, ``edits`` and ``passage`` for every benchmark item that a document holds.

    Case and white space don't count; up to ``edit_share`` of an item's bytes may be edited, and every
    item within that is found. Items
    below ``LEAST_BYTES`` bytes, null ones included, are no evidence and never reported. The
    benchmark is taken in blocks of ``BLOCK_BYTES``, so its size is free; each block is one pass over
    the documents. Repeated documents and repeated items are reported each. Null texts hold nothing.
    """
    read = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).where("text IS NOT NULL")
    kinds = read.schema["id"].dataType.simpleString(), benchmark.schema[item_id].dataType.simpleString()
    schema = f"id {kinds[0]}, item {kinds[1]}, edits int, passage string"

    def search(items: list[tuple[object, bytes]]) -> DataFrame:
        def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index = ItemIndex(items, edit_share)
            for batch in batches:
                texts, rows, start, size = [normalized(t) for t in batch["text"]], [], 0, 0
                for stop, t in enumerate(texts, 1):
                    size += len(t)
                    if size >= _SLICE_BYTES or stop == len(texts):
                        for doc, k, edits, passage in index.find(texts[start:stop]):
                            rows.append((batch["id"].iloc[start + doc], items[k][0], edits, passage.decode("utf-8", "replace")))
                        start, size = stop, 0
                yield pd.DataFrame(rows, columns=["id", "item", "edits", "passage"])

        return read.mapInPandas(scan, schema)

    block, size, found = [], 0, docs.sparkSession.createDataFrame([], schema)
    for row in benchmark.select(F.col(item_id).alias("item"), F.col(item_text).alias("text")).toLocalIterator():
        block.append((row.item, normalized(row.text)))
        size += len(block[-1][1])
        if size >= BLOCK_BYTES:
            found, block, size = found.union(search(block)), [], 0
    found = found.union(search(block)) if block else found
    return found.select(F.col("id").alias(id), F.col("item").alias(item_id), "edits", "passage")
