"""Token counts of texts, as a byte-level BPE tokenizer gives them.

Texts are cut into pieces, a word with the space before it or a run of blanks, that the tokenizer
never joins. A first pass counts pieces where they are read and finds the frequent ones; their token
counts go to every task as a compact table. Pieces outside it are encoded by the tokenizer and kept in
a cache of the task. No piece is shuffled but for each task's short list of its most frequent ones.
"""

from __future__ import annotations

import heapq
import json
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Unicode's white space.
BLANK = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(f" ?[^{BLANK}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+")
BREAK = re.compile(f"(?<=[^{BLANK}]) (?=[^{BLANK}])")

FREQUENT = 65_536  # pieces in the table that every task gets
LISTED = 16_384  # frequent pieces that a task of the first pass reports
COUNTED = 1_000_000  # pieces that a task of the first pass counts at a time
CACHED = 500_000  # further pieces that a task keeps
LONGEST = 64  # characters of a piece in the table or a cache
SLICE = 1_000_000  # characters of a text that are cut into pieces at a time


def pieces(text: str) -> Iterator[list[str]]:
    """The pieces of a text, in lists of those of about ``SLICE`` characters."""
    start = 0
    while start < len(text):
        cut = BREAK.search(text, start + SLICE)
        end = cut.start() if cut else len(text)
        yield PIECE.findall(text[start:end])
        start = end


class PieceLengths(dict):
    """Tokens by piece: those given, and others as the tokenizer encodes them when first asked for."""

    def __init__(self, known: dict[str, int], tokenizer: Tokenizer) -> None:
        super().__init__(known)
        self.tokenizer, self.most = tokenizer, len(known) + CACHED

    def __missing__(self, piece: str) -> int:
        n = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(self) < self.most and len(piece) <= LONGEST:
            self[piece] = n
        return n


def frequent_pieces(texts: DataFrame) -> list[str]:
    """About the ``FREQUENT`` most frequent pieces of the only column. Every task counts all of its
    texts, forgetting rare pieces whenever it holds too many, and reports the most frequent."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                for found in pieces(text or ""):
                    seen.update(found)
                    if len(seen) > COUNTED:
                        seen = Counter(dict(seen.most_common(COUNTED // 2)))
        top = heapq.nlargest(LISTED, ((n, piece) for piece, n in seen.items() if len(piece) <= LONGEST))
        yield pd.DataFrame(top, columns=["n", "piece"])

    listed = texts.toDF("text").mapInPandas(counted, "n long, piece string").groupBy("piece").agg(F.sum("n").alias("n"))
    return [row.piece for row in listed.orderBy(F.desc("n"), "piece").limit(FREQUENT).collect()]


def count_tokens(docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``n_bytes`` in UTF-8 and ``n_tokens`` of every document's whole text.

    ``tokenizer`` is the content of a tokenizer's JSON file, which must split texts as byte-level BPE
    does and change nothing before. No tokens are added to a text. The strings of special tokens count
    as one token each where a text holds them. A null text is empty and has no tokens. Rows that repeat
    an id are counted each; an empty table gives an empty result.
    """
    plan = json.loads(tokenizer)
    split = plan["pre_tokenizer"] or {}
    if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True) or plan["normalizer"]:
        raise ValueError("the tokenizer must split texts as byte-level BPE does, without a normalizer or an added space")
    special = re.compile("|".join(re.escape(t["content"]) for t in plan["added_tokens"]) or "(?!)")

    read = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    encoder, frequent = Tokenizer.from_str(tokenizer), frequent_pieces(read.select("text"))
    lengths = [len(encoder.encode(piece, add_special_tokens=False).ids) for piece in frequent]
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, frequent, lengths))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, frequent, lengths = shared.value
        tokens = PieceLengths(dict(zip(frequent, lengths)), Tokenizer.from_str(tokenizer))

        def total(text: str) -> int:
            parts = special.split(text)
            return len(parts) - 1 + sum(sum(map(tokens.__getitem__, found)) for part in parts for found in pieces(part))

        for batch in batches:
            yield batch[["id", "n_bytes"]].assign(n_tokens=[total(t or "") for t in batch["text"]])

    sized = read.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    schema = f"id {read.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long"
    return sized.mapInPandas(counted, schema).withColumnRenamed("id", id)
