"""Tell rows whose key can't be in a large set from those whose key may be, without shuffling them.

Every key of the set turns on one bit, chosen by its hash. The bits take about 3 bytes a key in a
broadcast, whatever the keys look like. A row whose bit is off has none of the keys. The few others
include some strangers (about one row in 16), so an exact step has to follow for them. Of a set too
large for that, more keys share a word: the bits stay within the broadcast, and more strangers pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.sizing import DEFAULT_BROADCAST_BYTES, ROW_BYTES, fits_broadcast
from strata.session import ensure_checkpoint_dir

_HASH, _BLOCK, _BITS = "__hash", "__block", "__bits"
# Keys per 64-bit word: the first number whose bits fit the broadcast. With 32, two strangers in five pass.
KEYS_A_WORD = (4, 8, 16, 32)
# A broadcast row holds so many words, as its own cost is that of several.
WORDS_A_BLOCK = 16  # 1024 bits
_BLOCK_BYTES = ROW_BYTES + 8 * (WORDS_A_BLOCK + 4)


def _blocks(keys: int, max_bytes: int) -> int | None:
    """How many blocks of words hold the bits of so many keys; None if they always take more than ``max_bytes``."""
    sizes = (keys // (a_word * WORDS_A_BLOCK) + 1 for a_word in KEYS_A_WORD)
    return next((n for n in sizes if n * _BLOCK_BYTES <= max_bytes), None)


def _split(df: DataFrame, hashes: DataFrame, hashed: Column, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose key, ``hashed``, may have one of the ``hashes``, and those whose key has none.

    If the bits take more than ``max_bytes`` however many keys share a word, any row may match."""
    ensure_checkpoint_dir(df.sparkSession)
    hashes = hashes.checkpoint()
    blocks = _blocks(hashes.count(), max_bytes)
    if blocks is None:
        return df, df.where(F.lit(False))
    slot = lambda h: F.pmod(h, F.lit(64 * WORDS_A_BLOCK * blocks).cast("long"))
    block, bit = lambda h: F.shiftright(slot(h), 10), lambda h: (slot(h) % 64).cast("int")
    word = lambda h: (F.shiftright(slot(h), 6) % WORDS_A_BLOCK).cast("int")
    on = F.call_function("shiftleft", F.lit(1).cast("long"), bit(F.col(_HASH)))
    words = F.array(*[F.bit_or(F.when(word(F.col(_HASH)) == n, on)) for n in range(WORDS_A_BLOCK)])
    bits = hashes.groupBy(block(F.col(_HASH)).alias(_BLOCK)).agg(words.alias(_BITS))
    marked = df.join(F.broadcast(bits), block(hashed) == F.col(_BLOCK), "left")
    may = F.coalesce(F.getbit(F.get(_BITS, word(hashed)), bit(hashed)) == 1, F.lit(False))
    return marked.where(may).select(df.columns), marked.where(~may).select(df.columns)


def split_repeated(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """All rows whose key comes again in ``df``, with some others, and the rest: rows with a key of their own.

    NULL counts as a key. Only hashes are shuffled.
    """
    repeated = df.select(F.xxhash64(key).alias(_HASH)).groupBy(_HASH).agg(F.count("*").alias("n")).where("n > 1").select(_HASH)
    return _split(df, repeated, F.xxhash64(key))


def split_matching(df: DataFrame, keys: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose columns named as in ``keys`` may equal one of its rows, and those that equal none."""
    if any(df.schema[c].dataType != keys.schema[c].dataType for c in keys.columns):  # equal values of two types differ in their hashes
        return df, df.where(F.lit(False))
    hashed = F.xxhash64(*keys.columns)
    return _split(df, keys.select(hashed.alias(_HASH)).distinct(), hashed, max_bytes)


def without_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` is NULL or not in the only column of ``keys``."""
    wanted = keys.toDF(key).dropna().distinct()
    if fits_broadcast(wanted):
        return df.join(F.broadcast(wanted), key, "left_anti").select(df.columns)
    may, others = split_matching(df, wanted)
    return may.join(wanted, key, "left_anti").select(df.columns).unionByName(others)
