"""Size checks that guard every broadcast.

A side is broadcast only after a count shows it is small; otherwise the caller falls back to a
shuffled join. Rows and the bytes of every value of variable length are summed in the tasks that
read them, so one row per task is all that meets, and long texts count in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bytes a broadcast side may take, shipped to and held by every executor.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# A row's own cost in a broadcast relation: header, key and pointer.
ROW_BYTES = 32


def _value_bytes(field: T.StructField) -> Column | int:
    """What a column adds to a row: 8 bytes, plus the length of texts and nested values."""
    column = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return 8 + F.coalesce(F.octet_length(column), F.lit(0))
    if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
        return 8 + 2 * F.coalesce(F.octet_length(F.to_json(F.struct(column))), F.lit(0))
    return 8


def measured_bytes(df: DataFrame) -> int:
    """Bytes that ``df`` takes as a broadcast relation."""
    row = F.lit(ROW_BYTES).cast("long")
    for field in df.schema.fields:
        row = row + _value_bytes(field)
    return df.agg(F.sum(row)).first()[0] or 0


def fits_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``df`` as it is now takes at most ``max_bytes``."""
    return measured_bytes(df) <= max_bytes


def maybe_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when it is measured to be small; otherwise leave the join to the planner."""
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df
