"""Column expressions shared by the trip jobs.

Everything here returns a ``Column`` built from Spark built-ins, so it stays inside whole-stage
code generation; nothing is evaluated in Python.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_positive(c: str | Column) -> Column:
    """``c > 0``. NULL stays NULL, so a filter drops it; NaN sorts above every number and passes."""
    return col_of(c) > F.lit(0)


def round2(c: str | Column, scale: int = 2) -> Column:
    """Round half away from zero to ``scale`` places.

    Spark rounds a double through its shortest decimal representation, so 1.005 becomes 1.01,
    which is what a person reading the number expects. NaN and infinities pass through.
    """
    return F.round(col_of(c), scale)


def guarded_ratio(numerator: str | Column, denominator: str | Column, scale: int = 2) -> Column:
    """``round(numerator / denominator)`` when the denominator is positive, else 0.0.

    The guard is needed: under ANSI mode a division by zero raises. CASE evaluates the division
    only for rows that take that branch.
    """
    den = col_of(denominator)
    return F.when(den > F.lit(0), round2(col_of(numerator) / den, scale)).otherwise(F.lit(0.0))


def run_clock(now: datetime | str | None = None) -> Column:
    """The run's timestamp: ``current_timestamp()`` (one value per query) or a fixed instant."""
    if now is None:
        return F.current_timestamp()
    return F.lit(now).cast("timestamp")


def passes(predicate: str | Column) -> Column:
    """True only where the predicate is true; false and NULL both count as a failure."""
    pred = F.expr(predicate) if isinstance(predicate, str) else predicate
    return F.coalesce(pred, F.lit(False))


@dataclass(frozen=True)
class Rule:
    """A named data-quality expectation: a SQL predicate and what to do with failing rows.

    ``action`` is ``"warn"`` (count failures, keep the row) or ``"drop"`` (count and remove).
    """

    name: str
    predicate: str
    action: str = "warn"

    def __post_init__(self) -> None:
        if self.action not in ("warn", "drop"):
            raise ValueError(f"rule {self.name!r}: action must be 'warn' or 'drop', not {self.action!r}")

    def passed(self) -> Column:
        return passes(self.predicate)


# The silver layer's expectations: two warn-only rules and one that drops rows.
VALID_FARE = Rule("valid_fare", "fare_amount > 0", "warn")
VALID_DISTANCE = Rule("valid_distance", "trip_distance > 0", "warn")
HAS_PICKUP_ZIP = Rule("has_pickup_zip", "pickup_zip IS NOT NULL", "drop")

SILVER_RULES = (VALID_FARE, VALID_DISTANCE, HAS_PICKUP_ZIP)
WARN_RULES = (VALID_FARE, VALID_DISTANCE)
