"""Column expressions: validity rules, the guarded ratio, rounding and the run clock."""

from strata.functions.rules import (
    HAS_PICKUP_ZIP,
    SILVER_RULES,
    VALID_DISTANCE,
    VALID_FARE,
    WARN_RULES,
    Rule,
    guarded_ratio,
    is_positive,
    passes,
    round2,
    run_clock,
)

__all__ = [
    "HAS_PICKUP_ZIP",
    "SILVER_RULES",
    "VALID_DISTANCE",
    "VALID_FARE",
    "WARN_RULES",
    "Rule",
    "guarded_ratio",
    "is_positive",
    "passes",
    "round2",
    "run_clock",
]
