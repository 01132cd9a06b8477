"""Data-quality expectations: count rule failures, drop rows for ``drop`` rules, quarantine.

Counting uses ``DataFrame.observe``: the counts are gathered as a side effect of the action that
writes the data, so checking the rules costs no extra pass over the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.rules import Rule

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("rule", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("passed", T.LongType()),
        T.StructField("failed", T.LongType()),
    ]
)

_ROWS = "__rows"


def _all_pass(rules: Sequence[Rule]) -> Column:
    cond = F.lit(True)
    for r in rules:
        cond = cond & r.passed()
    return cond


def expect(df: DataFrame, rules: Sequence[Rule], name: str | None = None) -> tuple[DataFrame, Observation]:
    """Attach the rules to ``df``: failures are counted when the result is written or collected.

    Rows failing a ``drop`` rule are removed; ``warn`` rules let every row through. Failures are
    counted before any row is dropped, so each rule is judged on the full input. Read the counts
    with :func:`observed_report` after the action.
    """
    obs = Observation(name) if name else Observation()
    metrics = [F.count(F.lit(1)).alias(_ROWS)] + [F.count_if(~r.passed()).alias(r.name) for r in rules]
    observed = df.observe(obs, *metrics)
    drops = [r for r in rules if r.action == "drop"]
    return (observed.filter(_all_pass(drops)) if drops else observed), obs


def observed_counts(obs: Observation, rules: Sequence[Rule]) -> list[tuple[str, str, int, int]]:
    """``(rule, action, passed, failed)`` per rule, from an observation whose action has run."""
    got = obs.get
    total = int(got[_ROWS])
    return [(r.name, r.action, total - int(got[r.name]), int(got[r.name])) for r in rules]


def observed_report(spark: SparkSession, obs: Observation, rules: Sequence[Rule]) -> DataFrame:
    return spark.createDataFrame(observed_counts(obs, rules), REPORT_SCHEMA)


def rule_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The same report as a lazy query: one aggregation pass, then one row per rule."""
    aggs = [F.count(F.lit(1)).alias(_ROWS)] + [F.count_if(r.passed()).alias(f"__p{i}") for i, r in enumerate(rules)]
    rows = F.array(
        *[
            F.struct(
                F.lit(r.name).alias("rule"),
                F.lit(r.action).alias("action"),
                F.col(f"__p{i}").alias("passed"),
                (F.col(_ROWS) - F.col(f"__p{i}")).alias("failed"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))


def with_failed_rules(df: DataFrame, rules: Sequence[Rule], column: str = "failed_rules") -> DataFrame:
    """Add an array of the names of the rules each row fails, in rule order (empty if none)."""
    names = F.array(*[F.when(~r.passed(), F.lit(r.name)) for r in rules])
    return df.withColumn(column, F.filter(names, lambda x: x.isNotNull()))


def split_invalid(df: DataFrame, rules: Sequence[Rule], column: str = "failed_rules") -> tuple[DataFrame, DataFrame]:
    """``(valid, invalid)``: rows passing every rule, and rows failing one or more with the rules
    they broke in ``column``. Both are lazy; each is a filtered scan of the same input."""
    valid = df.filter(_all_pass(rules))
    invalid = with_failed_rules(df.filter(~_all_pass(rules)), rules, column)
    return valid, invalid
