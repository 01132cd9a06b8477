"""Batch incremental jobs: a high-water-mark load and the gold fold.

Both keep their progress in stored tables, never on the driver: the load's mark is the newest
time in the target, and the fold's state is a small per-zone table of unrounded counts and sums.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.operators.dedup import dedup_keys, require_keys
from strata.operators.incremental import newer_than_mark, table_mark_micros
from strata.operators.metrics import ZONE_KEY, combine_states, metric_state, metrics_from_state
from strata.sinks.replace import replace_rows
from strata.sinks.writers import append_evolve, overwrite


@dataclass(frozen=True)
class LoadStats:
    rows_read: int
    rows_new: int
    rows_appended: int
    mark: datetime | None


def load_new_rows(df: DataFrame, table: str, timestamp_col: str, keys: Sequence[str]) -> LoadStats:
    """Append the rows of ``df`` that are new to ``table``.

    A missing or empty table means a first load: every row is appended. Otherwise only rows strictly newer
    than the table's newest ``timestamp_col`` are kept (NULL and equal times are dropped), then
    deduplicated on ``keys`` within the batch, then appended.

    ``rows_read`` and ``rows_new`` come from one aggregation over the batch; ``rows_appended`` is
    observed in the write's final stage, where each task's count is taken exactly once.
    """
    keys = require_keys(keys)
    spark = df.sparkSession
    first = not spark.catalog.tableExists(table) or spark.table(table).isEmpty()
    micros = None if first else table_mark_micros(spark, table, timestamp_col)
    new = newer_than_mark(df, timestamp_col, micros)
    is_new = F.lit(True) if micros is None else F.col(timestamp_col) > F.timestamp_micros(F.lit(micros))
    rows_read, rows_new = df.agg(F.count(F.lit(1)), F.count_if(F.coalesce(is_new, F.lit(False)))).first()
    appended = Observation()
    out = (new if first else dedup_keys(new, keys)).observe(appended, F.count(F.lit(1)).alias("n"))
    append_evolve(out, table)
    mark = None if micros is None else spark.range(1).select(F.timestamp_micros(F.lit(micros))).first()[0]
    return LoadStats(int(rows_read), int(rows_new), int(appended.get["n"]), mark)


def fold_gold(
    spark: SparkSession,
    silver_table: str,
    state_table: str,
    gold_table: str,
    keys: Sequence[str] = ZONE_KEY,
    updated_col: str = "updated_at",
) -> None:
    """Fold silver rows newer than the last fold into the per-key state, then publish gold.

    The state keeps, per key, the row count, each measure's sum and non-NULL count, and the latest
    ``updated_at``; its overall latest ``updated_at`` is the mark, so replaying rows already
    folded adds nothing. Only the new rows are scanned and aggregated; the state has one row per
    key, so combining it is cheap. Correct for append-only silver; after an in-place update of
    silver, call :func:`rebuild_gold` before the next fold.
    """
    silver = spark.table(silver_table)
    if spark.catalog.tableExists(state_table):
        micros = table_mark_micros(spark, state_table, "last_updated")
        fresh = metric_state(newer_than_mark(silver, updated_col, micros), keys, updated_at=updated_col)
        state = combine_states([spark.table(state_table), fresh], keys)
        replace_rows(state, state_table)
    else:
        overwrite(metric_state(silver, keys, updated_at=updated_col), state_table)
    overwrite(metrics_from_state(spark.table(state_table), keys), gold_table)


def rebuild_gold(
    spark: SparkSession,
    silver_table: str,
    state_table: str,
    gold_table: str,
    keys: Sequence[str] = ZONE_KEY,
    updated_col: str = "updated_at",
) -> None:
    """Replace the state behind :func:`fold_gold` by that of all silver rows, then publish gold.

    Needed once silver rows were changed or removed in place. Keys left without rows disappear, and
    later folds go on from the newest row counted here.
    """
    overwrite(metric_state(spark.table(silver_table), keys, updated_at=updated_col), state_table)
    overwrite(metrics_from_state(spark.table(state_table), keys), gold_table)
