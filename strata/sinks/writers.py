"""Table writers over plain catalog tables (Parquet by default).

Plain Parquet tables support neither ``MERGE`` nor schema evolution on append, and Spark refuses to
overwrite a table that the same query reads. So:

* **append** adds the batch's new columns with ``ALTER TABLE ADD COLUMNS``, pads columns the batch
  lacks with NULL, and inserts by name; a type conflict raises before anything is written;
* **overwrite** does the same alignment and keeps the table's comment, properties and partitioning;
* **merge** computes the merged table as a query, which reads the target, and replaces the target's
  rows, or those of the partitions it touches;
* any other mode (``ignore``, ``error``/``errorifexists``) goes to ``saveAsTable`` unchanged.

Rows are replaced by a change in the catalog (:mod:`strata.sinks.replace`), so a run that stops leaves
the old rows or the new ones. One writer per table is assumed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.dedup import dedup_keys, require_keys
from strata.operators.merge import rows_to_insert, upsert
from strata.operators.profile import assert_no_type_conflict
from strata.operators.sizing import maybe_broadcast
from strata.sinks.catalog import (
    DEFAULT_FORMAT,
    column_ddl,
    drop_table,
    is_streaming_sink_folder,
    partition_columns,
    quote,
    table_location,
)
from strata.sinks.loads import SMALL_FILE, stored_files
from strata.sinks.replace import align_to, beside, replace_partitions, replace_rows, settle


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def _evolve(spark: SparkSession, table: str, df: DataFrame) -> T.StructType:
    """Check types and add the batch's new columns to ``table``; return the table's new schema."""
    current = spark.table(table).schema
    assert_no_type_conflict(current, df.schema)
    known = {f.name.lower() for f in current.fields}
    new = T.StructType([f for f in df.schema.fields if f.name.lower() not in known])
    if new.fields:
        spark.sql(f"ALTER TABLE {quote(table)} ADD COLUMNS ({column_ddl(new)})")
        spark.catalog.refreshTable(table)
    return spark.table(table).schema


def append_evolve(df: DataFrame, table: str, partition_by: Sequence[str] = (), fmt: str = DEFAULT_FORMAT) -> None:
    """Append by column name, creating the table if missing and adding the batch's new columns."""
    spark = _spark(df)
    if not spark.catalog.tableExists(table):
        writer = df.write.format(fmt).mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(table)
        return
    settle(spark, table)
    schema = _evolve(spark, table, df)
    align_to(df, schema).write.insertInto(table)


def overwrite(df: DataFrame, table: str, partition_by: Sequence[str] = (), fmt: str = DEFAULT_FORMAT) -> None:
    """Replace every row, merging (not replacing) the column layout; metadata is kept.

    Columns of the table that the batch lacks stay and hold NULL. ``df`` may read ``table`` itself.
    """
    spark = _spark(df)
    if not spark.catalog.tableExists(table):
        writer = df.write.format(fmt).mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(table)
        return
    _evolve(spark, table, df)
    replace_rows(df, table)


def merge_into(
    df: DataFrame,
    table: str,
    keys: Sequence[str],
    update_columns: Sequence[str] | None = None,
    insert_columns: Sequence[str] | None = None,
) -> None:
    """Upsert ``df`` into the existing ``table`` on ``keys`` (see :func:`strata.operators.merge.upsert`).

    Raises before writing if the table is missing or if several source rows match one target row.
    The batch is stored once next to the target before it is used: the conflict check, the size
    checks and the merge then all see the same rows (a batch with a clock column or an open
    choice of duplicate survivor would otherwise be recomputed, possibly differently), and an
    expensive batch is computed only once.

    On a partitioned table only the partitions the batch touches are read and rewritten: those
    holding a matched row and those the batch's rows belong to. Other partitions keep their files.
    """
    spark = _spark(df)
    keys = require_keys(keys)
    if not spark.catalog.tableExists(table):
        raise ValueError(f"merge target table {table} does not exist")
    settle(spark, table)
    parts = partition_columns(spark, table)
    batch_table, scope_table = beside(table, "batch"), beside(table, "scope")
    # A partition named '' is stored as the NULL partition, so the batch names it so from the start.
    blank = [f.name for f in df.schema.fields if f.name in parts and isinstance(f.dataType, T.StringType)]
    df = df.withColumns({c: F.nullif(c, F.lit("")) for c in blank})
    df.write.format(DEFAULT_FORMAT).saveAsTable(batch_table)
    try:
        batch, target = spark.table(batch_table), spark.table(table)
        if not parts:
            replace_rows(upsert(target, batch, keys, update_columns, insert_columns), table)
            return
        touched_partitions(target, batch, keys, parts, insert_columns).write.format(DEFAULT_FORMAT).saveAsTable(scope_table)
        scope = spark.table(scope_table)
        replace_partitions(upsert(in_partitions(target, scope, parts), batch, keys, update_columns, insert_columns), table, scope.select(*parts).toLocalIterator())
    finally:
        drop_table(spark, batch_table)
        drop_table(spark, scope_table)


def touched_partitions(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], parts: Sequence[str], insert_columns: Sequence[str] | None = None
) -> DataFrame:
    """The partitions a merge can change, one row each with the number of ``rows`` behind it: those
    holding a matched row, and those the batch's rows belong to."""
    types = dict(target.dtypes)
    batch_keys = batch.select(*keys).filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])).distinct()
    matched = target.join(maybe_broadcast(batch_keys), list(keys), "left_semi")
    carried = batch.select(
        *[
            (F.col(p) if p in batch.columns and (insert_columns is None or p in insert_columns) else F.lit(None)).cast(types[p]).alias(p)
            for p in parts
        ]
    )
    moved = batch.select(*[(F.col(p) if p in batch.columns else F.lit(None)).cast(types[p]).alias(p) for p in parts])
    return matched.select(*parts).unionByName(carried).unionByName(moved).groupBy(*parts).agg(F.count("*").alias("rows"))


def in_partitions(target: DataFrame, scope: DataFrame, parts: Sequence[str]) -> DataFrame:
    """``target``'s rows in the partitions that ``scope`` lists.

    Named partitions join on equality, so the scan prunes the others at run time; rows with a NULL
    partition value are read from the NULL partitions alone.
    """
    named = reduce(lambda a, b: a & b, [F.col(p).isNotNull() for p in parts])
    inside = target.join(maybe_broadcast(scope.filter(named & (F.col("rows") > 0)).select(*parts)), list(parts), "left_semi")
    unnamed = scope.filter(~named).select(*[F.col(p).alias(f"__{p}") for p in parts])
    same = reduce(lambda a, b: a & b, [F.col(p).eqNullSafe(F.col(f"__{p}")) for p in parts])
    return inside.select(*target.columns).unionByName(target.filter(~named).join(maybe_broadcast(unnamed), same, "left_semi"))


def insert_new(df: DataFrame, table: str, keys: Sequence[str]) -> None:
    """Insert-only merge: append the rows of ``df`` whose key is not yet in ``table``.

    Stored rows are never touched; NULL keys never match and are always appended.
    """
    spark = _spark(df)
    keys = require_keys(keys)
    if not spark.catalog.tableExists(table):
        raise ValueError(f"merge target table {table} does not exist")
    settle(spark, table)
    assert_no_type_conflict(spark.table(table).schema, df.schema)
    # Stored once: the size check, the match and the insert then read the same rows.
    batch_table = beside(table, "batch")
    df.write.format(DEFAULT_FORMAT).saveAsTable(batch_table)
    try:
        fresh = rows_to_insert(spark.table(table), spark.table(batch_table), keys)
        align_to(fresh, spark.table(table).schema).write.insertInto(table)
    finally:
        drop_table(spark, batch_table)


def write_table(
    df: DataFrame,
    table: str,
    mode: str = "append",
    merge_keys: Sequence[str] | None = None,
    partition_by: Sequence[str] = (),
    fmt: str = DEFAULT_FORMAT,
) -> None:
    """Generic writer: ``append`` (with new columns), ``overwrite`` (schema merged), ``merge``
    (keyed upsert; ``merge_keys`` required) or any other Spark save mode, passed through."""
    if mode == "merge":
        merge_into(df, table, require_keys(merge_keys))
    elif mode == "append":
        append_evolve(df, table, partition_by, fmt)
    elif mode == "overwrite":
        overwrite(df, table, partition_by, fmt)
    else:
        writer = df.write.format(fmt).mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(table)


def write_bronze(df: DataFrame, table: str, mode: str = "append", merge_keys: Sequence[str] | None = None) -> None:
    """Bronze writer: append by default; ``merge`` inserts only unseen keys and never updates."""
    if mode == "merge":
        insert_new(df, table, require_keys(merge_keys))
    else:
        write_table(df, table, mode)


def write_silver(df: DataFrame, table: str, mode: str = "append", merge_keys: Sequence[str] | None = None) -> None:
    """Silver writer: with keys and a non-merge mode, the batch is first deduplicated on them
    (within the batch only: stored rows are not consulted). ``merge`` upserts on the keys."""
    if mode != "merge" and merge_keys:
        df = dedup_keys(df, merge_keys)
    write_table(df, table, mode, merge_keys)


def write_gold(df: DataFrame, table: str, mode: str = "overwrite", merge_keys: Sequence[str] | None = None) -> None:
    """Gold writer: overwrite by default; ``merge`` replaces the totals of matched keys."""
    write_table(df, table, mode, merge_keys)


def write_reporting(df: DataFrame, table: str, mode: str = "overwrite") -> None:
    """Reporting writer: the gold writer with the key fixed to ``pickup_zip``."""
    write_table(df, table, mode, ["pickup_zip"])


def append_dedup(df: DataFrame, table: str, keys: Sequence[str]) -> None:
    """Deduplicate the batch on ``keys``, then append; no schema change, no check of stored rows."""
    deduped = dedup_keys(df, require_keys(keys))
    deduped.write.format(DEFAULT_FORMAT).mode("append").saveAsTable(table)


def replay_safe_append(df: DataFrame, table: str, keys: Sequence[str]) -> None:
    """Deduplicate the batch on ``keys`` and insert only keys not yet stored: replays add nothing."""
    insert_new(dedup_keys(df, require_keys(keys)), table, keys)


def export_table(df: DataFrame, table: str, partition_by: Sequence[str] = (), fmt: str = DEFAULT_FORMAT) -> None:
    """Export: always replace the table (definition included), optionally partitioned."""
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)


def write_rebalanced(
    df: DataFrame, table: str, partition_by: Sequence[str] = (), mode: str = "overwrite", fmt: str = DEFAULT_FORMAT
) -> None:
    """Write with file sizing: a ``rebalance`` on the partition columns lets adaptive execution
    split large partitions and merge small ones to the advisory size, so each partition value
    gets a few evenly sized files instead of one file per upstream task."""
    writer = df.hint("rebalance", *partition_by).write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)


def compact_table(spark: SparkSession, table: str, small: int = SMALL_FILE) -> tuple[int, int]:
    """Rewrite ``table`` into fewer, larger files without changing its rows or its metadata.

    Returns ``(files_before, files_after)``. Of a partitioned table, only partitions with several files
    of less than ``small`` bytes are rewritten; the others keep their files. Refuses a streaming sink's
    folder, whose files are governed by the sink's own log.
    """
    location = table_location(spark, table)
    if location and is_streaming_sink_folder(spark, location):
        raise ValueError(f"{table} is a streaming sink's folder; compacting it would corrupt the sink's log")
    settle(spark, table)
    parts, before = partition_columns(spark, table), stored_files(spark, table).count()
    few = stored_files(spark, table).groupBy(*parts).agg(F.count_if(F.col("file_size") < small).alias("rows")).where("rows > 1")
    if parts:
        scope_table = beside(table, "scope")
        few.write.format(DEFAULT_FORMAT).saveAsTable(scope_table)
        try:
            scope = spark.table(scope_table)
            replace_partitions(in_partitions(spark.table(table), scope, parts), table, scope.select(*parts).toLocalIterator())
        finally:
            drop_table(spark, scope_table)
    elif not few.isEmpty():
        replace_rows(spark.table(table).hint("rebalance"), table)
    return before, stored_files(spark, table).count()
