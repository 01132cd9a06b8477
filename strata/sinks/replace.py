"""Replace stored rows by a change in the catalog.

New rows are written to a folder of their own. Then the catalog points the table, or one of its
partitions, there. Readers and a run that stops see the old rows until that change and the new rows
after it, and nothing has to be copied. The old rows' folder goes when the table no longer uses it.

Replacing several partitions takes one change for each. All changes are noted beforehand in a table
beside, named ``__change_...``; if a run stops between two of them, the next writer makes the rest.
A run that stops earlier leaves the old rows, and the next writer only removes what it wrote.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sinks.catalog import (
    described,
    drop_table,
    partition_columns,
    partition_spec,
    quote,
    sql_string,
    stored_partitions,
    table_location,
)

# Properties of a change's table: the table it changes, the folder of the new rows, and each step.
_OF, _ROWS, _STEP = "strata.change_of", "strata.new_rows", "strata.step."


def align_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``df``'s columns by name in ``schema``'s order; columns it lacks become typed NULLs."""
    have = {c.lower(): c for c in df.columns}
    return df.select(
        *[
            (F.col(have[f.name.lower()]) if f.name.lower() in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def beside(table: str, purpose: str) -> str:
    """A new name in the table's database."""
    database, _, short = table.rpartition(".")
    return f"{database + '.' if database else ''}__{purpose}_{short}_{uuid.uuid4().hex[:8]}"


def _set_properties(spark: SparkSession, table: str, properties: dict[str, str]) -> None:
    listed = ", ".join(f"{sql_string(k)} = {sql_string(v)}" for k, v in properties.items())
    spark.sql(f"ALTER TABLE {quote(table)} SET TBLPROPERTIES ({listed})")


def _location(spark: SparkSession, table: str, spec: str | None) -> str | None:
    """Where the table's or the partition's rows are; None for a partition that doesn't exist."""
    try:
        return described(spark, table, "Location", spec)
    except AnalysisException as error:
        if spec and "PARTITION" in (error.getCondition() or ""):
            return None
        raise


def _grouped(steps: list) -> list[list]:
    """All partitions to add in one group, as they take one change together; every other step alone."""
    added = [s for s in steps if s[0] and s[1] is None]
    return [added] * bool(added) + [[s] for s in steps if s not in added]


def _take(spark: SparkSession, table: str, group: list) -> None:
    """Point the table or a partition to its new rows, add new partitions, or drop one left without rows."""
    spec, old, new = group[0]
    if new is None:
        spark.sql(f"ALTER TABLE {quote(table)} DROP IF EXISTS PARTITION ({spec})")
    elif spec and old is None:
        added = " ".join(f"PARTITION ({spec}) LOCATION {sql_string(new)}" for spec, _, new in group)
        spark.sql(f"ALTER TABLE {quote(table)} ADD IF NOT EXISTS {added}")
    else:
        spark.sql(f"ALTER TABLE {quote(table)}{f' PARTITION ({spec})' if spec else ''} SET LOCATION {sql_string(new)}")


def _close(spark: SparkSession, change: str, table: str, unused: Sequence[str | None]) -> None:
    """Drop the change's table together with folders that the changed table no longer uses.

    Folders of a table that Spark doesn't manage belong to their owner and stay.
    """
    managed = described(spark, table, "Type") == "MANAGED"
    home = table_location(spark, change).rpartition("/")[0] + "/"
    for n, folder in enumerate(f for f in unused if f and managed and f.startswith(home)):
        spark.sql(f"ALTER TABLE {quote(change)} ADD PARTITION (n = {n}) LOCATION {sql_string(folder)}")
    drop_table(spark, change)


def settle(spark: SparkSession, table: str) -> None:
    """Complete a replacement that a stopped run began to publish; undo one that it did not."""
    database, _, short = table.rpartition(".")
    place = f" IN {quote(database)}" if database else ""
    for row in spark.sql(f"SHOW TABLES{place} LIKE '__change_{short}_*'").collect():
        change = f"{database + '.' if database else ''}{row.tableName}"
        noted = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {quote(change)}").collect()}
        if noted.get(_OF) != table:
            continue
        steps = [json.loads(v) for k, v in noted.items() if k.startswith(_STEP)]
        open_ = [s for s in steps if _location(spark, table, s[0]) != s[2]]
        if len(open_) == len(steps):
            _close(spark, change, table, [noted[_ROWS]])
            continue
        for group in _grouped(open_):
            _take(spark, table, group)
        _close(spark, change, table, [old for _, old, _ in steps])
        spark.catalog.refreshTable(table)


def _replace(df: DataFrame, table: str, partitions: Sequence[str], spread: bool = True) -> None:
    spark = df.sparkSession
    root, parts = table_location(spark, table), partition_columns(spark, table)
    new, change = beside(table, "rows"), beside(table, "change")
    folder = f"{root if parts else root.rpartition('/')[0]}/{new.rpartition('.')[2]}"
    spark.sql(
        f"CREATE TABLE {quote(change)} (x INT, n INT) USING parquet PARTITIONED BY (n) "
        f"TBLPROPERTIES ({sql_string(_OF)} = {sql_string(table)}, {sql_string(_ROWS)} = {sql_string(folder)})"
    )
    # A table like the target writes its format and partitions; dropping it leaves the rows where they are.
    spark.sql(f"CREATE TABLE {quote(new)} LIKE {quote(table)} LOCATION {sql_string(folder)}")
    try:
        rows = align_to(df, spark.table(table).schema)
        (rows.hint("rebalance", *parts) if parts and spread else rows).write.insertInto(new)
        if parts:
            filled = {partition_spec(parts, v): f"{folder}/{path}" for v, path in stored_partitions(spark, new).items()}
            known = {partition_spec(parts, v) for v in stored_partitions(spark, table)}
            steps = [(spec, _location(spark, table, spec) if spec in known else None, filled[spec]) for spec in sorted(filled)]
            steps += [(spec, _location(spark, table, spec), None) for spec in partitions if spec in known and spec not in filled]
        else:
            steps = [(None, root, folder)]
    except BaseException:
        drop_table(spark, new)
        _close(spark, change, table, [folder])
        raise
    drop_table(spark, new)
    if steps:
        _set_properties(spark, change, {f"{_STEP}{k}": json.dumps(step) for k, step in enumerate(steps)})
    for group in _grouped(steps):
        _take(spark, table, group)
    _close(spark, change, table, [old for _, old, new in steps if new])
    spark.catalog.refreshTable(table)


def replace_rows(df: DataFrame, table: str) -> None:
    """Replace all rows of ``table`` with ``df``, which may read the table itself."""
    spark = df.sparkSession
    settle(spark, table)
    parts = partition_columns(spark, table)
    _replace(df, table, [partition_spec(parts, values) for values in stored_partitions(spark, table)] if parts else [])


def replace_partitions(df: DataFrame, table: str, scope: Iterable[tuple], spread: bool = True) -> None:
    """Replace the partitions whose values ``scope`` lists with the rows of ``df``, which lie in them;
    partitions left without rows go. Other partitions keep their files.

    With ``spread`` Spark deals the rows out for few, evenly sized files; without, they are written as
    they are dealt already.
    """
    settle(df.sparkSession, table)
    parts = partition_columns(df.sparkSession, table)
    _replace(df, table, [partition_spec(parts, tuple(values)) for values in scope], spread)
