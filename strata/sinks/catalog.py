"""Catalog helpers: create tables from a schema, attach comments and properties, inspect tables."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_FORMAT = "parquet"


def quote(name: str) -> str:
    """Quote a possibly qualified identifier part by part: ``db.t`` becomes ```db`.`t```."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def qualify(database: str | None, table: str) -> str:
    return f"{database}.{table}" if database else table


def sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_database(spark: SparkSession, database: str, comment: str | None = None) -> str:
    extra = f" COMMENT {sql_string(comment)}" if comment else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}{extra}")
    return database


def fresh_database(spark: SparkSession, prefix: str = "strata") -> str:
    """Create a database with a unique name, so one run's tables never collide with another's."""
    return ensure_database(spark, f"{prefix}_{uuid.uuid4().hex[:12]}")


def column_ddl(schema: T.StructType) -> str:
    return ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def create_table_sql(
    name: str,
    schema: T.StructType,
    comment: str | None = None,
    properties: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
    fmt: str = DEFAULT_FORMAT,
    if_not_exists: bool = True,
    options: Mapping[str, str] | None = None,
) -> str:
    """The ``CREATE TABLE`` statement for a ``StructType``, with comment, properties, partitioning and
    the format's own options."""
    listed = lambda pairs: ", ".join(f"{sql_string(k)} = {sql_string(v)}" for k, v in pairs.items())
    parts = [f"CREATE TABLE {'IF NOT EXISTS ' if if_not_exists else ''}{quote(name)} ({column_ddl(schema)}) USING {fmt}"]
    if options:
        parts.append(f"OPTIONS ({listed(options)})")
    if partition_by:
        parts.append("PARTITIONED BY (" + ", ".join(quote(c) for c in partition_by) + ")")
    if comment is not None:
        parts.append(f"COMMENT {sql_string(comment)}")
    if properties:
        parts.append(f"TBLPROPERTIES ({listed(properties)})")
    return "\n".join(parts)


def execute_ddl(spark: SparkSession, statement: str) -> None:
    """Run one DDL statement."""
    spark.sql(statement)


def create_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    comment: str | None = None,
    properties: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
    fmt: str = DEFAULT_FORMAT,
    if_not_exists: bool = True,
    options: Mapping[str, str] | None = None,
) -> None:
    """Create a table from a ``StructType``; with ``if_not_exists`` an existing table is left alone."""
    execute_ddl(spark, create_table_sql(name, schema, comment, properties, partition_by, fmt, if_not_exists, options))


def set_metadata(spark: SparkSession, name: str, comment: str | None = None, properties: Mapping[str, str] | None = None) -> None:
    """Attach a comment and properties to an existing table."""
    props = dict(properties or {})
    if comment is not None:
        props["comment"] = comment
    if props:
        assigns = ", ".join(f"{sql_string(k)} = {sql_string(v)}" for k, v in props.items())
        spark.sql(f"ALTER TABLE {quote(name)} SET TBLPROPERTIES ({assigns})")


def table_comment(spark: SparkSession, name: str) -> str | None:
    return spark.catalog.getTable(name).description


def table_properties(spark: SparkSession, name: str) -> DataFrame:
    """``(key, value)`` rows of the table's properties."""
    return spark.sql(f"SHOW TBLPROPERTIES {quote(name)}")


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    listed = [r.col_name for r in spark.sql(f"DESCRIBE TABLE {quote(name)}").collect()]
    # The partition columns come again at the end, below two headings.
    return listed[listed.index("# Partition Information") + 2 :] if "# Partition Information" in listed else []


def partition_spec(parts: Sequence[str], values: Sequence) -> str:
    """A partition's specification in SQL: ```p` = 'x', `q` = 1``."""

    def literal(v) -> str:
        if v is None:
            return "NULL"
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return repr(v)
        return sql_string(str(v))

    return ", ".join(f"{quote(p)} = {literal(v)}" for p, v in zip(parts, values))


def stored_partitions(spark: SparkSession, name: str) -> dict[tuple, str]:
    """The values of every partition that the catalog knows, with its path below the table's folder."""
    kinds = dict(spark.table(name).dtypes)

    def value(column: str, text: str):
        if text == "__HIVE_DEFAULT_PARTITION__":
            return None
        return int(text) if kinds[column] in ("tinyint", "smallint", "int", "bigint") else float(text) if kinds[column] in ("float", "double") else unquote(text)

    listed = [r.partition for r in spark.sql(f"SHOW PARTITIONS {quote(name)}").collect()]
    return {tuple(value(unquote(c), v) for c, _, v in (p.partition("=") for p in path.split("/"))): path for path in listed}


def described(spark: SparkSession, name: str, field: str, partition: str | None = None) -> str | None:
    """One field of what the catalog says about a table or a partition: ``Location``, ``Type``."""
    of = f" PARTITION ({partition})" if partition else ""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(name)}{of}").collect()
    return next((r.data_type for r in rows if r.col_name == field), None)


def table_location(spark: SparkSession, name: str) -> str | None:
    return described(spark, name, "Location")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_streaming_sink_folder(spark: SparkSession, location: str) -> bool:
    """A folder written by a streaming file sink is governed by its ``_spark_metadata`` log."""
    return path_exists(spark, location.rstrip("/") + "/_spark_metadata")


def data_file_count(spark: SparkSession, name: str) -> int:
    """Number of data files the table's scan would read."""
    return len(spark.table(name).inputFiles())


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {quote(name)}")
