"""Profiles of a table: missing values per column, approximate distinct keys, schema drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``column_name``, ``null_count``, ``row_count``.

    A single aggregation pass computes every count (NaN, 0.0 and '' are values, not nulls); the
    one-row result is then turned into one row per column.
    """
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(columns)
    ]
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"__n{i}").alias("null_count"),
                F.col("__rows").alias("row_count"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))


def approx_distinct_per_group(
    df: DataFrame, group: Sequence[str], value: str, lg_config_k: int = 14, name: str = "approx_distinct"
) -> DataFrame:
    """Per group: exact row count ``rows`` and a sketch estimate of the distinct ``value`` count.

    The estimate uses the DataSketches HLL sketch with ``2**lg_config_k`` buckets. Small groups
    are counted from hash coupons, so they come out (near) exact; large groups have a relative
    standard error of about ``1.04 / sqrt(2**lg_config_k)`` (0.8% at the default). Sketches merge
    map-side, so a group holding a large share of the rows is never gathered in one task.
    """
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_config_k)).alias(name),
    )


def canonical_zone(c: str) -> "F.Column":
    """A zone code without surrounding blanks and without a ``-NNNN`` suffix."""
    return F.regexp_replace(F.trim(F.col(c)), r"-[0-9]{4}$", "")


def zone_code_variants(df: DataFrame, column: str = "pickup_zip") -> DataFrame:
    """Zone codes written in more than one way: per canonical code (trimmed, suffix removed) the
    number of distinct raw spellings, all its rows, and the rows not already in canonical form.

    Rows are first counted per raw code (combined map-side), so only one row per code and task
    is shuffled; the canonical grouping then runs over a table with one row per raw code.
    """
    raw = df.groupBy(F.col(column).alias("raw")).agg(F.count(F.lit(1)).alias("n")).filter(F.col("raw").isNotNull())
    canon = raw.withColumn("canonical", canonical_zone("raw"))
    return (
        canon.groupBy("canonical")
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.sum("n").cast("bigint").alias("rows"),
            F.sum(F.when(F.col("raw") != F.col("canonical"), F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("variant_rows"),
        )
        .filter(F.col("spellings") > 1)
        .withColumnRenamed("canonical", f"canonical_{column}")
    )


DRIFT_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("expected_type", T.StringType()),
        T.StructField("actual_type", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


def schema_drift(expected: T.StructType, actual: T.StructType) -> list[tuple[str, str | None, str | None, str]]:
    """Compare two layouts by case-insensitive column name.

    One entry per name in either: ``match``, ``type_conflict``, ``missing`` (expected only) or
    ``extra`` (actual only), with Spark's simple type names. Expected columns come first, in
    their order, then the extra ones in theirs.
    """
    act = {f.name.lower(): f for f in actual.fields}
    exp_names = {f.name.lower() for f in expected.fields}
    out = []
    for f in expected.fields:
        a = act.get(f.name.lower())
        if a is None:
            out.append((f.name, f.dataType.simpleString(), None, "missing"))
        else:
            same = a.dataType.simpleString() == f.dataType.simpleString()
            out.append((f.name, f.dataType.simpleString(), a.dataType.simpleString(), "match" if same else "type_conflict"))
    for a in actual.fields:
        if a.name.lower() not in exp_names:
            out.append((a.name, None, a.dataType.simpleString(), "extra"))
    return out


def schema_drift_report(spark: SparkSession, expected: T.StructType, actual: T.StructType) -> DataFrame:
    """:func:`schema_drift` as a DataFrame (built from the two schemas; no data is read)."""
    return spark.createDataFrame(schema_drift(expected, actual), DRIFT_SCHEMA)


class SchemaConflictError(ValueError):
    """A column exists on both sides with different types."""


def assert_no_type_conflict(expected: T.StructType, actual: T.StructType) -> None:
    conflicts = [(n, e, a) for n, e, a, s in schema_drift(expected, actual) if s == "type_conflict"]
    if conflicts:
        raise SchemaConflictError(
            "column type conflicts: " + ", ".join(f"{n} (table {e}, batch {a})" for n, e, a in conflicts)
        )


def feed_gaps(df: DataFrame, feed: str = "vendor_id", time: str = "pickup_datetime") -> DataFrame:
    """Longest runs of whole UTC hours in which a feed delivered no row: ``feed``, ``gap_start``,
    ``gap_end`` (exclusive) and ``hours``.

    The hours looked at span those of all rows, so a feed that starts late or stops early shows too.
    Rows without a time are left out; rows without a feed only widen the span. Rows are first reduced
    to the distinct hours per feed, which grow with the time span and not with the rows.
    """
    hour = F.floor(F.unix_seconds(time) / 3600)
    hours = df.filter(F.col(time).isNotNull()).select(F.col(feed).alias("feed"), hour.alias("hour")).distinct()
    in_order = Window.partitionBy("feed").orderBy("hour")
    span = lambda end: df.agg(end(hour)).scalar()
    spanned = hours.withColumns({"first": span(F.min), "last": span(F.max)})
    before = F.coalesce(F.lag("hour").over(in_order), F.col("first") - 1)
    # Only a feed's last hour has a gap after it that no later row reports.
    end = F.when(F.lead("hour").over(in_order).isNull(), F.col("last")).otherwise(F.col("hour"))
    gaps = F.array(
        F.struct((before + 1).alias("start"), F.col("hour").alias("end")),
        F.struct((F.col("hour") + 1).alias("start"), (end + 1).alias("end")),
    )
    found = spanned.filter(F.col("feed").isNotNull()).select("feed", gaps.alias("gaps")).select("feed", F.inline("gaps")).filter("end > start")
    moment = lambda c: F.timestamp_seconds(F.col(c) * 3600)
    return found.select(F.col("feed").alias(feed), moment("start").alias("gap_start"), moment("end").alias("gap_end"), (F.col("end") - F.col("start")).alias("hours"))
