"""Replacing stored rows: a run that stops anywhere leaves the old table or the new one."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from strata.plans.incremental import rebuild_gold
from strata.sinks import replace, writers
from strata.sinks.catalog import described, table_location

OLD, NEW = [(1, "x"), (2, "y"), (3, None)], [(1, "x"), (2, "z"), (3, None), (4, "x")]


def rows(spark, table):
    spark.catalog.refreshTable(table)
    return sorted(((r.id, r.part) for r in spark.table(table).collect()), key=str)


def left_over(spark, database):
    return [t.name for t in spark.catalog.listTables(database) if t.name.startswith("__")]


def stored(spark, database, partitioned):
    table = f"{database}.kept"
    writer = spark.createDataFrame(OLD, "id int, part string").write
    (writer.partitionBy("part") if partitioned else writer).saveAsTable(table)
    return table


def stopped_merge(spark, monkeypatch, table, step, at):
    """A merge whose ``at``-th call of ``step`` never happens."""
    real, calls = getattr(replace, step), iter(range(100))

    def stopping(*args):
        if next(calls) == at:
            raise KeyboardInterrupt
        return real(*args)

    monkeypatch.setattr(replace, step, stopping)
    try:
        writers.merge_into(spark.createDataFrame([(4, "x"), (2, "z")], "id int, part string"), table, ["id"])
    except KeyboardInterrupt:
        pass
    monkeypatch.setattr(replace, step, real)


WRITES = {
    "append": lambda spark, df, table: writers.append_evolve(df, table),
    "insert": lambda spark, df, table: writers.insert_new(df, table, ["id"]),
    "merge": lambda spark, df, table: writers.merge_into(df, table, ["id"]),
    "overwrite": lambda spark, df, table: writers.overwrite(df, table),
}


STOPS = [(False, "_take", 0, w) for w in WRITES] + [(True, "_take", 1, w) for w in WRITES] + [(False, "_close", 0, "merge"), (True, "_take", 0, "append"), (True, "_take", 2, "merge"), (True, "_close", 0, "append")]


@pytest.mark.parametrize("partitioned, step, at, write", STOPS)
def test_rows_written_after_a_stopped_merge_stay(spark, database, monkeypatch, partitioned, step, at, write):
    table = stored(spark, database, partitioned)
    stopped_merge(spark, monkeypatch, table, step, at)
    before = OLD if at == 0 and step == "_take" else NEW
    if not partitioned or at == 0:
        assert rows(spark, table) == sorted(before, key=str)
    later = spark.createDataFrame([(9, "w")], "id int, part string")
    WRITES[write](spark, later, table)
    assert rows(spark, table) == sorted([(9, "w")] if write == "overwrite" else [*before, (9, "w")], key=str)
    writers.merge_into(later, table, ["id"])
    assert (9, "w") in rows(spark, table) and not left_over(spark, database)


def test_failed_write_leaves_nothing(spark, database):
    table = stored(spark, database, False)
    failing = spark.table(table).withColumn("id", F.raise_error(F.lit("made to fail")).cast("int"))
    with pytest.raises(Exception, match="made to fail"):
        replace.replace_rows(failing, table)
    assert rows(spark, table) == sorted(OLD, key=str) and not left_over(spark, database)
    home = os.path.dirname(table_location(spark, table).removeprefix("file:"))
    assert os.listdir(home) == ["kept"]


def test_replaced_rows_are_gone_but_not_those_of_a_table_with_its_own_folder(spark, database, tmp_path):
    managed, own = stored(spark, database, False), f"{database}.own"
    spark.createDataFrame(OLD, "id int, part string").write.option("path", str(tmp_path / "own")).saveAsTable(own)
    for table in (managed, own):
        old = table_location(spark, table).removeprefix("file:")
        replace.replace_rows(spark.table(table).where("id > 1"), table)
        assert rows(spark, table) == [(2, "y"), (3, None)]
        assert os.path.exists(old) == (table == own)
    assert described(spark, own, "Type") == "EXTERNAL"


def test_overwrite_replaces_all_partitions_in_any_session_mode(spark, database):
    table = stored(spark, database, True)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        writers.overwrite(spark.createDataFrame([(7, "y")], "id int, part string"), table)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert rows(spark, table) == [(7, "y")]


def test_rebuilt_totals_survive_a_stopped_fold(spark, database, monkeypatch):
    silver, state, gold = (f"{database}.{n}" for n in ("silver", "state", "gold"))
    trips = "SELECT 'z' AS pickup_zip, {} AS fare_amount, 1D AS trip_distance, 1D AS fare_per_mile, current_timestamp() AS updated_at"
    spark.sql(trips.format("5D")).write.saveAsTable(silver)
    rebuild_gold(spark, silver, state, gold)
    real = replace._take
    monkeypatch.setattr(replace, "_take", lambda *args: (_ for _ in ()).throw(KeyboardInterrupt()))
    with pytest.raises(KeyboardInterrupt):
        rebuild_gold(spark, silver, state, gold)
    monkeypatch.setattr(replace, "_take", real)
    writers.overwrite(spark.sql(trips.format("8D")), silver)
    rebuild_gold(spark, silver, state, gold)
    assert [r.total_revenue for r in spark.table(gold).collect()] == [8.0] and not left_over(spark, database)
