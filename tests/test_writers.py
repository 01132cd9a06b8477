"""Table writers: schema evolution, metadata kept through overwrites, save modes, merges,
exports, file sizing and compaction."""

from __future__ import annotations

import pytest
from helpers import multiset
from pyspark.errors import AnalysisException

from strata.operators.merge import MergeConflictError
from strata.operators.profile import SchemaConflictError
from strata.sinks import writers
from strata.sinks.catalog import create_table, data_file_count, partition_columns, table_comment
from pyspark.sql import types as T


def _props(spark, table):
    return {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}


def test_append_creates_then_adds_new_columns_by_name(spark, database):
    t = f"{database}.t"
    writers.append_evolve(spark.createDataFrame([(1, "a")], "id int, s string"), t)
    writers.append_evolve(spark.createDataFrame([("b", 2, 2.5)], "s string, id int, extra double"), t)
    assert spark.table(t).columns == ["id", "s", "extra"]
    assert multiset(spark.table(t).collect()) == multiset([dict(id=1, s="a", extra=None), dict(id=2, s="b", extra=2.5)])


def test_append_pads_missing_columns_and_rejects_type_conflicts_without_writing(spark, database):
    t = f"{database}.t"
    writers.append_evolve(spark.createDataFrame([(1, "a")], "id int, s string"), t)
    writers.append_evolve(spark.createDataFrame([(2,)], "id int"), t)
    with pytest.raises(SchemaConflictError):
        writers.append_evolve(spark.createDataFrame([("x", "y")], "id string, s string"), t)
    assert multiset(spark.table(t).collect()) == multiset([dict(id=1, s="a"), dict(id=2, s=None)])


def test_overwrite_keeps_comment_properties_partitioning_and_merges_columns(spark, database):
    t = f"{database}.t"
    create_table(spark, t, T.StructType([T.StructField("id", T.IntegerType()), T.StructField("p", T.StringType())]), "a comment", {"k1": "v1"}, ["p"])
    writers.append_evolve(spark.createDataFrame([(1, "x"), (2, "y")], "id int, p string"), t)
    writers.overwrite(spark.createDataFrame([(3, "z", 1.5)], "id int, p string, extra double"), t)
    assert multiset(spark.table(t).select("id", "p", "extra").collect()) == multiset([dict(id=3, p="z", extra=1.5)])
    assert table_comment(spark, t) == "a comment"
    assert _props(spark, t)["k1"] == "v1"
    assert partition_columns(spark, t) == ["p"]
    writers.overwrite(spark.createDataFrame([(4, "w")], "id int, p string"), t)
    assert multiset(spark.table(t).select("id", "p", "extra").collect()) == multiset([dict(id=4, p="w", extra=None)])


def test_overwrite_from_a_query_over_the_same_table(spark, database):
    t = f"{database}.t"
    writers.append_evolve(spark.createDataFrame([(1,), (2,)], "id int"), t)
    writers.overwrite(spark.table(t).selectExpr("id * 10 as id"), t)
    assert sorted(r.id for r in spark.table(t).collect()) == [10, 20]
    assert [r.name for r in spark.catalog.listTables(database) if "staging" in r.name] == []


def test_ignore_and_error_modes(spark, database):
    t = f"{database}.t"
    writers.write_table(spark.createDataFrame([(1,)], "id int"), t, mode="append")
    writers.write_table(spark.createDataFrame([(2,)], "id int"), t, mode="ignore")
    with pytest.raises(AnalysisException) as err:
        writers.write_table(spark.createDataFrame([(3,)], "id int"), t, mode="errorifexists")
    assert "`t`" in str(err.value) or ".t" in str(err.value)
    assert [r.id for r in spark.table(t).collect()] == [1]
    fresh = f"{database}.fresh"
    writers.write_table(spark.createDataFrame([(5,)], "id int"), fresh, mode="ignore")
    assert [r.id for r in spark.table(fresh).collect()] == [5]


def test_merge_mode_upserts_and_requires_keys_and_target(spark, database):
    t = f"{database}.stock"
    kinds = "pickup_zip string, total_trips bigint, note string"
    stored = {"kept": (1, "old"), "emptied": (2, "old"), "lower": (3, "old")}
    brought = {"emptied": (None, None), "lower": (0, "new"), "LOWER": (4, "new"), "kept ": (5, None)}
    frame = lambda rows: spark.createDataFrame([(k, *v) for k, v in rows.items()], kinds)
    writers.write_table(frame(stored), t)
    with pytest.raises(ValueError):
        writers.write_table(frame(brought), t, mode="merge")
    with pytest.raises(ValueError):
        writers.write_gold(frame(brought), f"{database}.missing", mode="merge", merge_keys=["pickup_zip"])
    for _ in range(2):
        writers.write_gold(frame(brought), t, mode="merge", merge_keys=["pickup_zip"])
        assert {r.pickup_zip: (r.total_trips, r.note) for r in spark.table(t).collect()} == stored | brought


def test_merge_conflict_leaves_the_table_unchanged(spark, database):
    t = f"{database}.silver"
    writers.write_table(spark.createDataFrame([("a", 1)], "trip_id string, v int"), t)
    source = spark.createDataFrame([("a", 2), ("a", 3)], "trip_id string, v int")
    with pytest.raises(MergeConflictError):
        writers.write_silver(source, t, mode="merge", merge_keys=["trip_id"])
    assert [(r.trip_id, r.v) for r in spark.table(t).collect()] == [("a", 1)]


def test_bronze_merge_inserts_only_and_silver_append_dedups_within_batch(spark, database):
    t = f"{database}.b"
    writers.write_table(spark.createDataFrame([("a", 1)], "trip_id string, v int"), t)
    batch = spark.createDataFrame([("a", 9), ("b", 2), ("b", 2), (None, 3)], "trip_id string, v int")
    writers.write_bronze(batch, t, mode="merge", merge_keys=["trip_id"])
    assert multiset(spark.table(t).collect()) == multiset(
        [dict(trip_id="a", v=1), dict(trip_id="b", v=2), dict(trip_id="b", v=2), dict(trip_id=None, v=3)]
    )
    s = f"{database}.s"
    writers.write_table(spark.createDataFrame([("a", 1)], "trip_id string, v int"), s)
    writers.write_silver(spark.createDataFrame([("a", 1), ("c", 5), ("c", 6)], "trip_id string, v int"), s, merge_keys=["trip_id"])
    got = sorted(r.trip_id for r in spark.table(s).collect())
    assert got == ["a", "a", "c"]  # stored rows are not consulted; the batch keeps one row per key


def test_replay_safe_append_is_idempotent_and_append_dedup_is_not(spark, database):
    t = f"{database}.r"
    writers.write_table(spark.createDataFrame([("a", 1)], "trip_id string, v int"), t)
    batch = spark.createDataFrame([("a", 2), ("b", 3), ("b", 4)], "trip_id string, v int")
    writers.replay_safe_append(batch, t, ["trip_id"])
    writers.replay_safe_append(batch, t, ["trip_id"])
    assert sorted(r.trip_id for r in spark.table(t).collect()) == ["a", "b"]
    d = f"{database}.d"
    writers.write_table(spark.createDataFrame([("a", 1)], "trip_id string, v int"), d)
    writers.append_dedup(batch, d, ["trip_id"])
    assert sorted(r.trip_id for r in spark.table(d).collect()) == ["a", "a", "b"]
    with pytest.raises(ValueError):
        writers.append_dedup(batch, d, [])


def test_partitioned_export_keeps_types_and_null_partition(spark, database):
    t = f"{database}.export"
    df = spark.createDataFrame([("x", 1), ("y", None), ("z", 2)], "trip_id string, vendor_id int")
    writers.export_table(df, t, partition_by=["vendor_id"])
    writers.export_table(df, t, partition_by=["vendor_id"])
    back = spark.table(t)
    assert dict(back.dtypes)["vendor_id"] == "int"
    assert multiset(back.select("trip_id", "vendor_id").collect()) == multiset(df.collect())


def test_rebalanced_write_gives_one_file_per_small_partition(spark, database):
    t = f"{database}.rb"
    df = spark.range(4000).selectExpr("id", "cast(id % 3 as int) as vendor_id").repartition(40)
    writers.write_rebalanced(df, t, partition_by=["vendor_id"])
    assert data_file_count(spark, t) == 3
    assert spark.table(t).count() == 4000


def test_compaction_keeps_rows_and_metadata_and_lowers_file_count(spark, database):
    t = f"{database}.c"
    create_table(spark, t, T.StructType([T.StructField("id", T.LongType())]), "kept", {"k": "v"})
    spark.range(1000).repartition(25).write.insertInto(t)
    before_rows = multiset(spark.table(t).collect())
    before, after = writers.compact_table(spark, t)
    assert before >= 20 and after < before
    assert multiset(spark.table(t).collect()) == before_rows
    assert table_comment(spark, t) == "kept" and _props(spark, t)["k"] == "v"


def test_compaction_rewrites_only_partitions_of_small_files(spark, database):
    t = f"{database}.mixed"
    spark.range(300).selectExpr("id", "CAST(id % 2 AS int) AS p").where("p = 1").repartition(9).write.partitionBy("p").saveAsTable(t)
    spark.range(300).selectExpr("id", "CAST(NULL AS int) AS p").coalesce(1).write.insertInto(t)
    alone = spark.table(t).where("p IS NULL").inputFiles()
    assert writers.compact_table(spark, t) == (10, 2)
    assert spark.table(t).where("p IS NULL").inputFiles() == alone and spark.table(t).count() == 450
    assert writers.compact_table(spark, t) == (2, 2)


def test_compaction_refuses_a_streaming_sink_folder(spark, database, tmp_path):
    t = f"{database}.sink"
    stream = spark.readStream.format("rate").option("rowsPerSecond", 10).load()
    query = stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).toTable(t)
    query.awaitTermination()
    with pytest.raises(ValueError):
        writers.compact_table(spark, t)


def test_merge_into_a_partitioned_table_rewrites_only_touched_partitions(spark, database):
    t = f"{database}.parted"
    create_table(spark, t, T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.IntegerType()), T.StructField("p", T.IntegerType())]), partition_by=["p"])
    spark.createDataFrame([("a", 1, 1), ("b", 2, 2), ("c", 3, None), ("d", 4, 3), ("e", 5, 4)], "k string, v int, p int").write.insertInto(t)
    untouched = {f for f in spark.table(t).filter("p = 1").inputFiles()}
    batch = spark.createDataFrame(
        [("b", 20, 2), ("c", 30, None), ("d", 40, 5), ("n", 9, 6), (None, 7, 2)], "k string, v int, p int"
    )  # b updated in place, c in the NULL partition, d moves from partition 3 to 5, n is new
    writers.merge_into(batch, t, ["k"])
    got = multiset(spark.table(t).select("k", "v", "p").collect())
    want = [("a", 1, 1), ("b", 20, 2), ("c", 30, None), ("d", 40, 5), ("e", 5, 4), ("n", 9, 6), (None, 7, 2)]
    assert got == multiset([dict(k=k, v=v, p=p) for k, v, p in want])
    assert {f for f in spark.table(t).filter("p = 1").inputFiles()} == untouched
    assert spark.table(t).filter("p = 3").count() == 0
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"


def test_merge_into_partitioned_table_keeps_partition_when_batch_lacks_the_column(spark, database):
    t = f"{database}.parted2"
    create_table(spark, t, T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.IntegerType()), T.StructField("p", T.IntegerType())]), partition_by=["p"])
    spark.createDataFrame([("a", 1, 1), ("b", 2, 2)], "k string, v int, p int").write.insertInto(t)
    writers.merge_into(spark.createDataFrame([("a", 10), ("z", 26)], "k string, v int"), t, ["k"])
    got = multiset(spark.table(t).select("k", "v", "p").collect())
    assert got == multiset([dict(k="a", v=10, p=1), dict(k="b", v=2, p=2), dict(k="z", v=26, p=None)])


def test_merge_with_an_empty_partition_name_keeps_stored_rows(spark, database):
    t = f"{database}.named"
    spark.createDataFrame([("a", 1, None), ("b", 2, "x"), ("c", 3, "y")], "id string, v int, part string").write.partitionBy("part").saveAsTable(t)
    writers.merge_into(spark.createDataFrame([("n", 9, ""), ("b", 5, "")], "id string, v int, part string"), t, ["id"])
    got = multiset(spark.table(t).select("id", "v", "part").collect())
    assert got == multiset([("a", 1, None), ("b", 5, None), ("c", 3, "y"), ("n", 9, None)])


def test_insert_only_merge_refuses_a_retyped_column(spark, database):
    t = f"{database}.typed"
    spark.createDataFrame([("a", 1)], "id string, v int").write.saveAsTable(t)
    with pytest.raises(SchemaConflictError):
        writers.insert_new(spark.createDataFrame([("b", "2")], "id string, v string"), t, ["id"])


def test_first_load_into_an_empty_table_keeps_repeated_rows(spark, database):
    from strata.plans.incremental import load_new_rows

    t = f"{database}.fresh"
    batch = spark.sql("SELECT 'a' AS id, timestamp'2024-01-01' AS at UNION ALL SELECT 'a', timestamp'2024-01-01'")
    batch.limit(0).write.saveAsTable(t)
    assert load_new_rows(batch, t, "at", ["id"]).rows_appended == 2


def test_reason_code_is_the_text_before_the_colon(spark):
    from strata.operators.corrections import reason_code

    rows = [("Fare-Dispute : the rider reported a much longer way",), (" meter fault",), (" : ",), (None,)]
    got = [r.c for r in spark.createDataFrame(rows, "reason string").select(reason_code().alias("c")).collect()]
    assert got == ["fare_dispute", "meter_fault", "unspecified", "unspecified"]


def test_correction_that_empties_a_zone_removes_it_from_gold(spark, tmp_path):
    from helpers import TS, trip, trips_df

    from strata.plans.queries import corrected_zone_metrics

    trips_df(spark, [trip("a", 5.0, 1.0, "z1"), trip("b", 6.0, 2.0, "z2")]).write.parquet(str(tmp_path / "trip_records.parquet"))
    kinds = "trip_id string, fare_amount double, tip_amount double, tolls_amount double, total_amount double, payment_type int, dropoff_zip string, corrected_at timestamp, reason string"
    spark.createDataFrame([("a", 0.0, 0.0, 0.0, 0.0, 1, None, TS, "void")], kinds).write.parquet(str(tmp_path / "trip_corrections.parquet"))
    assert [r.pickup_zip for r in corrected_zone_metrics(spark, str(tmp_path)).collect()] == ["z2"]
