"""Keyed tables: merging, deleting, compaction, and writes that stop midway."""

import os
import random

import pytest
from pyspark.sql import functions as F

from omnicx.sources import fs
from omnicx.streaming import jobs as streams
from omnicx.streaming import merge

SCHEMA = "k long, g string, v long"


def rows(spark, path):
    return sorted((tuple(r) for r in merge.read_table(spark, path, ["k"], SCHEMA).collect()), key=str)


def test_many_batches_equal_a_plain_dictionary(spark, scratch, monkeypatch):
    monkeypatch.setattr(merge, "COMPACT_AFTER", 4)
    rng, path, expected = random.Random(2), os.path.join(scratch, "t"), {}
    assert rows(spark, path) == []
    for turn in range(9):
        batch = {rng.choice([None, *range(30)]): (rng.choice("ab"), turn) for _ in range(8)}
        expected |= batch
        merge.upsert(spark, path, spark.createDataFrame([(k, *v) for k, v in batch.items()], SCHEMA), ["k"])
        if turn % 3 == 1:
            gone = rng.sample(range(30), 5)
            merge.delete_keys(path, spark.createDataFrame([(k,) for k in gone], "k long"), ["k"])
            expected = {k: v for k, v in expected.items() if k not in gone}
        assert rows(spark, path) == sorted([(k, *v) for k, v in expected.items()], key=str)
    assert any("snapshot" in name for name in fs.list_names(spark, path))


def test_a_small_batch_writes_little(spark, scratch):
    path = os.path.join(scratch, "t")
    size = lambda: sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(path) for f in files)
    merge.upsert(spark, path, spark.range(200_000).select(F.col("id").alias("k"), F.lit("g").alias("g"), F.xxhash64("id").alias("v")), ["k"])
    before = size()
    merge.upsert(spark, path, spark.createDataFrame([(5, "h", 1)], SCHEMA), ["k"])
    assert size() - before < before / 100
    assert merge.rows_for_keys(spark, path, spark.createDataFrame([(5,), (-1,)], "k long"), ["k"], ["k"]).collect() == [(5, "h", 1)]


def test_a_batch_from_many_tasks_leaves_few_files(spark, scratch):
    path = os.path.join(scratch, "t")
    merge.upsert(spark, path, spark.range(0, 20_000, 1, 16).select(F.col("id").alias("k"), F.lit("g").alias("g"), F.lit(1).alias("v")), ["k"])
    assert sum(name.endswith(".parquet") for _, _, files in os.walk(path) for name in files) == merge.BUCKETS


def test_a_write_that_stops_midway_changes_nothing(spark, scratch):
    path = os.path.join(scratch, "t")
    merge.upsert(spark, path, spark.createDataFrame([(1, "a", 1), (2, "a", 1)], SCHEMA), ["k"])
    before = rows(spark, path)
    failing = spark.range(1, 4000, 1, 8).select(F.col("id").alias("k"), F.lit("b").alias("g"), F.expr("if(id = 3999, raise_error('stop'), id)").cast("long").alias("v"))
    with pytest.raises(Exception, match="stop"):
        merge.upsert(spark, path, failing, ["k"])
    # Part files without the mark of a finished write, as a lost driver leaves them.
    spark.createDataFrame([(1, "c", 9, 0)], SCHEMA + ", _bucket int").write.partitionBy("_bucket").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        os.path.join(path, "000000000007-change-x"))
    assert rows(spark, path) == before
    merge.upsert(spark, path, spark.createDataFrame([(2, "d", 2)], SCHEMA), ["k"])
    assert rows(spark, path) == [(1, "a", 1), (2, "d", 2)]


def test_streams_without_matches_are_empty(spark, sf0001, scratch):
    for name in ("web_events", "actions", "invoices", "customers", "contracts", "interactions"):
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).limit(0).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    for job in (streams.web_topic_activity, streams.daily_sessions, streams.invoice_means, streams.action_upserts, streams.action_channel_counts):
        assert job(spark, scratch).collect() == []


def test_merging_action_loads_moves_each_row_once(spark, sf0001, scratch, monkeypatch):
    plans = []
    upsert = merge.upsert
    monkeypatch.setattr(merge, "upsert", lambda s, path, rows, keys: (plans.append(rows._jdf.queryExecution().executedPlan().toString()), upsert(s, path, rows, keys)))
    loads = spark.read.parquet(os.path.join(sf0001, "actions.parquet"))
    path = os.path.join(scratch, "t")
    streams.merge_action_loads(spark, path, loads)
    assert plans[0].count("Exchange ") == 1
    streams.merge_action_loads(spark, path, loads.withColumn("fec_carga", F.date_add("fec_carga", -1)))
    expected = loads.where("cod_accion_cliente is not null").select("cod_accion_cliente").distinct().count()
    stored = merge.stored_rows(spark, path, ["cod_accion_cliente"])
    assert stored.count() == expected
    assert stored.select(*loads.columns).exceptAll(loads).isEmpty()
